"""Predefined corpus jobs. Each takes a SparkSession and a directory of ``<table>.parquet``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftsignal.functions.arithmetic import double
from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.ranks import with_group_positions
from shiftsignal.functions.text import literal
from shiftsignal.llm import (
    bpe,
    chat,
    decontamination,
    jaccard,
    language,
    merkle,
    mixing,
    neighbours,
    pii,
    quality,
    toxicity,
    urls,
    whitening,
)
from shiftsignal.sources.scratch import materialize

VOCABULARY_FILE = "word_bpe_49k.json"

URL_RULES = (
    urls.UrlRule("allow", "org", "/"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)

# DuckDB reference query for ``jaccard_join``. Compares all document pairs that share an n-gram.
NEAR_COPY_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\s\v\x1c-\x1f\x85\pZ]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, min(origin) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

# DuckDB reference query for ``source_mix``. The water-filling level is the maximum obtained by
# capping the sources in order of saturation. Each source's documents are sorted in a single window.
SOURCE_MIX_SQL = r"""
WITH measured AS (
    SELECT doc_id, source,
        len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
        ('0x' || md5(concat_ws(':', '0', doc_id, text))[:15])::BIGINT AS draw
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM measured GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filled - source_size))
        / (sum(weight) OVER () - (sum(weight) OVER filled - weight)) AS level
    FROM sources WINDOW filled AS (ORDER BY source_size / weight ROWS UNBOUNDED PRECEDING)
), targets AS (
    SELECT *, least(3 * source_size, weight * level) AS target,
        coalesce(floor(target / nullif(source_size, 0)), 0)::BIGINT AS whole,
        target - whole * source_size AS rest
    FROM sources, (SELECT max(level) AS level FROM levels)
), counted AS (
    SELECT doc_id, size, source_size, target, m.source, whole + (
        sum(size) OVER (PARTITION BY m.source ORDER BY draw)
        - sum(size) OVER (PARTITION BY m.source, draw) / 2 < rest
    )::INT AS copies
    FROM measured m JOIN targets t ON m.source IS NOT DISTINCT FROM t.source
)
SELECT doc_id, size, source_size, target, size * copies AS taken, copies, source FROM counted
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (5-grams, Jaccard >= 0.8)."""
    return jaccard.jaccard_join(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by dot product for each embedding whose ID is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), k=20
    )


def load_codec(tokenizer_dir: str | None = None) -> bpe.Codec:
    """Load the word-level BPE codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Codec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return project(
        bpe.round_trip(read_table(spark, data_dir, "documents"), load_codec()),
        "doc_id",
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity.

    Items too short to prove a leak are listed separately and do not count as contamination.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return project(
        decontamination.find_leaks(docs, benchmark).select(
            "doc_id", "leaks", "short_items"
        ),
        "doc_id",
        contaminated="size(leaks) > 0",
        n_items="size(leaks)",
        similarity="coalesce(array_max(leaks.similarity), 0D)",
        items="array_join(CAST(leaks.item_id AS array<string>), ',')",
        short_items="array_join(CAST(short_items AS array<string>), ',')",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to its path template's label purity.

    A page whose path ends in a document ID inherits that document's label: bad if the document is
    low quality or toxic. Other pages are unlabelled.
    """
    doc_id_expr = (
        "regexp_extract(url, '://[^/?#]*[^?#]*/([0-9]+)(/|[.]html?)?([?#]|$)', 1)"
    )
    pages = project(
        read_table(spark, data_dir, "pages"),
        "page_id",
        "url",
        # Give pages without a document ID synthetic join keys to avoid skew on null.
        doc_id=f"coalesce(try_cast({doc_id_expr} AS long), xxhash64(page_id) | {-(1 << 63)}L)",
    )
    labels = aggregate(
        read_table(spark, data_dir, "labels"),
        ["doc_id"],
        bad="int(max(quality = 0 OR toxic = 1))",
    )
    return urls.classify_urls(pages.join(labels, "doc_id", "left"), URL_RULES)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``chat_digests`` for a conversations table with one row per turn."""
    messages_expr = (
        "transform(turns, turn -> struct(turn.role AS role, turn.text AS content))"
    )
    conversations = chat.collect_turns(read_table(spark, data_dir, "conversations"))
    return chat_digests(
        project(conversations, "conv_id", record=f"struct({messages_expr} AS messages)")
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records, parse them back, and return counts and digests of the parsed output."""
    transcript_expr = "array_join(transform(turns, turn -> turn.role || '\\n' || turn.text || '\\n'), '')"
    return project(
        chat.parse_formatted(chat.format_records(records)),
        "conv_id",
        n_turns="bigint(size(turns))",
        turns_sha256=f"sha2({transcript_expr}, 256)",
        loss_chars="bigint(length(loss_text))",
        loss_sha256="sha2(loss_text, 256)",
        formatted_chars="bigint(length(text))",
        layout="layout",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality (overall and per view) and keep flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.train_and_score(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out 20% of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _in_fold(0, folds=5)
    scores = toxicity.train(docs, labels.where(f"NOT {is_held_out}")).score(docs)
    return scores.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "score", "predicted", "log_ratio"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the spans of base kinds."""

    def serialize_spans(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pii_spans = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = ("email", "ip", "card", "phone")
    return project(
        with_columns(pii_spans, base="filter(spans, span -> span.base)"),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(base, s -> s.kind = '{kind}')))"
            for kind in kinds
        },
        base_sha256=f"sha2({serialize_spans('base')}, 256)",
        spans=serialize_spans("spans"),
    )


def language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, holding out 25% from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, folds=4)
    predictions = language.train(docs.where(f"NOT {is_held_out}")).predict(docs)
    return predictions.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "lang_pred", "score"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten embeddings to unit variance on the top 32 principal components, quantizing to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    settings = whitening.WhiteningSettings(components=32, scale=64, offset=1_000_000)
    model = whitening.fit(embeddings, settings)
    explained_variance_expr = (
        f"CAST(array({', '.join(map(double, model.explained))}) AS array<double>)"
    )
    return project(
        model.transform(embeddings).selectExpr(
            "vec_id", "deviation", "posexplode(whitened)"
        ),
        "vec_id",
        component="pos + 1",
        n=f"{model.count}L",
        deviation="deviation",
        whitened="col",
        explained=f"get({explained_variance_expr}, pos)",
        identity_error=double(model.identity_error(embeddings)),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix capped at three epochs.

    Sources are sorted by name, nulls last, and assigned the repeating weights 1, 2, 3.
    """
    docs = read_table(spark, data_dir, "documents")
    sources = materialize(docs.select("source").distinct())
    ranked_sources = with_group_positions(sources, [], [F.asc_nulls_last("source")])
    weights = project(ranked_sources, "source", weight="place % 3 + 1")
    return mixing.plan_mix(
        docs, weights, mixing.MixSettings(budget=1, max_epochs=3)
    ).shares()


def manifest_audit(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """Build a Merkle manifest of ``docs`` and verify each document's integrity in ``replica``."""
    manifest = merkle.build_manifest(docs)
    siblings_expr = (
        "array_join(transform(proof, step -> step.before || step.after), '')"
    )
    return project(
        manifest.verify(replica),
        *("doc_id", "leaf", "subroot"),
        root=literal(manifest.root or ""),
        proof_sha256=f"sha2({siblings_expr}, 256)",
        folded_root="folded_root",
        verified="verified",
    )


def _in_fold(fold: int, folds: int) -> str:
    return f"(crc32(string(doc_id)) % {folds} = {fold})"
