"""Test the corpus pipeline end to end on synthetic documents, with a case for every stage."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from shiftsignal.llm.queries import VOCABULARY_FILE
from shiftsignal.sources.scratch import materialize
from tests.builders import make_df, values
from tests.llm.corpus import generate_prose, add_conflicting_columns, generate_words

CLEAN_DOCS = {n: generate_prose(n, 60 + n) for n in range(100)}
JUNK_DOCS = {n: " | ".join(generate_words(n, 80)) for n in range(100, 130)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[90], 201: CLEAN_DOCS[91] + " One more."}
BENCHMARK_ITEM = generate_prose("item", 27)
CONTAMINATED_DOCS = {
    300: f"{generate_prose('a', 45)} {BENCHMARK_ITEM} {generate_prose('b', 45)}"
}
PII_DOCS = {400: f"{generate_prose('c', 90)} ann@example.org {generate_prose('d', 90)}"}
BLANK_DOCS = {500: None, 501: ""}


def write_tables(spark, data_dir, id_text_pairs):
    rows = [
        (n, text, *(("aa", "web", len(text or "")) if n % 9 else [None] * 3))
        for n, text in id_text_pairs
    ]
    documents = make_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    labels = [(n, int(n in CLEAN_DOCS), 0) for n in range(0, 130, 2)]
    tables = {
        "documents": add_conflicting_columns(
            documents, "score", "leaks", "spans", "ids"
        ),
        "labels": make_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    remaining_docs = (
        CLEAN_DOCS
        | JUNK_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | PII_DOCS
        | BLANK_DOCS
    )
    docs = write_tables(spark, tmp_path, [*remaining_docs.items(), (1, CLEAN_DOCS[1])])
    input_dtypes = docs.dtypes
    *filters, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_docs in zip(
        filters,
        (JUNK_DOCS | BLANK_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}),
        strict=True,
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        remaining_docs = {
            n: text for n, text in remaining_docs.items() if n not in dropped_docs
        }
        assert docs.dtypes == input_dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_docs.keys()

    remaining_docs[400] = remaining_docs[400].replace("ann@example.org", "[EMAIL]")
    assert values(docs, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in remaining_docs.items()
    ]
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    expected = [
        (n, reference_tokenizer.encode(text, add_special_tokens=False).ids)
        for n, text in remaining_docs.items()
    ]
    assert values(encode(spark, docs, str(tmp_path)), "doc_id", "ids") == expected


def test_each_filter_handles_null_and_very_long_texts_in_isolation(spark, tmp_path):
    edge_cases = BLANK_DOCS | {
        600: generate_prose("long", 150_000),
        601: f"{generate_prose('long', 150_000)} {BENCHMARK_ITEM}",
    }
    docs = materialize(
        write_tables(spark, tmp_path, (CLEAN_DOCS | JUNK_DOCS | edge_cases).items())
    )
    expected_ids_by_stage = ([600, 601], [500, 501, 600], [500, 501, 600])
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        result_df = stage(spark, docs, str(tmp_path)).where("doc_id >= 500")
        assert values(result_df, "doc_id") == [(doc_id,) for doc_id in expected_ids]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
