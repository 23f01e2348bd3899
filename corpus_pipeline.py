"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages but the last preserve the ``documents`` schema, including any extra columns. Every stage
processes texts of any length without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftsignal.llm import bpe, decontamination, jaccard, pii, quality
from shiftsignal.llm.queries import load_codec, read_table
from shiftsignal.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train the quality classifier on these documents, and drop those that it rejects.

    Null and blank texts are rejected. Duplicate rows are kept or dropped together.
    """
    return quality.train(docs, read_table(spark, sf_dir, "labels")).drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows are deduplicated. Null and blank texts, and rows without an id, are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null texts are kept. Duplicate rows are kept or dropped together. Items under five words and
    twenty letters can match by chance, so they drop nothing; ``find_leaks`` lists their matches.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, which is null for a null text."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, token count, and the SHA-256 of the decoded text.

    A null text has no tokens.
    """
    metadata_cols = ("doc_id", "lang", "source")
    return bpe.round_trip(docs, load_codec(), metadata_cols).selectExpr(
        *metadata_cols,
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
