"""DataFrame helpers for building columns from named SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    if expressions.keys().isdisjoint(df.columns):
        return project(df, "*", **expressions)
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def project(df: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns``, followed by the named expressions."""
    return df.selectExpr(*columns, *_alias_expressions(expressions))


def aggregate_grouped(grouped: GroupedData, /, **aggregates: str) -> DataFrame:
    """Compute named aggregates on already grouped data, such as the result of ``cube``."""
    return grouped.agg(*map(F.expr, _alias_expressions(aggregates)))


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return aggregate_grouped(df.groupBy(*keys), **aggregates)


def observe(
    df: DataFrame, observation: Observation, aggregates: Mapping[str, str]
) -> DataFrame:
    """Attach the named aggregates as ``observation`` metrics, leaving the rows unchanged."""
    return df.observe(observation, *map(F.expr, _alias_expressions(aggregates)))


def explode_variants(
    df: DataFrame, columns: Sequence[str], variants: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per variant. All variants must define the same new columns."""
    structs = ", ".join(
        f"struct({', '.join(_alias_expressions(variant))})" for variant in variants
    )
    return df.selectExpr(*columns, f"inline(array({structs}))")


def partition_by(keys: Sequence[str]) -> str:
    """Build a window ``PARTITION BY`` clause with a hash of the keys prepended for faster sorting.

    The hash does not change the window partitions. Spark's prefix sort compares the first eight
    bytes of the first key, and ids often share that prefix. Repartition by the keys first if a
    later step should reuse the window's shuffle.
    """
    keys_sql = ", ".join(keys)
    return f"PARTITION BY xxhash64({keys_sql}), {keys_sql}"


def with_pushdown_barrier(df: DataFrame, free: Sequence[str] = ()) -> DataFrame:
    """Block predicate and projection pushdown for all but the ``free`` columns; rows are unchanged.

    Spark pushes each consumer's filters and projections into its own copy of the plan. That
    re-evaluates an expensive expression for every reference in a filter, and prevents consumers of
    the same aggregation from reusing one shuffle. Nothing is pushed through a generator.
    """
    barrier_cols = {column: column for column in df.columns if column not in free}
    return explode_variants(df, free, [barrier_cols])


def reuse_shuffle(shuffled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Share one shuffle on non-null ``keys`` across a query, preserving its partitioning."""
    return with_pushdown_barrier(
        shuffled_df.where(" AND ".join(f"{key} IS NOT NULL" for key in keys)), keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Create a small DataFrame from SQL literals, avoiding ``createDataFrame``'s Python workers."""
    return explode_variants(spark.range(1, numPartitions=1), [], rows)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).where("false")
