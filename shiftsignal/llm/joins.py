"""Joins that avoid shuffling document text where possible and handle skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftsignal.functions.frames import aggregate, project

# This many rows of an id and one numeric column make a hash table of about 50 MB.
BROADCAST_IDS = 1_000_000

# A group's salts are tracked as a bitmask in one long. Adaptive execution splits remaining skew.
_SALT_BUCKETS = 64


def join_by_id(docs: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join a narrow table on ``doc_id``: broadcast if its row count is small, else shuffle it."""
    can_broadcast = lookup_df.count() <= BROADCAST_IDS
    return docs.join(
        F.broadcast(lookup_df) if can_broadcast else lookup_df.hint("shuffle_hash"),
        "doc_id",
        how,
    )


def with_totals(
    df: DataFrame,
    keys: Sequence[str],
    /,
    *,
    spread_by: str,
    having: str = "true",
    **aggregations: str,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this never moves a whole group into one task: the totals are
    pre-aggregated and joined back on keys salted by the ``spread_by`` columns. Keys must not be
    null. ``df`` is read twice, so it should be materialized.
    """
    salted_df = project(df, "*", _salt=f"hash({spread_by}) & {_SALT_BUCKETS - 1}")
    totals_df = aggregate(
        salted_df, keys, **aggregations, _salts="bit_or(shiftleft(1L, _salt))"
    ).where(having)
    used_salts = (
        f"filter(sequence(0, {_SALT_BUCKETS - 1}), salt -> bit_get(_salts, salt) = 1)"
    )
    salted_totals_df = project(
        totals_df, *keys, *aggregations, _salt=f"explode({used_salts})"
    )
    return salted_df.join(salted_totals_df, [*keys, "_salt"]).drop("_salt")
