"""Skew-resistant joins for data dominated by one client, file or peer group.

Employee-day rows are only joined on the employee key, whose row count is bounded by the number of
calendar days. Client-level data is joined to employees through ``lookup_join`` or
``with_group_totals``, which distribute a large client across many tasks.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.schemas import CLIENT_KEY, EMPLOYEE_KEY

# A lookup table is broadcast only if its row count is known and does not exceed this threshold.
BROADCAST_ROWS = 100_000

# Larger lookup tables are replicated once per salt; AQE splits any partitions that remain skewed.
LOOKUP_SALTS = 16

# Group totals are replicated only to the salts present in the group, so this can be large.
GROUP_SALTS = 1024


def _salt(columns: str, num_salts: int) -> str:
    """Hash ``columns`` into ``num_salts`` buckets; ``num_salts`` must be a power of two.

    Uses a bitmask because ``pmod`` would make Spark add a null check to each scan.
    """
    return f"hash({columns}) & {num_salts - 1}"


def hash_join(
    rows: DataFrame, build_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join on an evenly distributed key; ``build_df`` should be the smaller side.

    Without the hint Spark may broadcast the large side, as it estimates from compressed file sizes.
    """
    return rows.join(build_df.hint("shuffle_hash"), list(on), how)


def merge_join(
    rows: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join large DataFrames on an evenly distributed key; neither need fit in memory."""
    return rows.join(right_df.hint("merge"), list(on), how)


def join_by_employee(
    rows: DataFrame, per_employee: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the employee key. The result can be grouped by employee without another shuffle."""
    return hash_join(rows, per_employee, EMPLOYEE_KEY, how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] = CLIENT_KEY,
    how: str = "inner",
    *,
    spread_by: str | None = "emp_id",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join on a key that may be skewed in ``rows`` but has only a few rows in ``lookup``.

    ``lookup_rows`` is a measured upper bound on the lookup's row count. Up to ``BROADCAST_ROWS``
    the lookup is broadcast. Otherwise the join key is salted with a hash of the ``spread_by``
    columns, which is deterministic across task retries. Pass ``spread_by=None`` to skip salting
    when ``rows`` also has few rows per key.
    """
    if lookup_rows is not None and lookup_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(on), how)
    if spread_by is None:
        return hash_join(rows, lookup, on, how)
    salted_df = project(rows, "*", _salt=_salt(spread_by, LOOKUP_SALTS))
    replicated_df = project(
        lookup, "*", _salt=f"explode(sequence(0, {LOOKUP_SALTS - 1}))"
    )
    return merge_join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def with_group_totals(
    employees: DataFrame, groupings: Iterable[tuple[Sequence[str], Mapping[str, str]]]
) -> DataFrame:
    """Add group aggregates to each row, like a window but without putting a group in one task.

    Each grouping is a (keys, named aggregates) pair, and the keys must not be null. ``employees``
    is scanned again for each grouping, so it should be checkpointed or materialized.
    """
    salted_df = project(employees, "*", _salt=_salt("emp_id", GROUP_SALTS))
    joined_df = salted_df
    for keys, aggregates in groupings:
        totals_df = aggregate(salted_df, keys, **aggregates, _salt="collect_set(_salt)")
        joined_df = hash_join(
            joined_df, with_columns(totals_df, _salt="explode(_salt)"), [*keys, "_salt"]
        )
    return joined_df.drop("_salt")


def with_client_totals(
    clients: DataFrame, aggregations: Iterable[tuple[DataFrame, Mapping[str, str]]]
) -> DataFrame:
    """Left join per-client aggregates of each table; null where a table has no rows for a client."""
    for df, aggregates in aggregations:
        clients = hash_join(
            clients, aggregate(df, CLIENT_KEY, **aggregates), CLIENT_KEY, "left"
        )
    return clients
