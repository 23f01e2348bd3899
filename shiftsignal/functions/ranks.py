"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.joins import lookup_join
from shiftsignal.sources.scratch import materialize


def with_group_positions(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the zero-based row number within the group, and ``group_size``.

    A window would sort a whole group in one task. Instead, rows are range-partitioned evenly,
    regardless of group boundaries, and numbered within each partition. Only a group's per-partition
    counts are shuffled to one task, to compute each partition's offset.

    The ``group_cols`` must not be null; if there are none, all rows form one group. Rows that tie
    on ``order_by`` stay in the same partition. ``df`` is read twice, so it should be materialized.
    """
    sort_keys = [*group_cols, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range boundaries are sampled, so materialize to give all consumers the same partitioning.
    partitioned_df = materialize(
        with_columns(
            sorted_df,
            _range="spark_partition_id()",
            _row="monotonically_increasing_id()",
        )
    )
    range_key = [*group_cols, "_range"]
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    offsets_df = project(
        aggregate(partitioned_df, range_key, _size="count(*)", _first="min(_row)"),
        *range_key,
        _offset=f"sum(_size) OVER ({partition_clause} ORDER BY _range) - _size - _first",
        group_size=f"sum(_size) OVER ({partition_clause})",
    )
    offsets_df = materialize(offsets_df)
    joined_df = lookup_join(
        partitioned_df,
        offsets_df,
        range_key,
        spread_by=None,
        lookup_rows=offsets_df.count(),
    )
    return with_columns(joined_df, place="_row + _offset").drop(
        "_range", "_row", "_offset"
    )
