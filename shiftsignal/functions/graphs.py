"""Connected components by iterative graph contraction.

Each iteration relabels every node with the minimum of itself and its neighbours. Ordering by id
collapses star graphs in one iteration, while ordering by a reseeded hash shrinks even a long chain
by a constant fraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020), so the two orderings alternate. A chain of n nodes takes about log n iterations of each, and
no iteration collects a whole component in a single task.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.joins import lookup_join
from shiftsignal.sources.scratch import materialize


def merge_connected_nodes(
    members_df: DataFrame,
    edges_df: DataFrame,
    member_id_col: str,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Relabel ``members_df`` with one ``node`` per connected component, and materialize it.

    ``edges_df`` has ``node`` and ``other`` columns, contains each edge in both directions, and
    should be materialized. Node ids are unique within ``scope_cols``, and ``member_id_col``
    identifies the members of a node.
    """
    node_key = [*scope_cols, "node"]
    for iteration in count():
        edge_count = edges_df.count()
        if edge_count == 0:
            break
        leaders_df = _select_leaders(edges_df, node_key, iteration)
        joined_df = lookup_join(
            members_df,
            leaders_df,
            node_key,
            "left",
            spread_by=member_id_col,
            lookup_rows=edge_count,
        )
        members_df = with_columns(joined_df, node="coalesce(leader, node)").drop(
            "leader"
        )
        edges_df = materialize(
            _contract_edges(edges_df, leaders_df, scope_cols, edge_count)
        )
    return materialize(members_df)


def _select_leaders(
    edges_df: DataFrame, node_key: Sequence[str], iteration: int
) -> DataFrame:
    sort_key = f"xxhash64({iteration}, {{}})" if iteration % 2 else "{}"
    min_endpoint = (
        f"if({sort_key.format('node')} <= {sort_key.format('other')}, node, other)"
    )
    return aggregate(
        edges_df,
        node_key,
        leader=f"min_by({min_endpoint}, {sort_key.format(min_endpoint)})",
    )


def _contract_edges(
    edges_df: DataFrame,
    leaders_df: DataFrame,
    scope_cols: Sequence[str],
    edge_count: int,
) -> DataFrame:
    """Replace both endpoints with their leaders, then drop self-loops and duplicate edges."""
    node_key = [*scope_cols, "node"]
    for _ in range(2):
        joined_df = lookup_join(
            edges_df, leaders_df, node_key, spread_by="other", lookup_rows=edge_count
        )
        edges_df = project(joined_df, *scope_cols, node="other", other="leader")
    return edges_df.where("node != other").distinct()
