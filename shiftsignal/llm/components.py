"""Find the connected components of a graph of linked documents."""

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import explode_variants, project
from shiftsignal.functions.graphs import merge_connected_nodes
from shiftsignal.llm.joins import with_totals
from shiftsignal.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node of the edge list (``node``, ``other``) with the smallest id in its component.

    The output columns are ``node`` and ``component``. Self-loops are ignored.
    """
    directions = [
        {"node": "node", "other": "other"},
        {"node": "other", "other": "node"},
    ]
    symmetric_df = materialize(
        explode_variants(edges_df.where("node != other"), [], directions).distinct()
    )
    merged_df = merge_connected_nodes(
        project(symmetric_df, "node", member="node").distinct(), symmetric_df, "member"
    )
    components_df = with_totals(
        merged_df, ["node"], spread_by="member", component="min(member)"
    )
    return project(components_df, "component", node="member")
