"""Group employee pairs into connected components."""

from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, with_columns, explode_variants
from shiftsignal.functions.graphs import merge_connected_nodes
from shiftsignal.functions.joins import with_group_totals
from shiftsignal.schemas import CLIENT_KEY, EMPLOYEE_KEY
from shiftsignal.sources.scratch import checkpoint

_NODE_KEY = ["client_id", "node"]


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return each employee's component and partner count from distinct (``emp_a``, ``emp_b``) pairs.

    ``group_id`` is the smallest ``emp_id`` in the component.
    """
    edge_directions = [
        {"node": "emp_a", "other": "emp_b"},
        {"node": "emp_b", "other": "emp_a"},
    ]
    edges = checkpoint(explode_variants(pairs, CLIENT_KEY, edge_directions))
    nodes = with_columns(
        aggregate(edges, _NODE_KEY, partners="int(count(*))"), emp_id="node"
    )
    agg_exprs = {"group_id": "min(emp_id)", "group_size": "int(count(*))"}
    components = with_group_totals(
        merge_connected_nodes(nodes, edges, "emp_id", CLIENT_KEY),
        [(_NODE_KEY, agg_exprs)],
    )
    return components.select(*EMPLOYEE_KEY, *agg_exprs, "partners")
