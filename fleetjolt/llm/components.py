"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame

from fleetjolt.functions.sql import columns
from fleetjolt.operators.materialize import prepare_lookup, written
from fleetjolt.session import new_run_folder
from fleetjolt.sources.files import remove_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to a ``leader``, the representative node of its component.

    Each round uses a new hash and maps every node to its lowest-hashed neighbour, including itself. This is expected
    to eliminate a constant fraction of the nodes, so even a long chain takes a logarithmic number of rounds. A node's
    neighbours are only aggregated, never collected into a list.
    """
    folder = new_run_folder(edges.sparkSession, "links")
    try:
        rounds = _contract_graph(edges, folder)
    finally:
        remove_folder(edges.sparkSession, folder)

    leaders = rounds.pop()
    for mapping in reversed(rounds):
        joined = mapping.join(leaders.toDF("leader", "final"), "leader", "left")
        leaders = prepare_lookup(
            joined.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return leaders


def node_priority(node: str, round_number: int = 0) -> str:
    """Return SQL for a node's sort key in a round. A star whose centre sorts first contracts in that single round."""
    return f"xxhash64({round_number}, {node})"


def _precedes(round_number: int) -> str:
    return f"{node_priority('a', round_number)} < {node_priority('b', round_number)}"


def _contract_graph(edges: DataFrame, folder: str) -> list[DataFrame]:
    """Return each round's checkpointed node-to-leader mapping, writing the remaining edges under ``folder``."""
    rounds: list[DataFrame] = []
    edges = written(_normalize_edges(edges), f"{folder}/0")
    while not (rounds and edges.isEmpty()):
        mapping = prepare_lookup(
            edges.selectExpr(
                "explode(array(a, b)) AS node",
                f"IF({_precedes(len(rounds))}, a, b) AS near",
            )
            .groupBy("node")
            .agg(*columns(leader=f"min_by(near, {node_priority('near', len(rounds))})"))
        )
        rounds.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = written(
            _normalize_edges(relabelled.selectExpr("new_a AS a", "new_b AS b")),
            f"{folder}/{len(rounds)}",
        )
    return rounds


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
