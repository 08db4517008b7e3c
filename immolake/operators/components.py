"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration orders the nodes randomly and merges every node into its leader: the minimum of
itself and its neighbours. This shrinks any graph by a constant factor in expectation, so a path of
n nodes takes about log n iterations. Fully contracted components need no further work.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.operators.joins import lookup
from immolake.sources.scratch import drop_scratch_tables, materialize
from immolake.sources.sizing import materialize_for_join

JoinFunction = Callable[..., DataFrame]


def connected_components(edges: DataFrame, join: JoinFunction = lookup) -> DataFrame:
    """Label each ``node`` of a two-column table of undirected edges with its ``component``.

    The label is one of the component's nodes. Every iteration is materialized to truncate lineage
    and limit recomputation after an executor failure. Intermediate tables are dropped, leaving
    only the result. ``join`` is either ``lookup`` or ``measured_lookup``.
    """
    edges = materialize(edges.toDF("one", "other"))
    leader_mappings = []
    while not (leader_mappings and edges.isEmpty()):
        # Using each seed twice contracts a star graph in two iterations.
        leader_mappings.append(
            materialize(_select_leaders(edges, seed=len(leader_mappings) // 2))
        )
        edges = _contract_edges(edges, leader_mappings[-1], join)
    final_leaders = reduce(
        partial(_propagate_labels, join=join), reversed(leader_mappings)
    )
    components = materialize(final_leaders.toDF("node", "component"))
    drop_scratch_tables(edges, *leader_mappings)
    return components


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = edges.selectExpr(
        "explode(array(one, other)) AS node",
        f"least(struct(xxhash64({seed}, one) AS draw, one AS id),"
        f" struct(xxhash64({seed}, other) AS draw, other AS id)) AS first_end",
    )
    return endpoints.groupBy("node").agg(F.expr("min(first_end).id AS leader"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, join: JoinFunction
) -> DataFrame:
    """Replace the materialized edges with the distinct edges between their endpoints' leaders."""

    def join_leaders(df: DataFrame, endpoint: str, other_endpoint: str) -> DataFrame:
        return join(
            df,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            "inner",
            spread_by=other_endpoint,
        )

    partly_mapped_edges = materialize_for_join(join_leaders(edges, "one", "other"))
    contracted_edges = materialize(
        join_leaders(partly_mapped_edges, "other", "one")
        .filter("one_leader != other_leader")
        .selectExpr(
            "least(one_leader, other_leader) AS one",
            "greatest(one_leader, other_leader) AS other",
        )
        .distinct()
    )
    drop_scratch_tables(edges, partly_mapped_edges)
    return contracted_edges


def _propagate_labels(
    final_leaders: DataFrame, leaders: DataFrame, join: JoinFunction
) -> DataFrame:
    """Map the nodes of an earlier iteration to their final leaders."""
    joined_df = join(
        leaders,
        final_leaders.toDF("leader", "last_leader"),
        ["leader"],
        spread_by="node",
    )
    return joined_df.selectExpr("node", "coalesce(last_leader, leader) AS leader")
