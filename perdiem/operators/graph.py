"""Graph algorithms as joins and aggregations over edge tables with ``source`` and ``target``.

Nodes are non-null values of any orderable type, such as structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perdiem.functions.keys import SORT_KEY, with_sort_key
from perdiem.operators.joins import HotKeys, find_hot_keys, fits_broadcast, salted_join
from perdiem.workspace import ScratchDirectory, truncate_lineage

_DANGLING_POOL_ID = -1
_ITERATIONS_PER_CHECKPOINT = 5


def linked_groups(memberships: DataFrame, member: str, link: str) -> DataFrame:
    """Group the members connected by shared ``link`` values, directly or transitively.

    Returns each member of a group of two or more, with the group's minimum member (``least``) and
    ``group_size``. Each link connects its members to one representative rather than pairwise.
    Memberships are deduplicated before the first shuffle, since duplicates would get the same salt.
    """
    memberships = with_sort_key(
        truncate_lineage(memberships.select(member, link).distinct()), link
    )
    representatives = (
        memberships.groupBy(SORT_KEY, link)
        .agg(F.min(member).alias("target"), F.count("*").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    edges = salted_join(
        memberships, representatives, link, find_hot_keys(memberships, link)
    )

    components = connected_components(
        edges.select(F.col(member).alias("source"), "target")
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("group_size")
    )
    members = salted_join(
        components, component_stats, "component", find_hot_keys(components, "component")
    )
    return members.select(F.col("node").alias(member), "least", "group_size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with an arbitrary member of its ``component``.

    Each iteration contracts every node into a leader at most two hops away, chosen by a new
    pseudo-random ordering. A star contracts in one iteration and any other graph shrinks by a
    constant factor, so even a long path takes a logarithmic number of iterations. Labels are then
    propagated back through the contractions.
    """
    spark = edges.sparkSession
    adjacency = _symmetrize_edges(edges)
    components = adjacency.select("node", F.col("neighbor").alias("component")).limit(0)
    contractions: list[tuple[DataFrame, int]] = []
    with ScratchDirectory(spark) as leader_scratch:
        edge_scratch = ScratchDirectory(spark)
        adjacency = edge_scratch.store(adjacency)
        while num_edges := adjacency.count():
            hot_nodes = find_hot_keys(adjacency, "node", num_edges)
            leaders = leader_scratch.store(
                _choose_leaders(adjacency, hot_nodes, seed=len(contractions))
            )
            contractions.append((leaders, num_edges))
            previous_scratch, edge_scratch = edge_scratch, ScratchDirectory(spark)
            adjacency = edge_scratch.store(
                _contract_edges(adjacency, leaders, hot_nodes)
            )
            previous_scratch.release()
        edge_scratch.release()

        for leaders, num_edges in reversed(contractions):
            leader_components = components.withColumnRenamed("node", "leader")
            hot_leaders = find_hot_keys(leaders, "leader", num_edges)
            components = salted_join(
                leaders, leader_components, "leader", hot_leaders, "left"
            ).select("node", F.coalesce("component", "leader").alias("component"))
        return truncate_lineage(components)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = F.stack(F.lit(2), "source", "target", "target", "source")
    return (
        edges.filter("source != target")
        .select(directions.alias("node", "neighbor"))
        .distinct()
    )


def _choose_leaders(adjacency: DataFrame, hot_nodes: HotKeys, seed: int) -> DataFrame:
    """Pick each node's min-hash neighbour, or that node's min-hash neighbour if its hash is lower."""
    hashed_neighbor = F.struct(
        F.xxhash64(F.lit(seed), "neighbor").alias("order"), "neighbor"
    )
    min_neighbors = adjacency.groupBy("node").agg(F.min(hashed_neighbor).alias("first"))
    one_hop = min_neighbors.withColumn("via", F.col("first.neighbor"))
    two_hop = salted_join(
        one_hop, min_neighbors.toDF("via", "second"), "via", hot_nodes
    )
    return two_hop.select(
        "node", F.least("first", "second")["neighbor"].alias("leader")
    )


def _contract_edges(
    adjacency: DataFrame, leaders: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    # Keep the original node in the row so that edges into a hot node still get different salts.
    with_source_leader = salted_join(
        adjacency, leaders.toDF("node", "source"), "node", hot_nodes
    )
    with_leaders = salted_join(
        with_source_leader, leaders.toDF("neighbor", "target"), "neighbor", hot_nodes
    )
    contracted_edges = with_leaders.filter("source != target").select(
        "source", "target"
    )
    return contracted_edges.toDF("node", "neighbor").distinct()


def pagerank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` by power iteration from a uniform distribution.

    Edges must have a positive ``weight``. A node distributes its score in proportion to its
    outgoing weights. A dangling node (one with no outgoing edges) distributes it evenly to all nodes.
    """
    edges = truncate_lineage(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    endpoints = F.stack(F.lit(2), "source", "weight", "target", F.col("weight") * 0)
    nodes = truncate_lineage(
        edges.select(endpoints.alias("node", "weight"))
        .groupBy("node")
        .agg(F.sum("weight").alias("outgoing"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    num_nodes, num_dangling = nodes.agg(
        F.count("*"), F.count_if(F.col("outgoing") == 0)
    ).first()
    if num_nodes == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))

    can_broadcast = fits_broadcast(nodes)
    transitions = truncate_lineage(
        _build_transition_matrix(edges, nodes, num_nodes, can_broadcast)
    )
    hot_nodes = HotKeys() if can_broadcast else find_hot_keys(transitions, "id")
    multiplicity = F.when(F.col("id") == _DANGLING_POOL_ID, num_dangling).otherwise(1)

    scores = (
        transitions.select("id")
        .distinct()
        .withColumn("score", multiplicity / num_nodes)
    )
    if can_broadcast:
        # Repartition by destination once to avoid a shuffle in each iteration's aggregation.
        transitions = transitions.repartition("to")
    for iteration in range(1, iterations + 1):
        incoming_score = F.sum(F.col("score") * F.col("share"))
        scores = (
            salted_join(
                transitions,
                F.broadcast(scores) if can_broadcast else scores,
                "id",
                hot_nodes,
            )
            .select(F.col("to").alias("id"), "score", "share")
            .groupBy("id")
            .agg(
                (
                    (1 - damping) * multiplicity / num_nodes + damping * incoming_score
                ).alias("score")
            )
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = truncate_lineage(scores)
    return nodes.join(scores, "id").select("node", "score")


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, can_broadcast: bool
) -> DataFrame:
    """Return the transition probability (``share``) from node ``id`` to node ``to``.

    A virtual pool node holds the total score of all dangling nodes: it receives whatever they
    receive and distributes it evenly to every node. Each iteration then needs one join and one
    aggregation, with no separate job to compute the dangling mass.
    """
    for endpoint in ("source", "target"):
        lookup_df = nodes.select(
            F.col("node").alias(endpoint),
            F.struct("id", "outgoing").alias(f"{endpoint}_"),
        )
        hot_nodes = HotKeys() if can_broadcast else find_hot_keys(edges, endpoint)
        edges = salted_join(
            edges,
            F.broadcast(lookup_df) if can_broadcast else lookup_df,
            endpoint,
            hot_nodes,
        )

    edge_transitions = edges.select(
        "source_.id",
        F.col("target_.id").alias("to"),
        (F.col("weight") / F.col("source_.outgoing")).alias("share"),
        (F.col("target_.outgoing") == 0).alias("to_dead_end"),
    )
    from_pool = nodes.select(
        F.lit(_DANGLING_POOL_ID), "id", F.lit(1 / num_nodes), F.col("outgoing") == 0
    )
    transitions = edge_transitions.union(from_pool)
    into_pool = (
        transitions.filter(F.col("to_dead_end") | (F.col("id") == _DANGLING_POOL_ID))
        .groupBy("id")
        .agg(
            F.lit(_DANGLING_POOL_ID),
            F.sum(F.when(F.col("to_dead_end"), F.col("share")).otherwise(0.0)),
        )
    )
    return transitions.drop("to_dead_end").union(into_pool)
