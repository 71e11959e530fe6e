"""Tests for connected components and PageRank against brute-force implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from perdiem.operators.graph import connected_components, linked_groups, pagerank
from tests import brute_force
from tests.support import make_dataframe, max_shuffle_write_rows, tuples

EDGE_SCHEMA = "source int, target int"


def test_components_match_brute_force_on_chain_star_and_random_graphs(spark, at_scale):
    rng = random.Random(3)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1000, 1001 + n) for n in range(300)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (5000, 5000), (1, 0)]

    components = defaultdict(list)
    components_df = connected_components(make_dataframe(spark, EDGE_SCHEMA, edges))
    for node, component in tuples(components_df, "node", "component"):
        components[component].append(node)
    assert sorted(components.values()) == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_members_are_grouped_through_shared_links(spark):
    memberships = [
        ("c", 1),
        ("b", 1),
        ("b", 2),
        ("d", 2),
        ("d", 2),
        ("a", 3),
        ("a", 3),
        ("e", 4),
    ]
    groups_df = linked_groups(
        make_dataframe(spark, "who string, what int", memberships), "who", "what"
    )
    assert tuples(groups_df) == [("b", "b", 3), ("c", "b", 3), ("d", "b", 3)]


def test_skewed_link_key_avoids_pairwise_expansion(spark):
    skewed_df = spark.range(100_000).withColumn("link", F.lit("same"))
    groups_df = (
        linked_groups(skewed_df, "id", "link").groupBy("least", "group_size").count()
    )
    assert tuples(groups_df) == [(0, 100_000, 100_000)]


@pytest.mark.parametrize("dead_ends", [0, 10])
def test_pagerank_matches_brute_force_without_broadcasts(spark, at_scale, dead_ends):
    rng = random.Random(4)
    edges = [(n, (n + 1) % 40) for n in range(40)] + [
        (0, n) for n in range(1, 40 + dead_ends)
    ]
    edges += [(rng.randrange(40), rng.randrange(5)) for _ in range(100)]
    weighted_edges_df = make_dataframe(spark, EDGE_SCHEMA, edges).withColumn(
        "weight", F.lit(1)
    )
    scores = dict(tuples(pagerank(weighted_edges_df, 0.85, iterations=6)))
    assert scores == pytest.approx(brute_force.pagerank(edges, 0.85, 6), rel=1e-12)


def test_skewed_memberships_are_deduplicated_before_shuffle(spark, at_scale, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = [(0, 0)] * 3_000 + [(n % 200, n % 100) for n in range(6_000)]
    memberships_df = make_dataframe(spark, "member int, link int", rows)
    groups = []

    def collect_groups() -> None:
        groups.extend(tuples(linked_groups(memberships_df, "member", "link")))

    assert max_shuffle_write_rows(spark, collect_groups) < 3_000
    assert groups == [(n, n % 100, 2) for n in range(200)]
