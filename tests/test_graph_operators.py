"""Tests comparing co-occurrence counts, connected components and PageRank with brute-force results."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from marketloom.analytics.baskets import compute_centrality, product_pagerank
from marketloom.operators import graphs, joins, overlaps
from marketloom.operators.graphs import connected_components
from marketloom.operators.overlaps import MembershipGroups
from marketloom.session import create_small_df
from tests.support import assert_same_rows, select


def count_cooccurrences(rows: list[tuple]) -> Counter:
    groups = {}
    for group, member in rows:
        groups.setdefault(group, set()).add(member)
    return Counter(
        pair for members in groups.values() for pair in combinations(sorted(members), 2)
    )


@pytest.mark.parametrize(
    "small_rows", [0, 6, 1000], ids=["all crowds", "mixed", "no crowds"]
)
def test_pair_and_partner_counts_match_brute_force(spark, monkeypatch, small_rows):
    monkeypatch.setattr(overlaps, "TILE_SIDE", 4)
    rng = random.Random(5)
    sizes = [1, 2, 3, 5] * 8 + [9, 9, 14, 14, 40]
    rows = [
        (g, f"m{rng.randrange(50)}")
        for g, size in enumerate(sizes)
        for _ in range(size)
    ]
    rows += [(100, "alone")] * 10 + [
        (group, m) for group in (101, 102) for m in "tuvwxyz"
    ]
    df = create_small_df(spark, rows, "g int, m string")
    groups = MembershipGroups.of(df, "g", "m", small_rows)
    pair_counts = count_cooccurrences(rows)

    repeated_pairs = [
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    ]
    assert_same_rows(groups.repeated_pairs().collect(), repeated_pairs)
    partner_counts = Counter(member for pair in pair_counts for member in pair)
    assert_same_rows(
        groups.partner_counts(groups.small_ties()).collect(), partner_counts.items()
    )
    assert_same_rows(
        groups.group_counts().collect(), Counter(m for _, m in set(rows)).items()
    )
    assert groups.count() == len({group for group, _ in rows})


def test_large_group_avoids_pairwise_expansion_and_tiling(spark, monkeypatch):
    """Enumerating or tiling the large group's pairs would produce tens of billions of rows."""
    monkeypatch.setattr(overlaps, "TILE_SIDE", 1)
    large_group_df = spark.range(200_000).selectExpr("0 AS g", "id AS m")
    groups = MembershipGroups.of(
        large_group_df.union(create_small_df(spark, [(1, 5), (1, 9)], "g int, m long")),
        "g",
        "m",
    )

    assert groups.repeated_pairs().collect() == [(5, 9, 2)]
    partner_counts_df = groups.partner_counts(groups.small_ties())
    assert partner_counts_df.groupBy("partners").count().collect() == [
        (199_999, 200_000)
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_connected_components_of_chain_star_and_pair(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    edges = [
        *pairwise(range(300)),
        *[(300, leaf) for leaf in range(301, 400)],
        (401, 400),
    ]
    components = {}
    for node, label in connected_components(
        create_small_df(spark, edges, "a int, b int")
    ).collect():
        components.setdefault(label, []).append(node)
    expected = [list(range(300)), list(range(300, 400)), [400, 401]]
    assert sorted(map(sorted, components.values())) == expected


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_pagerank_approximates_linear_system_solution(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    pair_counts = count_cooccurrences(
        select("SELECT order_id, product_id FROM order_items", data_dir)
    )
    node_index = {
        product: n
        for n, product in enumerate({p for pair in pair_counts for p in pair})
    }
    num_nodes = len(node_index)
    weights = np.zeros((num_nodes, num_nodes))
    for (a, b), count in pair_counts.items():
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = count
    coefficients = np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0)
    solution = np.linalg.solve(coefficients, np.full(num_nodes, 0.15) / num_nodes)

    ranked = product_pagerank(spark, data_dir).collect()
    assert sorted(row.product_id for row in ranked) == sorted(node_index)
    for product, degree, score in ranked:
        assert degree == np.count_nonzero(weights[node_index[product]])
        assert score == pytest.approx(solution[node_index[product]], rel=1e-3)


def test_pagerank_does_not_broadcast_scores_or_reshuffle_edges(spark, monkeypatch):
    plans, original_checkpoint = [], graphs.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(graphs, "checkpoint", capture_plan_and_checkpoint)
    star_df = spark.range(1, 101).selectExpr("id AS g", "explode(array(0, id)) AS m")
    ranked = compute_centrality(MembershipGroups.of(star_df, "g", "m")).collect()

    assert not any("BroadcastExchange" in plan for plan in plans)
    source_node_shuffles = re.findall(
        r"Exchange hashpartitioning\(node\S+ _salt.*ENSURE", plans[-1]
    )
    assert len(source_node_shuffles) == graphs.STEPS_PER_CHECKPOINT
    hub_score = (1 + 0.85 * 100) / (1.85 * 101)
    expected = {0: hub_score} | dict.fromkeys(range(1, 101), (1 - hub_score) / 100)
    assert {row.product_id: row.score for row in ranked} == pytest.approx(
        expected, rel=1e-3
    )


def test_query_planning_scales_to_many_iterations_on_long_chain(spark):
    chain_df = spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    assert (
        connected_components(chain_df).groupBy("component").count().first()["count"]
        == 50_001
    )
