"""Iterative graph algorithms, checkpointed so that losing an executor costs only a few steps."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    xxhash64,
)

from marketloom.operators.joins import (
    SALT,
    broadcast_if_small,
    find_hot_keys,
    lookup,
    replicate_for_salts,
    with_salt,
)
from marketloom.operators.overlaps import MembershipGroups
from marketloom.session import shuffle_partitions
from marketloom.sources.workspace import cached, checkpoint, stage

STEPS_PER_CHECKPOINT = 6

# Minimum number of edges that justifies the overhead of an extra task.
EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (`a`, `b`) with its `component`, identified by a member node.

    Each step rehashes the nodes and merges each into the lowest-hashed of itself and its neighbours
    (randomised contraction; Bögeholz, Brand and Todor, 2020). The graph shrinks by a constant
    factor per step, so even long chains need only a logarithmic number of steps.
    """
    edges = checkpoint(edges.select("a", "b"))
    endpoint = explode(array("a", "b"))
    labels = (
        edges.select(endpoint.alias("node"))
        .distinct()
        .withColumn("component", col("node"))
    )
    step_counter = count()
    while edge_count := edges.count():
        step = next(step_counter)
        hashed_endpoints = [
            struct(xxhash64(column, lit(step)), col(column).alias("id"))
            for column in "ab"
        ]
        candidates = edges.select(
            endpoint.alias("merged"), least(*hashed_endpoints).alias("first")
        )
        merges = checkpoint(
            candidates.groupBy("merged").agg(F.min("first")["id"].alias("into"))
        )
        merges = broadcast_if_small(merges, 2 * edge_count)

        labels = _relabel_merged_nodes(labels, "component", merges)
        if (step + 1) % STEPS_PER_CHECKPOINT == 0:
            labels = checkpoint(labels)
        contracted_edges = _relabel_merged_nodes(
            _relabel_merged_nodes(edges, "a", merges), "b", merges
        ).filter("a != b")
        canonical_edges = contracted_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        # A checkpoint would keep Spark's size estimate, whose digits triple with each step's joins.
        edges = stage(canonical_edges.distinct())
    return labels


def _relabel_merged_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges, col(column) == col("merged"), "left")
    return joined.withColumn(column, coalesce("into", column)).drop("merged", "into")


class CoMembershipGraph:
    """Graph of the members of `groups`, with edges weighted by the number of shared groups.

    The `member_pairs` from small groups become edges. In large groups (`groups.crowds`), scores are
    summed per group and joined back, so their pairs are never materialised. Members get numeric ids,
    which are cheaper to shuffle. Neither members nor scores are broadcast, as that would route them
    through the driver at each step.
    """

    def __init__(self, groups: MembershipGroups, member_pairs: DataFrame):
        large_groups = groups.crowds.filter("size > 1")
        partial_weights = member_pairs.select(
            "member", "shared", lit(0).alias("crowds")
        ).union(large_groups.select("member", col("size") - 1, lit(1)))
        members = partial_weights.groupBy("member").agg(
            F.sum("shared").alias("weight"), F.sum("crowds").alias("crowds")
        )
        self.members = checkpoint(
            members.withColumn("node", monotonically_increasing_id())
        )
        self.size = self.members.count()

        members = self.members.hint("merge")
        weight = col("weight")
        targets = members.select("member", "node").toDF("partner", "target")
        edges = (
            member_pairs.join(members, "member")
            .join(targets, "partner")
            .select("node", "target", (col("shared") / weight).alias("share"))
        )
        # Self-loops subtract a member's own contribution to group sums and carry its state forward.
        self_loops = self.members.select("node", "node", -col("crowds") / weight)
        self.edges = checkpoint(edges.union(self_loops))
        max_partitions = shuffle_partitions(member_pairs.sparkSession)
        # Use at least two partitions, as Spark would reshuffle a single partition for every join.
        self.tasks = min(2 + self.edges.count() // EDGES_PER_TASK, max_partitions)
        self.hubs = find_hot_keys(self.edges, "node")

        links = large_groups.join(members, "member").select(
            "group", "node", (1 / weight).alias("share")
        )
        self.crowd_count = groups.crowd_count
        self.links = checkpoint(links) if self.crowd_count else links

    def pagerank(self, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
        """Return each `member` with its weighted PageRank `score`, within a relative `tolerance`.

        The graph is undirected, so Chebyshev acceleration applies and needs about a third as many
        steps as power iteration. Scores are kept at a mean of 1 until the final normalisation.
        """
        # With large groups each step reads its state twice, so chaining would double the plan per step.
        checkpoint_interval = 1 if self.crowd_count else STEPS_PER_CHECKPOINT
        weights = self.members.select("node", "weight").hint("merge")
        state = self.members.withColumns(
            dict.fromkeys(["plain", "score", "earlier"], lit(1.0))
        )
        relaxation_factors = _chebyshev_weights(damping)
        # Partition and sort the edges once, so that each join shuffles only the scores.
        salted_edges = with_salt(self.edges, "node", self.hubs, ["target"])
        salted_edges = salted_edges.repartition(
            self.tasks, "node", SALT
        ).sortWithinPartitions("node", SALT)
        with cached(salted_edges) as edges:
            while True:
                for _, factor in zip(range(checkpoint_interval), relaxation_factors):
                    extrapolated = factor * col("plain") + (1 - factor) * col("earlier")
                    state = state.select("node", extrapolated, "score").toDF(
                        "node", "score", "earlier"
                    )
                    state = self._with_plain_step(edges, state, damping)
                state = checkpoint(state.join(weights, "node"))
                if _relative_error_bound(state, damping) <= tolerance:
                    member_scores = state.join(self.members.hint("merge"), "node")
                    return member_scores.select(
                        "member", (col("plain") / self.size).alias("score")
                    )

    def _with_plain_step(
        self, edges: DataFrame, state: DataFrame, damping: float
    ) -> DataFrame:
        """Add `plain`: the score after one unaccelerated power iteration step."""
        scores = replicate_for_salts(state, "node", self.hubs).hint("merge")
        messages = edges.join(scores, ["node", SALT]).selectExpr(
            "target AS node",
            "share * score AS inflow",
            "if(node = target, score, NULL) AS score",
            "if(node = target, earlier, NULL) AS earlier",
        )
        if self.crowd_count:
            scores_by_group = self.links.join(state.hint("merge"), "node").groupBy(
                "group"
            )
            group_totals = scores_by_group.agg(expr("sum(share * score) AS inflow"))
            group_messages = lookup(
                self.links,
                broadcast_if_small(group_totals, self.crowd_count),
                ["group"],
            )
            messages = messages.unionByName(
                group_messages.select("node", "inflow"), allowMissingColumns=True
            )
        return messages.groupBy("node").agg(
            (1 - damping + damping * F.sum("inflow")).alias("plain"),
            F.max("score").alias("score"),
            F.max("earlier").alias("earlier"),
        )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev relaxation factors, starting with 1 for the initial state and first step."""
    yield from (1.0, 1.0)
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        yield factor


def _relative_error_bound(state: DataFrame, damping: float) -> float:
    """Return an upper bound on any score's relative error, based on the one-step residual.

    Errors propagate the same way as scores, so the error is small if the residual is uniformly small
    relative to the teleport term or to the node weights (a fixed point of the transition matrix).
    """
    residual = F.abs(col("plain") - col("score"))
    weight = col("weight")
    weighted_residual = F.max(residual / weight) * F.max(
        try_divide(weight, F.abs("plain"))
    )
    bound = state.agg(
        least(F.max(residual), weighted_residual) / (1 - damping)
    ).first()[0]
    return bound or 0.0
