"""Exact co-occurrence counts for members of groups, robust to heavily skewed group sizes.

Pairs are fully enumerated only within small groups, which bounds the pairs per row. In large groups
(`crowds`), a member is never paired within its own largest group: that group's contribution comes
from a single lookup or from its size. The largest group overall therefore generates no pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from marketloom.functions.numbers import zero_if_null
from marketloom.operators.joins import broadcast_if_small, lookup
from marketloom.session import shuffle_partitions
from marketloom.sources.workspace import checkpoint

# Groups with more rows than this are treated as large.
SMALL_GROUP_ROWS = 256

# Large-group joins are salted into tiles of about this many members per side, to balance tasks.
TILE_SIDE = 512


@dataclass(frozen=True)
class MembershipGroups:
    """Deduplicated group memberships, split into small and large groups.

    `small` has one row per small group with its sorted `members`. `crowds` holds the large groups,
    with one row per `group` and `member`, the group's `size`, and the size and key of the member's
    `largest` large group.
    """

    small: DataFrame
    crowds: DataFrame
    crowd_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group: str,
        member: str,
        size_threshold: int = SMALL_GROUP_ROWS,
    ) -> MembershipGroups:
        """Build the groups from a DataFrame that may contain duplicate memberships."""
        df = df.select(group, member).toDF("group", "member")
        large_groups = df.groupBy("group").count().filter(col("count") > size_threshold)
        large_groups = checkpoint(large_groups.select("group"))
        num_large = large_groups.count()
        large_groups = broadcast_if_small(large_groups, num_large)
        if num_large:
            large_members = checkpoint(
                df.join(large_groups, "group", "left_semi").distinct()
            )
            large_df = checkpoint(_with_group_sizes(large_members, num_large))
            df = df.join(large_groups, "group", "left_anti")
        else:
            # `limit(0)` lets Spark prune the large-group branches from downstream plans.
            large_df = _with_group_sizes(df.limit(0), num_large)

        members = sort_array(collect_set("member")).alias("members")
        return cls(
            checkpoint(df.groupBy("group").agg(members).select("members")),
            large_df,
            num_large,
        )

    def count(self) -> int:
        return self.small.count() + self.crowd_count

    def group_counts(self) -> DataFrame:
        """Return each `member` with the `count` of groups it belongs to."""
        small_members = self.small.select(explode("members").alias("member"))
        return (
            small_members.union(self.crowds.select("member")).groupBy("member").count()
        )

    def small_pairs(self) -> DataFrame:
        """Return member pairs `a` < `b`, once for each small group they share."""
        exploded_df = self.small.select(
            "members", posexplode("members").alias("place", "a")
        )
        later_members = F.slice("members", col("place") + 2, size("members"))
        return exploded_df.select("a", explode(later_members).alias("b"))

    def small_ties(self) -> DataFrame:
        """Return each `member` and `partner` with their number of `shared` small groups."""
        return (
            self.small_pairs()
            .groupBy("a", "b")
            .count()
            .select(stack(lit(2), "a", "b", "b", "a"), "count")
            .toDF("member", "partner", "shared")
        )

    def repeated_pairs(self) -> DataFrame:
        """Return member pairs `a` < `b` that share two or more groups, with the `shared` count.

        If a pair shares two large groups, the smaller is neither member's largest, so the pair is
        generated there. The only shared group that can go uncounted is the smaller of the two
        members' largest groups, which is checked with a lookup.
        """
        large_pairs = self._meet(self._lesser_crowds(), self._lesser_crowds()).filter(
            "a < b"
        )
        pair_counts = self.small_pairs().union(large_pairs).groupBy("a", "b").count()
        for side in ("a", "b"):
            largest_df = (
                self._largest_crowds()
                .select("member", "largest")
                .toDF(side, f"largest_{side}")
            )
            pair_counts = lookup(pair_counts, largest_df, [side], "left")

        a_has_smaller = col("largest_a") < col("largest_b")
        join_keys = {
            "group": least("largest_a", "largest_b")["group"],
            "member": when(a_has_smaller, col("b")).when(~a_has_smaller, col("a")),
        }
        memberships = self.crowds.select("group", "member", lit(1).alias("missed"))
        joined_df = lookup(
            pair_counts.withColumns(join_keys), memberships, list(join_keys), "left"
        )
        shared = (col("count") + zero_if_null("missed")).alias("shared")
        return joined_df.select("a", "b", shared).filter("shared > 1")

    def partner_counts(self, small_pair_counts: DataFrame) -> DataFrame:
        """Count the distinct `partners` each `member` shares a group with, omitting zero counts."""
        large_pairs = self._meet(self._lesser_crowds(), self.crowds).filter("a != b")
        pairs = small_pair_counts.select("member", "partner").union(large_pairs)
        largest_df = self._largest_crowds()
        joined_df = lookup(
            pairs, largest_df.select("member", "group"), ["member"], "left"
        )
        memberships = self.crowds.select("group", col("member").alias("partner"))
        outside_largest = lookup(
            joined_df, memberships, memberships.columns, "left_anti"
        ).distinct()
        counts = largest_df.select("member", (col("size") - 1).alias("partners")).union(
            outside_largest.select("member", lit(1))
        )
        totals = counts.groupBy("member").agg(F.sum("partners").alias("partners"))
        return totals.filter("partners > 0")

    def _largest_crowds(self) -> DataFrame:
        return self.crowds.filter(col("group") == col("largest.group"))

    def _lesser_crowds(self) -> DataFrame:
        return self.crowds.filter(col("group") != col("largest.group"))

    def _meet(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Pair members of `left` (as `a`) and `right` (as `b`) with a salted join on `group`."""

        def count_tiles(df: DataFrame, alias: str) -> DataFrame:
            return df.groupBy("group").agg(ceil(F.count("*") / TILE_SIDE).alias(alias))

        tile_counts = count_tiles(left, "tiles_a").join(
            count_tiles(right, "tiles_b"), "group"
        )

        def add_salt(df: DataFrame, side: str, other: str) -> DataFrame:
            return lookup(
                df, broadcast_if_small(tile_counts, self.crowd_count), ["group"]
            ).select(
                "group",
                col("member").alias(side),
                pmod(xxhash64("member"), f"tiles_{side}").alias(f"tile_{side}"),
                explode(sequence(lit(0), col(f"tiles_{other}") - 1)).alias(
                    f"tile_{other}"
                ),
            )

        join_keys = ["group", "tile_a", "tile_b"]
        salted_left = add_salt(left, "a", "b").repartition(
            shuffle_partitions(left.sparkSession), *join_keys
        )
        return salted_left.join(
            add_salt(right, "b", "a").hint("merge"), join_keys
        ).select("a", "b")


def _with_group_sizes(memberships: DataFrame, num_groups: int) -> DataFrame:
    sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    sized_df = lookup(memberships, broadcast_if_small(sizes, num_groups), ["group"])
    largest_df = sized_df.groupBy("member").agg(
        F.max(struct("size", "group")).alias("largest")
    )
    return lookup(sized_df, largest_df, ["member"])
