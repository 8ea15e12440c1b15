"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches.

1. Sketch each document per size band and keep its rarest cells as probes, so that any similar
   sketch must share at least one. Most documents have no probes and are pruned here.
2. Deduplicate documents with identical shingle sets into a single node.
3. Join nodes on their probes. Nodes sharing a cell are assigned to one anchor, and cells with the
   same anchor are merged, so near-duplicates are paired once or twice rather than once per cell.
4. Compare each anchor's nodes in bounded tiles: first by set size, then by the Hamming distance
   of their sketches, and finally by their shingles.

When computing connected components, nodes that are already connected are not compared again. The
cost of a large near-duplicate cluster is then linear in its size, and its pairs are never listed.
"""

from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
)

from marketloom.functions.numbers import sums
from marketloom.llm.arrays import (
    from_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    to_byte_buffer,
    sum_by_group,
)
from marketloom.llm.frames import (
    DOC_KEY,
    expand_duplicates,
    materialize,
    materialize_for_join,
    join_by_doc_key,
    exclude_documents,
)
from marketloom.llm.key_counts import join_counts
from marketloom.llm.parity_sketch import (
    SketchCells,
    ShingleSets,
    SimilarityConfig,
    Tile,
    sketch_cells,
)
from marketloom.operators.graphs import connected_components
from marketloom.operators.joins import broadcast_if_small, lookup

CELLS_PER_BYTE = 0.11

# Approximate shingle count per tile side, and the fixed overhead added to each node's count.
TILE_SHINGLES = 600_000
NODE_OVERHEAD = 500

SKETCH_SCHEMA = (
    "doc_id long, digest long, copies long, n_shingles long, "
    "set_digest binary, novelty long, probes array<long>, shingles binary"
)


class JaccardJoin:
    """Similarity self-join of `docs` (`doc_id`, `text`). Sketching and candidate search are eager.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit
    hash. A text shorter than the shingle size forms a single shingle. Null and empty texts have no
    shingles and never match. Duplicate rows get identical results, the threshold is inclusive, and
    empty input gives empty output. Null ids are included but never chosen as a component id.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self.similarity = similarity
        extract_cells = partial(sketch_cells, similarity=similarity)
        sketches = materialize(
            join_counts(
                docs, extract_cells, CELLS_PER_BYTE, _with_probes, SKETCH_SCHEMA
            )
        )
        self._docs = sketches.select(*DOC_KEY, "copies", "n_shingles", "set_digest")
        self._nodes = materialize(_nodes(sketches))
        self._members = materialize(_assign_anchors(self._nodes))

    def components(self) -> DataFrame:
        """Return `doc_id`, `digest`, `n_shingles` and `component_id`, the lowest connected id."""
        labeled_nodes = _with_components(
            self._nodes.select("node", "set_digest", "first"), self._labels
        )
        component_ids = labeled_nodes.groupBy("component").agg(
            F.min("first").alias("component_id")
        )
        set_components = lookup(labeled_nodes, component_ids, ["component"]).select(
            "set_digest", "component_id"
        )
        return self._per_document(set_components, "component_id", col("doc_id"))

    def duplicates(self) -> DataFrame:
        """Return each `doc_id` and `digest` that has multiple `copies` or is not a component `leader`."""
        labeled_nodes = _with_components(
            self._nodes.select("node", "set_digest"), self._labels
        )
        distinct_docs = self._docs.groupBy(*DOC_KEY, "set_digest").agg(
            F.sum("copies").alias("copies")
        )
        members = distinct_docs.join(labeled_nodes, "set_digest")
        sort_key = struct(isnull("doc_id").alias("nameless"), *DOC_KEY)
        leaders = members.groupBy("component").agg(F.min(sort_key).alias("first"))
        flagged = lookup(members, leaders, ["component"])
        flagged = flagged.withColumn("leader", sort_key == col("first"))
        return flagged.filter("copies > 1 OR NOT leader").select(
            *DOC_KEY, "copies", "leader"
        )

    def classes(self) -> DataFrame:
        """Like `components`, but return `class_id`, the lowest id with an identical shingle set."""
        class_ids = self._nodes.select("set_digest", col("first").alias("class_id"))
        return self._per_document(class_ids, "class_id", col("doc_id"))

    def pairs(self) -> DataFrame:
        """Return all matching class pairs, with `class_a` < `class_b`. The result can be very large."""
        edges = self._links
        for endpoint in ("a", "b"):
            edges = edges.join(
                self._nodes.select("node", "first").toDF(endpoint, f"id_{endpoint}"),
                endpoint,
            )
        return edges.select(
            least("id_a", "id_b").alias("class_a"),
            greatest("id_a", "id_b").alias("class_b"),
        )

    def link_counts(self) -> DataFrame:
        """Like `components`, but return `n_links`, the count of other matching rows, including copies."""
        row_counts = self._docs.groupBy("set_digest").agg(F.sum("copies").alias("rows"))
        nodes = self._nodes.select("node", "set_digest").join(row_counts, "set_digest")
        symmetric_edges = self._links.union(self._links.select("b", "a")).toDF(
            "node", "other"
        )
        neighbor_counts = symmetric_edges.join(nodes, "node").select("other", "rows")
        partial_counts = nodes.select("node", (col("rows") - 1).alias("n_links")).union(
            neighbor_counts
        )
        totals = (
            partial_counts.groupBy("node").agg(*sums("n_links")).join(nodes, "node")
        )
        return self._per_document(
            totals.select("set_digest", "n_links"), "n_links", lit(0)
        )

    @cached_property
    def _links(self) -> DataFrame:
        """All pairs of matching nodes, with `a` < `b`."""
        singletons = self._members.withColumns(
            {"component": col("node"), "settled": lit(False)}
        )
        return materialize(
            self._compare(_build_pending_tiles(singletons), _find_all_edges).distinct()
        )

    @cached_property
    def _labels(self) -> DataFrame:
        """The `component` label of each `node` with at least one match."""
        members = self._members.withColumn("component", col("node"))
        labels = materialize(
            connected_components(
                self._compare(_assign_initial_tiles(members), _find_merge_edges)
            )
        )
        multi_block_members = _with_components(
            self._members.filter("blocks > 1"), labels
        )
        if multi_block_members.isEmpty():
            return labels
        tiles = _build_pending_tiles(
            materialize(_flag_largest_component(multi_block_members))
        )
        merges = connected_components(self._compare(tiles, _find_merge_edges)).toDF(
            "component", "into"
        )
        joined = _with_components(self._nodes.select("node"), labels).join(
            materialize(merges), "component", "left"
        )
        return materialize(
            joined.select("node", coalesce("into", "component").alias("component"))
        )

    def _compare(
        self, tiles: DataFrame, find_edges: Callable[[Tile], tuple]
    ) -> DataFrame:
        """Apply `find_edges` to each tile and return the resulting edges (`a`, `b`)."""
        similarity = self.similarity

        def compare_tile(rows: pa.Table) -> pa.Table:
            data, offsets = to_byte_buffer(rows["shingles"].combine_chunks())
            sets = ShingleSets(data.copy().view(np.uint64), np.diff(offsets) // 8)
            tile = Tile(
                sets,
                rows["is_left"].to_numpy(),
                rows["component"].to_numpy(),
                similarity,
            )
            return pa.table(dict(zip("ab", find_edges(tile))))

        assignments = tiles.select(
            "node", "anchor", "row", "column", "is_left", "component"
        )
        return (
            self._nodes.select("node", "shingles")
            .join(materialize_for_join(assignments), "node")
            .groupBy("anchor", "row", "column")
            .applyInArrow(compare_tile, "a long, b long")
        )

    def _per_document(
        self, set_values: DataFrame, name: str, default: Column
    ) -> DataFrame:
        candidate_docs = lookup(
            self._docs.filter(isnotnull("set_digest")), set_values, ["set_digest"]
        )
        pruned_docs = self._docs.filter(isnull("set_digest")).withColumn(name, default)
        return expand_duplicates(candidate_docs.unionByName(pruned_docs)).select(
            *DOC_KEY, "n_shingles", name
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each component of `docs`, preserving all columns.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of all columns.
    Texts without words are always kept.
    """
    duplicates = materialize(JaccardJoin(docs, similarity).duplicates())
    unique_docs = exclude_documents(docs, duplicates)
    leader_keys = duplicates.filter("leader").select(DOC_KEY)
    if not (n_leaders := leader_keys.count()):
        return unique_docs
    leader_rows = join_by_doc_key(
        docs, broadcast_if_small(leader_keys, n_leaders), "left_semi"
    )
    deduplicated = leader_rows.groupBy(DOC_KEY).agg(
        min_by("doc", xxhash64(to_json("doc"))).alias("doc")
    )
    return unique_docs.union(deduplicated.select("doc.*"))


def _with_probes(
    block: pa.RecordBatch, cells: SketchCells, counts: np.ndarray
) -> pa.Table:
    """Build one sketch row per document, keeping shingles only for documents with probes."""
    sets, n_docs = cells.sets, len(block)
    probes = cells.probes(counts)
    n_probes = sum_by_group(cells.owner[probes], None, n_docs)
    has_probes = n_probes > 0
    digests = [
        xxhash.xxh3_128_digest(sets[i]) if has_probes[i] else None
        for i in range(n_docs)
    ]
    n_unique_cells = sum_by_group(cells.owner, counts == 1, n_docs)
    n_cells = sum_by_group(cells.owner, None, n_docs)
    shingles = sets.take(np.flatnonzero(has_probes)).hashes.view(np.uint8)
    return pa.table(
        {
            "doc_id": block["doc_id"].cast(pa.int64()),
            "digest": block["digest"],
            "copies": block["copies"],
            "n_shingles": sets.sizes,
            "set_digest": pa.array(digests, pa.binary()),
            "novelty": 100 * n_unique_cells // np.maximum(n_cells, 1),
            "probes": to_list_array(cells.hashes[probes].view(np.int64), n_probes),
            "shingles": from_byte_buffer(
                shingles, lengths_to_offsets(8 * sets.sizes * has_probes), pa.binary()
            ),
        }
    )


def _nodes(sketches: DataFrame) -> DataFrame:
    """Build one `node` per distinct shingle set with probes, with its lowest document id as `first`.

    Nodes with a small fraction of unique cells get low node ids. They are central to their
    clusters, which makes them good anchors.
    """
    candidates = sketches.filter(isnotnull("set_digest"))
    distinct_sets = candidates.groupBy("set_digest", "n_shingles", "novelty").agg(
        F.min("doc_id").alias("first"),
        any_value("probes").alias("probes"),
        any_value("shingles").alias("shingles"),
    )
    return distinct_sets.withColumn(
        "node", shiftleft("novelty", 56) + monotonically_increasing_id()
    )


def _assign_anchors(nodes: DataFrame) -> DataFrame:
    """Group nodes so that any two sharing a probe have a common `anchor` (the pigeonhole join).

    `blocks` is the number of tile sides needed to hold the anchor's members.
    """
    weight = (col("n_shingles") + NODE_OVERHEAD).alias("weight")
    probes = nodes.select("node", weight, explode("probes").alias("probe"))
    min_nodes = (
        probes.groupBy("probe")
        .agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
        .filter("lowest < highest")
        .drop("highest")
    )
    neighbors = materialize(
        lookup(probes, min_nodes, ["probe"])
        .select("node", "weight", "lowest")
        .distinct()
    )
    # One hop merges the cells of a near-duplicate cluster. More would chain unrelated clusters.
    anchors = neighbors.groupBy("node").agg(F.min("lowest")).toDF("lowest", "anchor")
    members = (
        lookup(neighbors, anchors, ["lowest"])
        .select("anchor", "node", "weight")
        .distinct()
    )
    block_counts = members.groupBy("anchor").agg(
        _block_count(lit(True)).alias("blocks")
    )
    return lookup(members, block_counts, ["anchor"])


def _block_count(counted: Column) -> Column:
    total_weight = F.sum(counted.cast("int") * col("weight"))
    return least(ceil(total_weight / TILE_SHINGLES), count_if(counted))


def _assign_block(n_blocks: Column | str, salt: int = 0) -> Column:
    return pmod(xxhash64("anchor", "node", lit(salt)), n_blocks)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to up to two tiles so overlaps connect them. A small anchor has one tile."""
    tile_index = explode(
        array_distinct(array(_assign_block("blocks", 1), _assign_block("blocks", 2)))
    )
    return members.withColumn("row", tile_index).withColumns(
        {"column": col("row"), "is_left": lit(True)}
    )


def _with_components(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    joined = nodes.join(labels, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _flag_largest_component(members: DataFrame) -> DataFrame:
    """Flag the members of each anchor's largest component as `settled`."""
    component_sizes = members.groupBy("anchor", "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    joined = lookup(members, component_sizes.groupBy("anchor").agg(largest), ["anchor"])
    return joined.withColumn("settled", col("component") == col("largest"))


def _build_pending_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair of an anchor's members, except where both are `settled`."""
    is_settled = col("settled")
    block_counts = members.groupBy("anchor").agg(
        _block_count(~is_settled).alias("open"),
        _block_count(is_settled).alias("closed"),
    )
    block = when(is_settled, col("open") + _assign_block("closed")).otherwise(
        _assign_block("open")
    )
    n_partner_blocks = col("open") + when(is_settled, 0).otherwise(col("closed"))
    return (
        lookup(members, block_counts.filter("open > 0"), ["anchor"])
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .withColumns(
            {
                "row": least("block", "partner"),
                "column": greatest("block", "partner"),
                "is_left": col("block") <= col("partner"),
            }
        )
    )


def _find_merge_edges(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each component in a tile to the component it merges into."""
    old_labels, first_indices = np.unique(tile.component, return_index=True)
    new_labels = tile.merged()[first_indices]
    return old_labels[old_labels != new_labels], new_labels[old_labels != new_labels]


def _find_all_edges(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    pairs = [(source, target) for source, targets in tile.links() for target in targets]
    endpoints = tile.component[np.array(pairs, np.int64).reshape(-1, 2)]
    return endpoints.min(axis=1), endpoints.max(axis=1)
