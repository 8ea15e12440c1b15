"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

The model predicts the log odds that each node contains main text. Classifying nodes independently
could keep a paragraph inside a dropped sidebar, so predictions are decoded jointly: the selection
maximizes the sum of log odds, subject to every selected node having a selected parent.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketloom.llm.arrays import to_list_array, slice_batches
from marketloom.llm.batches import Batches, map_batches
from marketloom.llm.dom import Forest
from marketloom.llm.frames import sanitize_text
from marketloom.llm.node_features import extract_node_features
from marketloom.llm.practice_pages import MAIN_TEXT_ATTRIBUTE, SyntheticPage
from marketloom.sources.workspace import cached

PAGE_BYTES = 1 << 20
TRAINING_SCHEMA = "features array<float>, label boolean"

# Matches a split or a leaf in a Spark tree's `toDebugString`, which lists nodes in pre-order.
TREE_LINE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# A leaf's log odds, or a (feature, threshold, left, right) split where values <= threshold go left.
Tree = float | tuple


@dataclass(frozen=True)
class Extractor:
    """A boosted tree ensemble that can score a page's nodes in the same task that parses it."""

    trees: list[Tree]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(features.shape[1])
        stack = [(tree, np.arange(len(total))) for tree in self.trees]
        while stack:
            tree, nodes = stack.pop()
            if isinstance(tree, float):
                total[nodes] += tree
            elif len(nodes):
                feature, threshold, left, right = tree
                is_left = features[feature][nodes] <= np.float64(threshold)
                stack += [(left, nodes[is_left]), (right, nodes[~is_left])]
        return total

    def main_texts(self, pages: list[str | None]) -> list[str]:
        forest = Forest(pages)
        keep_mask = decode_hierarchy(
            forest, self.log_odds(extract_node_features(forest))
        ).tolist()
        bounds = [*forest.roots.tolist(), len(forest)]
        return [
            " ".join(
                filter(None, compress(forest.texts[start:stop], keep_mask[start:stop]))
            )
            for start, stop in zip(bounds, bounds[1:])
        ]


def decode_hierarchy(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of nodes to keep, pruning subtrees that do not increase the total log odds."""
    gains = log_odds.astype(float)
    for level in reversed(forest.levels):
        np.add.at(gains, forest.parent[level], np.maximum(gains[level], 0))
    return forest.along_paths((gains > 0) | (forest.depth == 0), np.logical_and)


def generate_training_pages(spark: SparkSession, num_pages: int = 800) -> DataFrame:
    """Generate synthetic pages (`html`) with varied layouts, labeled for `fit_extractor`."""

    def generate_html(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"html": [SyntheticPage(n).html for n in batch["id"].to_pylist()]}
            )

    return spark.range(0, num_pages, 1, 2).mapInArrow(generate_html, "html string")


def fit_extractor(
    labeled_pages: DataFrame, num_trees: int = 20, max_depth: int = 6
) -> Extractor:
    """Train on all `labeled_pages` (`html`), whose main text elements have `MAIN_TEXT_ATTRIBUTE`."""

    def build_examples(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", PAGE_BYTES):
            forest = Forest(batch["html"].to_pylist())
            has_label = np.array(
                [MAIN_TEXT_ATTRIBUTE in attributes for attributes in forest.attributes]
            )
            is_main = has_label[forest.parent] & np.array(list(map(bool, forest.texts)))
            features = extract_node_features(forest)
            rows = to_list_array(
                features.T.ravel(), np.full(len(forest), len(features))
            )
            yield pa.record_batch(
                {"features": rows, "label": forest.subtree_sums(is_main) > 0}
            )

    nodes = map_batches(
        labeled_pages.select(sanitize_text("html")), build_examples, TRAINING_SCHEMA
    )
    vectors = nodes.withColumns(
        {"features": array_to_vector("features"), "label": col("label").cast("int")}
    )
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        minInstancesPerNode=5,
        seed=0,
    )
    with cached(vectors) as training_data:
        model = classifier.fit(training_data)
    # Spark's GBT margin is half the log odds.
    weighted_trees = zip(model.trees, model.treeWeights)
    return Extractor(
        [
            _parse_tree(TREE_LINE_PATTERN.finditer(t.toDebugString), 2 * w)
            for t, w in weighted_trees
        ]
    )


def extract_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Replace the `html` column of `pages` with its extracted main `text`, without a shuffle.

    Character references are decoded, whitespace is collapsed, and blocks are joined with spaces in
    document order. The article title is included. Null pages, empty pages and pages with no main
    text produce an empty string. Malformed or truncated markup is parsed best-effort, and there is
    no page length limit. Duplicate rows produce identical rows, and empty input returns no rows.
    """
    pages = pages.drop("text").withColumn("html", sanitize_text("html"))

    def extract(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html", PAGE_BYTES):
            texts = pa.array(
                extractor.main_texts(batch["html"].to_pylist()), pa.string()
            )
            yield batch.append_column("text", texts).drop_columns("html")

    schema = pages.withColumn("text", lit("")).drop("html").schema.toNullable()
    return map_batches(pages, extract, schema)


def _parse_tree(matches: Iterator[re.Match], scale: float) -> Tree:
    feature, threshold, value = next(matches).groups()
    if value:
        return scale * float(value)
    return (
        int(feature),
        float(threshold),
        _parse_tree(matches, scale),
        _parse_tree(matches, scale),
    )
