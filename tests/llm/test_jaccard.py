"""Test the sketch-based Jaccard join against brute-force comparison, using synthetic documents."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm import jaccard, key_counts
from marketloom.llm.jaccard import JaccardJoin, drop_near_duplicates
from marketloom.llm.parity_sketch import SimilarityConfig, sketch_cells
from marketloom.llm.queries import near_duplicates
from tests.llm.corpus import (
    assert_matches_definition,
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[n : n + width]) for n in starts)


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, min_percent: int = 75
) -> bool:
    n_shared = len(left & right)
    return bool(left) and 100 * n_shared >= min_percent * (
        len(left) + len(right) - n_shared
    )


def make_adversarial_rows() -> list[tuple]:
    """Build a large cluster with outliers, a shared passage, a chain and borderline pairs."""
    texts = [mutate_text(generate_text("group", 132), n, n % 12) for n in range(160)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, n % 25)}" for n in range(60)
    ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    for size in (3, 6, 24, 48, 63):
        words = generate_text(size, size * 4 // 3 + 4).split()
        texts += [
            " ".join(words),
            " ".join(words[: size + 4]),
            " ".join(words[-size - 3 :]),
        ]
    texts += ["Two words", "two  WORDS\n", "two words more", "ha " * 9, "HA " * 50]
    random.Random(5).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def join(spark):
    """Yield a join of the adversarial rows, sized so each group spans several blocks and tiles."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(key_counts, "BLOCK_BYTES", 60_000)
        patch.setattr(key_counts, "KEYS_PER_PARTITION", 10_000)
        patch.setattr(jaccard, "TILE_SHINGLES", 8_000)
        yield JaccardJoin(
            with_conflicting_columns(documents(spark, make_adversarial_rows()))
        )


def test_connected_components_match_brute_force(join):
    ids, shingle_sets = zip(
        *((doc_id, shingles(text)) for doc_id, text in make_adversarial_rows())
    )
    labels = list(range(len(ids)))
    for left, right in combinations(range(len(ids)), 2):
        if labels[left] != labels[right] and meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right]
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]

    def get_min_doc_id(component: int) -> int | None:
        return min(
            (
                i
                for i, label in zip(ids, labels)
                if label == component and i is not None
            ),
            default=None,
        )

    expected = zip(ids, map(len, shingle_sets), map(get_min_doc_id, labels))
    assert_same_rows(join.components().drop("digest").collect(), expected)


def test_pairs_and_classes_match_brute_force(join):
    rows = [row for row in make_adversarial_rows() if row[0] is not None]
    class_ids = {}
    for doc_id, text in rows:
        class_ids.setdefault(shingles(text), doc_id)
    pairs = [
        sorted((class_ids[a], class_ids[b]))
        for a, b in combinations(class_ids, 2)
        if meets_jaccard_threshold(a, b)
    ]
    assert_same_rows(join.pairs().collect(), pairs)

    classes = [
        (n, class_ids[shingles(text)] if shingles(text) else n) for n, text in rows
    ]
    assert_same_rows(
        join.classes().select("doc_id", "class_id").dropna().collect(), classes
    )


def test_links_are_counted_per_row(join):
    ids, shingle_sets = zip(
        *((doc_id, shingles(text)) for doc_id, text in make_adversarial_rows())
    )
    counts = [
        sum(meets_jaccard_threshold(left, right) for right in shingle_sets) - bool(left)
        for left in shingle_sets
    ]
    assert_same_rows(
        join.link_counts().select("doc_id", "n_links").collect(), zip(ids, counts)
    )


def test_sample_components_are_unchanged_after_shuffle_file_loss(spark, sample):
    result_df = near_duplicates(spark, sample)
    expected = result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected)
    assert_matches_definition(result_df, "near_duplicates", sample)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([30, 75, 90, 100]),
    st.integers(),
)
def test_sets_at_threshold_share_a_probe(n_shared, split_ratio, min_percent, seed):
    n_unshared = n_shared * (100 - min_percent) // min_percent
    words = [f"{seed}-{n}" for n in range(n_shared + n_unshared)]
    n_left_only = round(n_unshared * split_ratio)
    texts = pa.array(
        [" ".join(words[: n_shared + n_left_only]), " ".join(words[n_left_only:])]
    )
    cells = sketch_cells(texts, SimilarityConfig(1, min_percent))
    _, inverse, counts = np.unique(
        cells.hashes, return_inverse=True, return_counts=True
    )
    probes = cells.probes(counts[inverse])
    assert len(set(cells.hashes[probes])) < len(probes)
    assert (
        np.bitwise_count(np.bitwise_xor(*cells.sets.bit_sketches())).sum() <= n_unshared
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text("kept", 200)
    other_text = generate_text("other", 50)
    rows = [
        (5, text),
        (3, text + " end"),
        (3, text + " end"),
        (8, other_text),
        (9, other_text.title()),
    ]
    rows += [(10, other_text), (None, other_text), (20, None), (21, ""), (22, "")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 8, 20, 21, 22]


def test_handles_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()
