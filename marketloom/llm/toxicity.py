"""Document toxicity scoring with the sentence classifier from `sentence_svm`."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from marketloom.llm.arrays import slice_batches
from marketloom.llm.batches import Batches, map_batches
from marketloom.llm.frames import (
    DOC_KEY,
    chance,
    materialize,
    text_digest,
    sanitize_text,
)
from marketloom.llm.sentence_svm import ToxicityModel, train
from marketloom.operators.joins import lookup

# Per-text overhead in bytes, counted against the sample budget to bound the sample's row count.
TEXT_OVERHEAD = 100


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes: int = 5 << 20,
    n_landmarks: int = 320,
    sentences_per_class: int | None = 5_000,
) -> ToxicityModel:
    """Train on `docs` (`doc_id`, `text`) that have `labels` (`doc_id`, `toxic`).

    Training uses a random sample of distinct, untruncated texts, up to `sample_bytes` per class.
    From these it samples `sentences_per_class` sentences, or uses all of them if None. The second
    training pass adds the highest-scoring sentence of each non-toxic text.

    Null ids, texts and labels are dropped, and a text is toxic if any of its labels is toxic.
    If a class is missing, the model scores texts that have words with the smoothed toxic rate.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    size_bytes = (octet_length("text") + TEXT_OVERHEAD).alias("bytes")
    doc_sizes = docs.select("doc_id", text_digest(), size_bytes).filter(
        col("bytes") <= sample_bytes
    )
    labelled_texts = materialize(
        lookup(
            doc_sizes,
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
            ["doc_id"],
        )
        .groupBy("digest", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    sampled_keys = broadcast(_sample_within_budget(labelled_texts, sample_bytes))
    sampled_docs = docs.select("doc_id", text_digest(), sanitize_text()).join(
        sampled_keys, DOC_KEY
    )
    sample = (
        sampled_docs.select("digest", "text", "toxic")
        .distinct()
        .toArrow()
        .sort_by("digest")
    )
    is_toxic = np.array(sample["toxic"], bool)
    return train(
        sample["text"].combine_chunks(), is_toxic, n_landmarks, sentences_per_class
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each `doc_id` in `docs` (`doc_id`, `text`) with a 0 to 1 `score`, without a shuffle.

    The score is the probability of toxicity assuming balanced classes. Every sentence is scored.
    Null texts and texts without words score 0, and duplicate rows get the same score. Empty input
    returns no rows.
    """

    def score_batches(batches: Batches) -> Batches:
        scorer = model.scorer()
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scorer(batch["text"])}
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    return map_batches(texts, score_batches, "doc_id long, score double")


def _sample_within_budget(texts: DataFrame, budget: int) -> DataFrame:
    """Randomly sample up to `budget` bytes per class, sorting only about twice that amount."""
    class_totals = broadcast(texts.groupBy("toxic").agg(F.sum("bytes").alias("total")))
    candidates = texts.join(class_totals, "toxic").filter(
        chance("digest") < 2 * budget / col("total")
    )
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy(chance("digest"))
    )
    return candidates.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= budget
    )
