"""SentencePiece encoding and decoding, with multiple distinct sampled segmentations per document.

Training on varied segmentations makes a model less sensitive to how words are split. Neither step
needs a shuffle: each encoding task builds and searches a lattice for each slice of its rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from marketloom.llm.arrays import to_list_array, chunk_by_size, slice_batches
from marketloom.llm.batches import Batches, map_batches
from marketloom.llm.gumbel_search import search_texts
from marketloom.llm.lattice import Lattice, PieceVocabulary
from marketloom.llm.vocabularies import TokenizerFile

SAMPLES_SCHEMA = (
    "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double, "
    "round_trip boolean"
)

# A lattice uses about 100 times as much memory as its input text.
LATTICE_BYTES = 1 << 20
DECODED_IDS = 1 << 20


def sample_segmentations(
    docs: DataFrame,
    model: TokenizerFile,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `samples` distinct segmentations per document (`doc_id`, `text`), one per row.

    Each segmentation is sampled in proportion to its probability raised to `alpha`. Rows contain
    the zero-based `sample` index, piece `ids`, `log_prob`, `log_inclusion` (the log inclusion
    probability) and `round_trip` (whether the ids decode to the normalised text).

    Sampling depends only on `doc_id`, `seed` and the text, so duplicate rows and retried tasks get
    the same samples. A null id is treated like any other key. A text with too few segmentations
    returns all of them with inclusion probability 1; a null or empty text returns one row with no
    ids. Texts are encoded in full, and ties between equally likely segmentations are broken by
    their Gumbel noise. Empty input returns no rows.
    """
    if samples < 1 or not 0 <= alpha <= 1:
        raise ValueError(
            "There must be a sample at least, and alpha must be from 0 to 1"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.content)

    def encode_batches(batches: Batches) -> Batches:
        vocabulary = None
        for batch in slice_batches(batches, budget=LATTICE_BYTES):
            vocabulary = vocabulary or PieceVocabulary(broadcast_model.value)
            yield _sample_batch(batch, vocabulary, samples, alpha)

    doc_id = col("doc_id").cast("long")
    seeded_docs = docs.select(doc_id, "text", xxhash64(doc_id, lit(seed)).alias("seed"))
    return map_batches(seeded_docs, encode_batches, SAMPLES_SCHEMA)


def decode(df: DataFrame, model: TokenizerFile) -> DataFrame:
    """Replace the `ids` column of `df` with the decoded `text`.

    Null and empty lists decode to empty text. Special ids are skipped, invalid UTF-8 bytes become
    U+FFFD, and an out-of-vocabulary id raises an error.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model.content)
    df = df.drop("text")

    def decode_batches(batches: Batches) -> Batches:
        vocabulary = None
        for batch in batches:
            vocabulary = vocabulary or PieceVocabulary(broadcast_model.value)
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, stop in chunk_by_size(lengths, DECODED_IDS):
                chunk = batch.slice(start, stop - start)
                decoded_bytes = vocabulary.decode(chunk["ids"]).to_pylist()
                texts = pa.array(
                    [raw.decode(errors="replace") for raw in decoded_bytes], pa.string()
                )
                yield chunk.append_column("text", texts).drop_columns("ids")

    schema = df.withColumn("text", lit("")).drop("ids").schema.toNullable()
    return map_batches(df, decode_batches, schema)


def _sample_batch(
    batch: pa.RecordBatch, vocabulary: PieceVocabulary, samples: int, alpha: float
) -> pa.RecordBatch:
    texts = vocabulary.normalised(batch["text"])
    lattice = Lattice(vocabulary, texts, alpha)
    searches = search_texts(lattice, batch["seed"].to_numpy().view(np.uint64), samples)
    row_indices, sample_indices, paths, log_probs, log_inclusions = zip(
        *(
            (row_index, sample_index, *sample, search.log_inclusion(sample))
            for row_index, search in enumerate(searches)
            for sample_index, sample in enumerate(search.found)
        )
    )
    ids = to_list_array(
        lattice.piece[np.concatenate(paths)], np.array(list(map(len, paths)))
    )
    expected_bytes = texts.take(pa.array(row_indices)).cast(pa.binary())
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(pa.array(row_indices)),
            "sample": pa.array(sample_indices, pa.int32()),
            "ids": ids,
            "log_prob": pa.array(log_probs),
            "log_inclusion": pa.array(log_inclusions),
            "round_trip": pc.equal(vocabulary.decode(ids), expected_bytes),
        }
    )
