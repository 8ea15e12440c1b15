"""Token counts cached by text digest, so each text is encoded only once per tokenizer."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, sha2, unhex

from marketloom.llm.arrays import slice_batches
from marketloom.llm.batches import Batches, map_batches
from marketloom.llm.frames import materialize, sanitize_text
from marketloom.llm.vocabularies import TokenizerFile
from marketloom.operators.joins import broadcast_if_small, lookup
from marketloom.sources.files import exists

CACHE_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """Token counts keyed by the text's SHA-256, in a Parquet table partitioned by tokenizer version.

    The table is append-only. Duplicate digests from concurrent or interrupted runs always have
    the same count and are deduplicated on read.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile):
        self.spark = spark
        self.path = f"{cache_dir}/tokenizer={tokenizer.version()}"

    def counts(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], CACHE_SCHEMA).limit(0)
        cached_counts = self.spark.read.schema(CACHE_SCHEMA).parquet(self.path)
        return cached_counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, counts: DataFrame) -> None:
        counts.distinct().write.mode("append").parquet(self.path)


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    content: Column | str = "text",
) -> DataFrame:
    """Return `n_bytes` (UTF-8) and `n_tokens` for each `doc_id`, adding new counts to the cache.

    `content` is the normalised text to hash and tokenize. It defaults to the raw text, since any
    change, even to whitespace, changes the output of a byte-level tokenizer.

    Null content is treated as empty, with zero bytes and tokens. Texts are not truncated. Duplicate
    texts and rows share one cache entry but each get an output row. Empty input returns no rows.
    """
    cache = TokenCountCache(docs.sparkSession, cache_dir, tokenizer)
    texts = (
        docs.select("doc_id", content)
        .toDF("doc_id", "text")
        .select("doc_id", sanitize_text())
    )
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    doc_digests = materialize(texts.select("doc_id", n_bytes, "digest"))

    # Pick one document per uncached digest, so a heavily duplicated text cannot skew one task.
    representatives = doc_digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    cache_misses = materialize(
        representatives.join(cache.counts(), "digest", "left_anti")
    )
    if miss_count := cache_misses.count():
        uncached = lookup(
            texts,
            broadcast_if_small(cache_misses, miss_count),
            ["doc_id", "digest"],
            "left_semi",
        )
        cache.append(
            _compute_token_counts(uncached.select("digest", "text"), tokenizer)
        )
    return lookup(doc_digests, cache.counts(), ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(
        (tokenizer.library, tokenizer.content)
    )

    def count_batch_tokens(batches: Batches) -> Batches:
        counter = None
        for batch in slice_batches(batches, budget=1 << 20):
            counter = counter or TokenizerFile(*tokenizer_broadcast.value).counter()
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": counter(batch["text"])}
            )

    return map_batches(texts, count_batch_tokens, CACHE_SCHEMA)
