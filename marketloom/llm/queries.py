"""Queries that run each corpus operator with production parameters on a Parquet data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    equal_null,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from marketloom.llm.backoff import score_documents
from marketloom.llm.decontamination import find_contamination
from marketloom.llm.extraction import (
    extract_text,
    fit_extractor,
    generate_training_pages,
)
from marketloom.llm.jaccard import JaccardJoin
from marketloom.llm.licences import fit_licence_model, scan_licences
from marketloom.llm.line_templates import drop_recurring_lines
from marketloom.llm.quality import assess_quality
from marketloom.llm.segmentation import sample_segmentations
from marketloom.llm.token_counts import count_tokens
from marketloom.llm.toxicity import fit_toxicity_model, score_toxicity
from marketloom.llm.vocabularies import TokenizerFile
from marketloom.sources.workspace import new_folder_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
SEGMENTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
TOXIC_SCORE = 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a leave-one-out trigram model."""
    return score_documents(read(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families mentioned in each document and the matching paragraphs."""
    docs = read(spark, data_dir, "documents")
    return scan_licences(docs, fit_licence_model(docs))


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents from each document's text."""
    cleaned = drop_recurring_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_dropped", size("dropped_lines").cast("long"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with a round-trip check."""
    model = TokenizerFile.read(SEGMENTING_TOKENIZER)
    return sample_segmentations(read(spark, data_dir, "documents"), model)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    components = JaccardJoin(read(spark, data_dir, "documents")).components()
    return components.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and the per-language, per-source outlier test."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = assess_quality(read(spark, data_dir, "documents"))
    return assessed.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, using a new cache if `cache_dir` is not given."""
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        TokenizerFile.read(COUNTING_TOKENIZER),
        cache_dir or new_folder_path(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the ids for model evaluation."""
    docs = read(spark, data_dir, "documents")
    held_out = equal_null(crc32(col("doc_id").cast("string")) % 3, lit(1))
    model = fit_toxicity_model(docs, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_text(pages, fit_extractor(generate_training_pages(spark)))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
