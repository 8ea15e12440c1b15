"""From raw documents to training samples: filter, clean, deduplicate, decontaminate and encode.

Each stage is written as Parquet to the cluster's shared folder and read again by the next, so a
lost executor costs a part of one stage at most. With a work folder the stages are kept there
instead, and a run that was stopped goes on after the last one that it finished.
"""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from marketloom.llm.decontamination import drop_contaminated
from marketloom.llm.frames import materialize
from marketloom.llm.jaccard import drop_near_duplicates
from marketloom.llm.line_templates import drop_recurring_lines
from marketloom.llm.progress import StageCache
from marketloom.llm.quality import drop_low_quality
from marketloom.llm.queries import SEGMENTING_TOKENIZER, read
from marketloom.llm.segmentation import sample_segmentations
from marketloom.llm.vocabularies import TokenizerFile
from marketloom.session import build_session, step

log = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and outlier texts. A null language or source is its own group."""
    return drop_low_quality(docs.select(DOCUMENT_COLUMNS))


def strip_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate boilerplate lines across documents and recompute `n_chars`.

    Each line stays in the first document that contains it, so one copy of a heavily duplicated
    document remains. Documents that become blank are dropped. Documents with no lines removed,
    including null and empty ones, pass through unchanged.
    """
    cleaned = drop_recurring_lines(docs.select(DOCUMENT_COLUMNS), keep_first=True)
    has_dropped_lines = size("dropped_lines") > 0
    n_chars = when(has_dropped_lines, length("text")).otherwise(col("n_chars"))
    filtered_docs = cleaned.filter(~has_dropped_lines | col("text").rlike(r"\S"))
    return filtered_docs.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID per cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Texts with no words are kept."""
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct segmentations per text. A null or empty text yields one empty segmentation."""
    return sample_segmentations(docs, TokenizerFile.read(SEGMENTING_TOKENIZER))


# Every stage drops non-document input columns and returns an empty result for empty input.
STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_recurring_lines),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Stages already cached in `work_dir` for the same input files are skipped.
    """
    docs = read(spark, sf_dir, "documents")
    cache = (
        StageCache(work_dir, [docs, read(spark, sf_dir, "benchmark")])
        if work_dir
        else None
    )
    for stage_number, (name, stage_fn) in enumerate(STAGES, 1):
        compute = partial(stage_fn, spark, docs, sf_dir)
        with step(spark, name):
            docs = (
                cache.result(f"{stage_number}-{name}", compute)
                if cache
                else materialize(compute())
            )
            log.info("%s: %d rows", name, docs.count())
    if cache:
        log.info("The stages are stored in %s", cache.root)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("corpus_pipeline", description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--work", required=True, help="folder that keeps the result of each stage"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.data, args.work)


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(message)s")
    main()
