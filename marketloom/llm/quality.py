"""Quality filtering of documents whose statistics are outliers for their language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from marketloom.llm.frames import materialize, materialize_for_join, sanitize_text
from marketloom.llm.robust_covariance import (
    chi_squared_quantile,
    fit_robust_covariance,
    squared_distance,
)
from marketloom.llm.text_statistics import STATISTICS, with_statistics

# Maps each statistic, transformed to be approximately normal, to its minimum standard deviation.
TRANSFORMS = {
    "ln(word_chars / n_words)": 0.04,
    "asin(sqrt(n_short_words / n_words))": 0.04,
    "sqrt(n_symbols / n_words)": 0.06,
    "sqrt(n_marks / n_words)": 0.08,
    "sqrt(n_upper_words / n_words)": 0.08,
    "sqrt(n_letterless_words / n_words)": 0.08,
    "sqrt(n_echo_words / n_words)": 0.06,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_dup_lines / n_lines)": 0.14,
}

# A document's reference group is the first of these groupings that is large enough.
GROUPING_LEVELS = (("lang", "source"), ("lang",), ())


@dataclass(frozen=True)
class QualityRules:
    """Settings for the two base rules and for the outlier test on documents that pass them.

    `support` is the assumed inlier fraction of a group, and a group needs `min_group` distinct
    documents. An inlier is kept with probability `confidence`. `noisy_words` is the word count at
    which sampling noise and writing style contribute equal variance to a text's statistics.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.55
    min_group: int = 50
    confidence: float = 0.99999
    noisy_words: int = 50

    def __post_init__(self):
        if (
            self.min_words < 1
            or not 0.5 <= self.support < 1
            or not 0 < self.confidence < 1
        ):
            raise ValueError(
                f"Words must be positive, and the shares between 0.5 and 1: {self}"
            )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Score `docs` (`doc_id`, `text`, `lang`, `source`) by robust Mahalanobis distance.

    Returns `doc_id`, `row_digest`, the text statistics, `base_failed`, `distance` and `kept`.

    Null, empty and short texts fail the base rules, get a null distance and are excluded from the
    fit. A null language or source forms its own group. Small groups fall back to their language,
    then to the whole corpus; if that is also too small, the document is kept with a null distance.
    Documents with identical statistics are deduplicated for fitting, so duplicates cannot bias the
    estimate. A document exactly at the threshold is kept. Empty input returns no rows.
    """
    group_keys = array(
        *(_null_safe_hash(level, *keys) for level, keys in enumerate(GROUPING_LEVELS))
    )
    texts = docs.select(
        "doc_id", _row_digest(), group_keys.alias("groups"), sanitize_text()
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    features = when(~base_failed, array(*map(expr, TRANSFORMS)))
    doc_stats = materialize(with_statistics(texts)).withColumns(
        {"base_failed": base_failed, "point": features}
    )

    points = materialize(
        doc_stats.filter(~base_failed).select("groups", "point").distinct()
    )
    reference_groups = materialize_for_join(
        _select_reference_groups(points, rules.min_group)
    )
    group_points = points.select(explode("groups").alias("group"), "point")
    reference_points = group_points.join(
        reference_groups.select("group"), "group", "left_semi"
    )
    estimates = fit_robust_covariance(
        reference_points, list(TRANSFORMS.values()), rules.support
    )

    length_correction = col("n_words") / (col("n_words") + rules.noisy_words)
    distance = when(
        ~base_failed, sqrt(length_correction * squared_distance(len(TRANSFORMS)))
    )
    threshold = chi_squared_quantile(rules.confidence, len(TRANSFORMS)) ** 0.5
    return (
        doc_stats.join(reference_groups, col("groups")[0] == col("own"), "left")
        .join(estimates, "group", "left")
        .select(
            "doc_id",
            "row_digest",
            *STATISTICS,
            "base_failed",
            distance.alias("distance"),
        )
        .withColumn(
            "kept", ~col("base_failed") & (coalesce("distance", lit(0)) <= threshold)
        )
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, preserving all columns."""
    rejected = (
        assess_quality(docs, rules).filter(~col("kept")).select("row_digest").distinct()
    )
    keyed_docs = docs.select(struct("*").alias("doc"), _row_digest())
    return keyed_docs.join(
        materialize_for_join(rejected), "row_digest", "left_anti"
    ).select("doc.*")


def _null_safe_hash(salt: int, *columns: str) -> Column:
    """Hash `columns` with their null flags, since Spark's built-in hash ignores nulls."""
    return xxhash64(lit(salt), *columns, *map(isnull, columns))


def _row_digest() -> Column:
    return _null_safe_hash(0, "doc_id", "text", "lang", "source").alias("row_digest")


def _select_reference_groups(points: DataFrame, min_group_size: int) -> DataFrame:
    """Map each finest-level group (`own`) to the narrowest enclosing `group` with enough points."""
    group_counts = points.groupBy("groups").count()
    levels = group_counts.select(
        col("groups")[0].alias("own"), "count", posexplode("groups")
    )
    levels = levels.withColumnsRenamed({"pos": "level", "col": "group"})
    eligible = (
        levels.groupBy("group")
        .agg(F.sum("count").alias("n"))
        .filter(col("n") >= min_group_size)
    )
    return (
        levels.join(eligible, "group")
        .groupBy("own")
        .agg(min_by("group", "level").alias("group"))
    )
