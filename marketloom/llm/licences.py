"""Finding licence notices with a trained paragraph classifier, in SQL functions alone.

A multinomial logistic regression over word unigrams and bigrams names a paragraph's licence family.
A lasso penalty leaves few weights, so the model travels inside the scan as literals. The margin
over the class of everything else is calibrated on held-out examples, and a finding is confirmed
only if the paragraph, with the lines next to it, also holds most of one of its family's notices.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    element_at,
    equal_null,
    exists,
    exp,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from marketloom.llm.frames import (
    DOC_KEY,
    chance,
    nested_literal,
    create_literal_df,
    evaluate_once,
    expand_duplicates,
    materialize,
    text_digest,
    text_or_empty,
)
from marketloom.llm.licence_notices import HARD_NEGATIVES, NOTICES, UNKNOWN

WORD_PATTERN = r"[a-z0-9\u00C0-\u1FFF]+"
CROSS_PERIOD_PATTERN = rf"({WORD_PATTERN})\. ?(?=({WORD_PATTERN}))"

# In training, the chance that a notice loses a word, and the most words put on each side of it.
WORD_DROPOUT_RATE = 0.08
CONTEXT_WORDS = 60


@dataclass(frozen=True)
class LicenceModel:
    """`weights` and `intercepts` have a number per family, as its lead over the unknown class."""

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: dict[str, list[dict]]
    slope: float = 1.0
    offset: float = 0.0

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Add to rows with `words` the likeliest `family`, its `margin` and its `probability`."""
        weights = nested_literal(self.weights, "map<string, array<double>>")
        leads = aggregate(
            _ngrams_in_vocabulary(list(self.weights)),
            nested_literal(self.intercepts, "array<double>"),
            lambda sums, ngram: zip_with(sums, weights[ngram], lambda a, b: a + b),
        )
        margin = array_max("leads")
        best = array_position("leads", margin).cast("int")
        return paragraphs.withColumn("leads", evaluate_once(leads)).withColumns(
            {
                "family": element_at(lit(self.families), best),
                "margin": margin,
                "probability": 1 / (1 + exp(-self.slope * margin - self.offset)),
            }
        )

    def nearest_template(self) -> Column:
        """The `template` of `family` with the greatest share of its bigrams, its `similarity`."""
        templates = nested_literal(
            self.templates,
            "map<string, array<struct<template: string, bigrams: array<string>>>>",
        )

        def compared(notice: Column) -> Column:
            shared = size(array_intersect(notice.bigrams, _bigrams()))
            similarity = coalesce(try_divide(shared, size(notice.bigrams)), lit(0.0))
            return struct(
                similarity.alias("similarity"), notice.template.alias("template")
            )

        return array_max(transform(templates[col("family")], compared))


def fit_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    examples: int = 6000,
) -> LicenceModel:
    """Train on this many `examples`, of which a quarter are held out for the calibration.

    An example is a notice with some words left out, a lookalike or nothing, often set in the words
    of one of a sample of `docs`. That teaches the model which words are ordinary in the corpus.
    """
    labelled = {**notices, UNKNOWN: HARD_NEGATIVES}
    rows = [
        {"family": name, "template": text}
        for name in labelled
        for text in labelled[name]
    ]
    wordings = (
        create_literal_df(docs.sparkSession, rows, "family: string, template: string")
        .withColumn("words", _extract_words(col("template")))
        .withColumn("bigrams", _bigrams())
        .collect()
    )
    templates = {
        name: [row.asDict() for row in wordings if row.family == name]
        for name in notices
    }
    vocabulary = sorted(
        {ngram for row in wordings for ngram in row.words + row.bigrams}
    )

    made = materialize(_generate_examples(docs, wordings, list(labelled), examples))
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "ngrams", "features")
    training = made.filter("NOT held_out").withColumn(
        "ngrams", _ngrams_in_vocabulary(vocabulary)
    )
    fitted = LogisticRegression(
        family="multinomial",
        regParam=3e-4,
        elasticNetParam=0.7,
        standardization=False,
        maxIter=30,
    ).fit(vectorizer.transform(training))

    def leads(numbers: Sequence[float]) -> list[float]:
        return [float(number - numbers[-1]) for number in numbers[:-1]]

    columns = zip(vocabulary, fitted.coefficientMatrix.toArray().T)
    weights = {ngram: leads(column) for ngram, column in columns if column.any()}
    model = LicenceModel(
        list(notices), weights, leads(fitted.interceptVector.toArray()), templates
    )
    return _calibrate_model(model, made.filter("held_out"))


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
    separator: str = "\n",
) -> DataFrame:
    """Classify every paragraph of `docs` (`doc_id`, `text`), split at the pattern `separator`.

    A break between two words that follow each other in a notice is only a wrap, and ends no
    paragraph. As a notice may also be wrapped where its wording differs, a paragraph is compared
    with the notices together with its two neighbours. Neither reaches across a blank line.

    Returns `doc_id`, the sorted `licences` that are confirmed, and all `findings`: the `paragraph`
    by the number of its first line from 0, `family`, `probability`, nearest `template`,
    `similarity` and `confirmed`.
    Paragraphs below `min_probability` are of the unknown class and are not listed.

    Null and empty texts have no findings. Equally likely families go by the order of the notices.
    Repeated rows get equal rows, and no documents give no rows.
    """
    classified = model.classify(_split_paragraphs(docs, model, separator)).withColumn(
        "is_found", (col("probability") >= min_probability) & (size("words") > 0)
    )

    is_found = col("is_found")
    opens = col("paragraph") == 0
    finding = struct(
        "paragraph",
        "family",
        "probability",
        "nearest.template",
        "nearest.similarity",
        (col("nearest.similarity") >= min_similarity).alias("confirmed"),
    )
    found = (
        classified.filter(is_found | opens)
        .withColumn(
            "words", evaluate_once(when(is_found, concat("before", "words", "after")))
        )
        .withColumn("nearest", when(is_found, model.nearest_template()))
        .groupBy(DOC_KEY)
        .agg(
            count_if(opens).alias("copies"),
            sort_array(collect_set(when(is_found, finding))).alias("findings"),
        )
    )
    families = F.filter("findings", lambda each: each.confirmed)["family"]
    licences = sort_array(array_distinct(families)).alias("licences")
    return expand_duplicates(found).select("doc_id", licences, "findings")


def _split_paragraphs(
    docs: DataFrame, model: LicenceModel, separator: str
) -> DataFrame:
    """The `words` of each unwrapped `paragraph`, and those of the ones `before` and `after` it."""
    notices = [notice for family in model.templates.values() for notice in family]
    wraps = {bigram for notice in notices for bigram in notice["bigrams"]}
    for notice in notices:
        wraps.update(
            map(". ".join, re.findall(CROSS_PERIOD_PATTERN, notice["template"].lower()))
        )

    def is_start(line: Column) -> Column:
        last = try_element_at(get("lines", line - 1), lit(-1))
        gap = when(get("stops", line - 1), ". ").otherwise(" ")
        across = concat(last, gap, get(get("lines", line), 0))
        return ~coalesce(across.isin(sorted(wraps)), lit(False))

    def unwrapped(start: Column, n: Column) -> Column:
        end = coalesce(get("starts", n + 1), size("lines"))
        return flatten(F.slice("lines", start + 1, end - start))

    def with_neighbours(words: Column, n: Column) -> Column:
        return struct(
            get("starts", n).alias("paragraph"),
            coalesce(get("paragraphs", n - 1), array()).alias("before"),
            words.alias("words"),
            coalesce(get("paragraphs", n + 1), array()).alias("after"),
        )

    split = evaluate_once(F.split(text_or_empty(), separator)).alias("split")
    stops = transform("split", lambda line: rtrim(line, lit(" \t\r")).endswith("."))
    return (
        docs.select("doc_id", text_digest(), split)
        .withColumn("lines", evaluate_once(transform("split", _extract_words)))
        .withColumn("stops", evaluate_once(stops))
        .withColumn(
            "starts",
            evaluate_once(F.filter(sequence(lit(0), size("lines") - 1), is_start)),
        )
        .withColumn("paragraphs", evaluate_once(transform("starts", unwrapped)))
        .select(*DOC_KEY, inline(transform("paragraphs", with_neighbours)))
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _bigrams() -> Column:
    firsts = F.slice("words", 1, greatest(size("words") - 1, lit(0)))
    return array_distinct(transform(firsts, _bigram_at))


def _bigram_at(word: Column, place: Column) -> Column:
    return concat(word, lit(" "), get("words", place + 1))


def _ngrams_in_vocabulary(vocabulary: list[str]) -> Column:
    """The different unigrams and bigrams of `words` that are in the `vocabulary`."""
    openers = sorted({ngram.split()[0] for ngram in vocabulary if " " in ngram})
    bigrams = transform(
        "words", lambda word, n: when(word.isin(openers), _bigram_at(word, n))
    )
    known = F.filter(concat("words", bigrams), lambda ngram: ngram.isin(vocabulary))
    return array_distinct(known)


def _generate_examples(
    docs: DataFrame, wordings: list, classes: list[str], count: int
) -> DataFrame:
    """Rows of `words`, the number of their class as `label`, and `held_out`."""
    choices = [
        {"label": classes.index(row.family), "words": row.words} for row in wordings
    ]
    choices += [{"label": classes.index(UNKNOWN), "words": []}] * (len(choices) // 2)
    pool = nested_literal(choices, "array<struct<label: int, words: array<string>>>")
    chosen = get(pool, (col("id") % len(choices)).cast("int"))

    # A context must not bring a notice of its own.
    signs = [row.bigrams for row in wordings if row.family != UNKNOWN]
    has_notice = exists(
        nested_literal(signs, "array<array<string>>"),
        lambda sign: 2 * size(array_intersect(sign, "bigrams")) > size(sign),
    )
    slots = count // 10
    contexts = (
        _sample_contexts(docs, slots)
        .withColumn("bigrams", evaluate_once(_bigrams()))
        .filter(~has_notice)
    )

    def side(start: int) -> Column:
        length = (2 * chance("id", lit(start)) - 1) * CONTEXT_WORDS
        words = F.slice("words", start, greatest(length.cast("int"), lit(0)))
        return coalesce(words, array())

    notice = F.filter(
        chosen.words, lambda _, place: chance("id", place, "slot") >= WORD_DROPOUT_RATE
    )
    return (
        docs.sparkSession.range(0, count, 1, 1)
        .withColumn("slot", pmod(xxhash64("id"), slots))
        .join(broadcast(contexts.select("slot", "words")), "slot", "left")
        .select(
            concat(side(1), notice, side(CONTEXT_WORDS + 1)).alias("words"),
            chosen.label.alias("label"),
            (floor(col("id") / len(choices)) % 4 == 0).alias("held_out"),
        )
    )


def _sample_contexts(docs: DataFrame, slots: int) -> DataFrame:
    """For up to `slots` numbers, a stretch of `words` from a random place in a random document."""
    share = 3 * slots / max(docs.count(), 1)
    words = _extract_words(text_or_empty()).alias("words")
    sampled = docs.filter(chance("text") < share).select(text_digest(), words)
    spare = greatest(size("words") - 2 * CONTEXT_WORDS, lit(0))
    stretch = F.slice(
        "words", (chance("digest") * spare).cast("int") + 1, 2 * CONTEXT_WORDS
    )
    slot = pmod("digest", slots).alias("slot")
    return sampled.groupBy(slot).agg(min_by(stretch, "digest").alias("words"))


def _calibrate_model(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Platt scaling: the chance that the likeliest family is right, from its margin."""
    truth = get(lit(model.families), col("label"))
    outcomes = model.classify(held_out).select(
        "margin", equal_null("family", truth).cast("int").alias("label")
    )
    margins = VectorAssembler(inputCols=["margin"], outputCol="features").transform(
        outcomes
    )
    scaling = LogisticRegression(regParam=1e-3, tol=1e-3).fit(margins)
    return replace(
        model, slope=float(scaling.coefficients[0]), offset=float(scaling.intercept)
    )
