"""Finding benchmark text in documents with a prefix-filtered set join, in SQL functions alone.

Items are cut into windows, and a window is the set of its shingles, each with its offset. A stretch
of a document that holds enough of that set must hold one of its rarest few shingles, the prefix.
So only prefixes are joined, and a phrase that is common in the corpus proposes no candidates
unless a window consists of nothing else.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from marketloom.llm.frames import (
    DOC_KEY,
    materialize,
    text_digest,
    text_or_empty,
    exclude_documents,
)
from marketloom.operators.joins import lookup, union_all

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The most shingle hashes that are broadcast for one scan of the corpus: about 150 MB.
SHINGLES_PER_SCAN = 4_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Windows have `window` words and shingles `shingle`; a shorter item is one window.

    A stretch of a document matches a window of its length if it holds `min_percent` of the
    window's shingles in their places. At 100, the two are the same words in the same order.
    """

    window: int = 10
    shingle: int = 5
    min_percent: int = 100

    def __post_init__(self):
        if min(self.window, self.shingle) < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                f"Sizes must be positive and the share from 1 to 100: {self}"
            )

    def width(self) -> Column:
        return least(size("words"), lit(self.shingle))

    def offsets(self) -> Column:
        return sequence(lit(0), size("words") - self.width())

    def required(self) -> Column:
        return ceil(size(self.offsets()) * self.min_percent / 100)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Where windows of the `benchmark` (`item_id`, `text`) occur in `docs` (`doc_id`, `text`).

    Returns `doc_id`, `digest`, `n_words`, `spans` and the sorted distinct `item_ids`. Spans are the
    longest runs of matched words, as word numbers from 0 with the `end` left out. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A to Z in lower case.

    Null and empty texts have no words and match nothing, on either side. Repeated documents get
    equal rows, and repeated items count once. An item without an id marks spans but is not listed.
    With an empty benchmark nothing matches, and no documents give no rows.
    """
    sources = materialize(_build_windows(benchmark, matching))
    shingles = materialize(
        _build_shingles(sources.drop("item_id").distinct(), matching)
    )
    seen = _find_shingle_occurrences(docs, shingles, matching)
    sightings = seen.filter(col("shingle").isNotNull())
    hits = materialize(
        _verified(
            sightings, _select_prefix_shingles(shingles, sightings, matching), matching
        )
    )

    covered = explode(sequence("start", col("end") - 1)).alias("word")
    spans = (
        hits.select(*DOC_KEY, covered)
        .groupBy(DOC_KEY)
        .agg(_collect_ranges("word").alias("spans"))
    )
    items = (
        hits.select(*DOC_KEY, "window")
        .distinct()
        .join(sources.select("window", "item_id"), "window")
        .groupBy(DOC_KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    documents = seen.filter("opens_document").select(*DOC_KEY, "n_words")
    found = lookup(lookup(documents, spans, DOC_KEY, "left"), items, DOC_KEY, "left")
    return found.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which `find_leaks` finds nothing."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, matching).filter(size("spans") > 0)
    )


def _tokenize() -> Column:
    text = text_or_empty()
    letters = "abcdefghijklmnopqrstuvwxyz"
    # `lower` is much faster than `translate`, but would also change letters outside ASCII.
    folded = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, letters.upper(), letters)
    )
    return regexp_extract_all(folded, lit(WORD_PATTERN), 0).alias("words")


def _build_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Each `item_id` with the `words` of each of its windows, and their hash `window`."""
    items = benchmark.select("item_id", _tokenize()).filter(size("words") > 0)
    last_start = greatest(size("words") - matching.window + 1, lit(1))
    words = F.slice("words", col("start"), matching.window)
    return (
        items.withColumn("start", explode(sequence(lit(1), last_start)))
        .select("item_id", words.alias("words"), xxhash64(words).alias("window"))
        .distinct()
    )


def _build_shingles(windows: DataFrame, matching: MatchConfig) -> DataFrame:
    placed = windows.select(
        "*",
        matching.width().alias("width"),
        explode(matching.offsets()).alias("offset"),
    )
    return placed.withColumn("shingle", _shingle_at("offset"))


def _shingle_at(position: str) -> Column:
    return xxhash64(F.slice("words", col(position) + 1, col("width")))


def _find_shingle_occurrences(
    docs: DataFrame, shingles: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Every place where a benchmark shingle occurs, with the words around it.

    One row of each document, perhaps without a `shingle`, is marked `opens_document`. The corpus is
    filtered as it is scanned, so its text is never shuffled or read again.
    """
    count, widths = shingles.agg(
        count_distinct("shingle"), collect_set("width")
    ).first()
    widths = sorted(widths) or [matching.shingle]
    scans = max(1, math.ceil(count / SHINGLES_PER_SCAN))

    last_position = greatest(size("words") - col("width"), lit(0))
    places = (
        docs.select("doc_id", text_digest(), _tokenize())
        .withColumn("width", explode(lit(widths)))
        .withColumn("position", explode(sequence(lit(0), last_position)))
    )
    context_start = greatest(col("position") + col("width") - matching.window, lit(0))
    context = F.slice("words", context_start + 1, 2 * matching.window - col("width"))

    def scan(number: int) -> DataFrame:
        wanted = (
            shingles.select("shingle")
            .filter(pmod("shingle", scans) == number)
            .distinct()
        )
        opens = (col("position") == 0) & (col("width") == widths[0]) & lit(number == 0)
        return materialize(
            places.join(
                broadcast(wanted), _shingle_at("position") == col("shingle"), "left"
            )
            .filter(col("shingle").isNotNull() | opens)
            .select(
                *DOC_KEY,
                size("words").cast("long").alias("n_words"),
                opens.alias("opens_document"),
                "shingle",
                "position",
                context_start.alias("context_start"),
                when(col("shingle").isNotNull(), context).alias("context"),
            )
        )

    return union_all(map(scan, range(scans)))


def _select_prefix_shingles(
    shingles: DataFrame, sightings: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The rarest shingles of each window, one more than a match may lack."""
    frequencies = sightings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    by_rarity = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        lookup(shingles, frequencies, ["shingle"], "left")
        .withColumn("rarity", row_number().over(by_rarity))
        .filter(col("rarity") <= size(matching.offsets()) - matching.required() + 1)
        .filter(col("frequency").isNotNull())
        .select("shingle", "window", "words", "offset")
    )


def _verified(
    sightings: DataFrame, prefixes: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The stretches, from `start` to `end`, whose words match a `window`."""
    start = col("position") - col("offset")
    stretch = F.slice("context", col("start") - col("context_start") + 1, size("words"))

    def is_shared(offset: Column) -> Column:
        width = matching.width()
        return F.slice(stretch, offset + 1, width) == F.slice(
            "words", offset + 1, width
        )

    has_room = (col("start") >= 0) & (col("end") <= col("n_words"))
    contained = size(F.filter(matching.offsets(), is_shared)) >= matching.required()
    return (
        sightings.join(prefixes, "shingle")
        .withColumns({"start": start, "end": start + size("words")})
        .filter(when(has_room, contained))
        .select(*DOC_KEY, "window", "start", "end")
    )


def _collect_ranges(number: str) -> Column:
    """An aggregate that merges whole numbers into ranges."""
    numbers = sort_array(collect_set(number))
    following = transform(numbers, lambda value: value + 1)
    return zip_with(
        array_except(numbers, following),
        array_except(following, numbers),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
