"""Dropping boilerplate lines by their log templates, in SQL functions alone.

Lines are parsed with a tree of fixed depth (He, Zhu, Zheng and Lyu, 2017). Tokens with a digit are
masked. The first level of the tree is a line's token count, and the next are its leading tokens.

The published parser compares the lines of a leaf one by one, in order of arrival. Here the tree has
one more level instead. Each token in its place is a branch, so lines that agree anywhere meet.
A branch's template has the token that most of its different lines have in each place, or else a
wildcard. The busiest branches vote first. Lines that fit a template leave, and the others vote on
until no branch is left to try, so a common template does not hide a rarer one. All of this is
counting by key, so the result does not depend on row order.

A small leaf is counted within one task, so its lines are shuffled but not their single tokens. The
tokens of a large leaf are spread over all tasks, with the same result, so it need not fit into one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    equal_null,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from marketloom.llm.frames import (
    DOC_KEY,
    evaluate_once,
    materialize,
    materialize_for_join,
    text_digest,
    join_by_doc_key,
)
from marketloom.operators.joins import broadcast_if_small, lookup

WILDCARD = "<*>"
TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
MAX_ARRAY_LENGTH = (1 << 31) - 1

# A leaf whose lines hold more tokens than this in all is large.
SMALL_LEAF_TOKENS = 1 << 18

_FORM_COLUMNS = ["form", "leaf", "large", "quorum", "texts"]
_VOTER_COLUMNS = ["form", "quorum", "texts", "traffic"]


@dataclass(frozen=True)
class TemplateRules:
    """How lines are grouped, and when a group is boilerplate.

    A template recurs if `min_documents` different texts hold it, or `min_documents_long` if it has
    more than `short_tokens` tokens, as so long a line is not repeated by chance. A line takes the
    template of a branch if they agree in `min_percent` of its tokens and in `min_agreeing` at
    least; otherwise the masked line is its own template.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    min_percent: int = 60
    min_agreeing: int = 4
    short_tokens: int = 50
    min_documents_long: int = 2

    def texts_needed(self, length: Column) -> Column:
        """How many different texts make a template of `length` tokens recur."""
        if_long = min(self.min_documents_long, self.min_documents)
        return when(length > self.short_tokens, if_long).otherwise(self.min_documents)

    def tokens_needed(self, length: Column) -> Column:
        """In how many of its `length` tokens a line has to agree with a template."""
        share = ceil(length.cast("long") * self.min_percent / 100)
        return greatest(share, lit(self.min_agreeing))


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), keep_first: bool = False
) -> DataFrame:
    """`docs` (`doc_id`, `text`) without the lines whose template recurs across documents.

    All rows and columns are returned, and `dropped_lines` is set to the numbers, from 0, of the
    lines removed. With `keep_first`, the text with the lowest id keeps its lines of each template,
    so that nothing vanishes from the corpus altogether.

    Exact copies and repeated rows count as one text and get the same result, and so do repeats
    within a text. Blank lines stay. Null text stays null, a text that loses every line becomes
    empty, and no documents give no rows.
    """
    lines = find_recurring_lines(docs, rules)
    dropped = materialize(lines.filter(~col("in_first_text")) if keep_first else lines)
    numbers = dropped.groupBy(DOC_KEY).agg(
        sort_array(collect_set("line_no")).alias("numbers")
    )
    marked = join_by_doc_key(docs, broadcast_if_small(numbers, dropped.count()), "left")

    split = marked.withColumn(
        "lines", when(isnotnull("numbers"), F.split("doc.text", "\n"))
    )
    kept = array_except(sequence(lit(0), size("lines") - 1), "numbers")
    text = array_join(transform(kept, lambda number: get("lines", number)), "\n")
    cleaned = (
        col("doc")
        .withField("text", when(isnotnull("numbers"), text).otherwise(col("doc.text")))
        .withField("dropped_lines", coalesce("numbers", array()))
    )
    return split.select(cleaned.alias("doc")).select("doc.*")


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """The lines (`doc_id`, `digest`, `line_no`) whose template recurs.

    `template` is the template's hash, `n_documents` counts the texts that hold it, and
    `in_first_text` marks the lines of the text with the lowest id among them.
    """
    parsed = materialize(_parse_lines(docs, rules))
    learned = materialize_for_join(_learn_templates(docs, parsed, rules))
    lines = parsed.join(learned, "form", "left").select(
        *DOC_KEY, "line_no", "quorum", coalesce("template", "form").alias("template")
    )
    holders = lines.groupBy("template", "quorum", "digest").agg(
        F.min("doc_id").alias("doc_id")
    )
    recurring = (
        holders.groupBy("template", "quorum")
        .agg(
            F.count("*").alias("n_documents"),
            F.min(struct(*DOC_KEY))["digest"].alias("first"),
        )
        .filter(col("n_documents") >= col("quorum"))
    )
    found = lines.drop("quorum").join(
        materialize_for_join(recurring.drop("quorum")), "template"
    )
    return found.withColumn("in_first_text", col("digest") == col("first")).drop(
        "first"
    )


def _normalise_line(line: Column) -> Column:
    """The line's tokens a space apart, those that hold a digit masked unless all of them do."""
    spaced = trim(regexp_replace(line, r"\s+", " "))
    masked = when(
        spaced.rlike("(?:^| )[^ 0-9]++(?: |$)"), _mask_digit_tokens(spaced)
    ).otherwise(spaced)
    is_plain = ~line.contains("  ") & ~line.rlike(r"[0-9\x09-\x0D]")
    return when(is_plain, trim(line)).otherwise(masked)


def _split_tokens(normalised: Column | str = "line") -> Column:
    return F.split(normalised, " ")


def _mask_digit_tokens(line: Column) -> Column:
    return regexp_replace(line, TOKEN_WITH_DIGIT, WILDCARD)


def _parse_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Each line as hashes alone: its masked `form`, and its `leaf` if it can have a variable.

    `quorum` is the number of texts from which a line of its `length` recurs.
    """
    lines = docs.select("doc_id", text_digest(), "text").select(
        *DOC_KEY, posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    count = size("tokens")
    leaf = xxhash64(count, F.slice("tokens", 1, rules.leading_tokens))
    return (
        lines.withColumn(
            "tokens", evaluate_once(_split_tokens(_normalise_line(col("line"))))
        )
        .filter(get("tokens", 0) != "")
        .select(
            *DOC_KEY,
            "line_no",
            xxhash64("tokens").alias("form"),
            count.alias("length"),
            rules.texts_needed(count).alias("quorum"),
            when(count > rules.tokens_needed(count), leaf).alias("leaf"),
        )
    )


def _learn_templates(
    docs: DataFrame, parsed: DataFrame, rules: TemplateRules
) -> DataFrame:
    """The hash of the `template` of each `form` that is similar enough to that of some branch.

    A form calls more of its branches to the vote each time, so long lines take few passes too.
    """
    waiting = materialize(_join_line_text(docs, _select_candidate_forms(parsed)))
    learned = waiting.select("form", col("form").alias("template")).limit(0)
    tried = learned.select(col("form").alias("crowd"))
    width = 1
    while True:
        waiting = materialize(_assign_clusters(waiting, rules))
        called = materialize(_select_top_untried_clusters(waiting, tried, width))
        if not (count := called.count()):
            return learned
        taken = materialize(
            _vote_on_templates(waiting, broadcast_if_small(called, count), rules)
        )
        waiting = waiting.drop("crowds").join(taken, "form", "left_anti")
        learned = learned.union(taken)
        tried = tried.union(called)
        width = min(8 * width, MAX_ARRAY_LENGTH)


def _select_candidate_forms(parsed: DataFrame) -> DataFrame:
    """One line of each `form` that may share a template, and the number of `texts` with it."""
    busy = (
        parsed.dropna(subset="leaf")
        .groupBy("leaf", "quorum")
        .agg(
            (F.min("form") < F.max("form")).alias("varies"),
            F.count("*").alias("lines"),
            (F.sum("length") > SMALL_LEAF_TOKENS).alias("large"),
        )
        .filter(col("varies") & (col("lines") >= col("quorum")))
    )
    return (
        parsed.join(materialize_for_join(busy.select("leaf", "large")), "leaf")
        .groupBy("form", "leaf", "large", "quorum")
        .agg(
            count_distinct("digest").alias("texts"),
            F.min(struct(*DOC_KEY, "line_no")).alias("witness"),
        )
        .select(*_FORM_COLUMNS, "witness.*")
    )


def _join_line_text(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """`lines` with the normalised `line` for `DOC_KEY` and `line_no`, once per row of `docs`."""
    lines = materialize(lines)
    others = lines.drop(*DOC_KEY, "line_no").columns
    wanted = lines.groupBy(DOC_KEY).agg(
        collect_list(struct(*others, "line_no")).alias("wanted")
    )
    return (
        join_by_doc_key(
            docs.select("doc_id", "text"),
            broadcast_if_small(wanted, lines.count()),
            "inner",
        )
        .select("wanted", F.split("doc.text", "\n").alias("lines"))
        .select("lines", inline("wanted"))
        .select(*others, _normalise_line(get("lines", col("line_no"))).alias("line"))
    )


def _split_by_leaf_size(forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`forms` by the size of their leaf. Grouping within a small leaf takes no further shuffle."""
    return forms.filter(~col("large")).repartition("leaf"), forms.filter("large")


def _assign_clusters(forms: DataFrame, rules: TemplateRules) -> DataFrame:
    """The `forms` that share enough tokens to fit a template, with their busy branches' `crowds`.

    A crowd is a hash of the forms on a branch, which alone decide its vote. So branches with the
    same forms vote once, and a branch votes anew when some of its forms have left.
    """
    small, large = (
        _explode_branches(part.distinct()) for part in _split_by_leaf_size(forms)
    )
    tallies = {
        "forms": F.count("*"),
        "traffic": F.sum("texts"),
        "crowd": bit_xor("form"),
    }
    branch = Window.partitionBy("branch", "leaf")
    small = small.withColumns(
        {name: tally.over(branch) for name, tally in tallies.items()}
    )
    counted = large.groupBy("branch").agg(
        *(tally.alias(name) for name, tally in tallies.items())
    )
    is_shared = col("forms") > 1
    large = lookup(large, counted.filter(is_shared), ["branch"], "left")

    busy = when(
        is_shared & (col("traffic") >= col("quorum")), struct("traffic", "crowd")
    )
    small, large = (
        part.filter(is_shared | isnotnull("line"))
        .groupBy(_FORM_COLUMNS)
        .agg(
            F.max("line").alias("line"),
            count_if(is_shared).alias("shared"),
            collect_set(busy).alias("crowds"),
        )
        for part in (small, large)
    )
    can_fit = col("shared") >= rules.tokens_needed(size(_split_tokens()))
    return small.union(large).filter(can_fit).drop("shared")


def _explode_branches(forms: DataFrame) -> DataFrame:
    """One row per form and `branch`. That of its first token carries the `line`."""
    placed = forms.select("*", posexplode(_split_tokens()).alias("place", "token"))
    branch = xxhash64("leaf", "place", "token").alias("branch")
    return placed.select(
        *_FORM_COLUMNS, branch, when(col("place") == 0, col("line")).alias("line")
    )


def _select_top_untried_clusters(
    forms: DataFrame, tried: DataFrame, width: int
) -> DataFrame:
    """Each `crowd` that is among the `width` busiest of some form, leaving out those `tried`."""
    untried = lookup(
        forms.select("form", inline("crowds")), tried, ["crowd"], "left_anti"
    )
    ranked = sort_array(collect_list(struct("traffic", "crowd")), asc=False)["crowd"]
    chosen = untried.groupBy("form").agg(F.slice(ranked, 1, width).alias("crowds"))
    return chosen.select(explode("crowds").alias("crowd")).distinct()


def _vote_on_templates(
    forms: DataFrame, called: DataFrame, rules: TemplateRules
) -> DataFrame:
    """The `template` of each `form`, from the busiest crowd `called` in which enough lines fit.

    All forms of a crowd vote, whichever of them called it.
    """
    calls = (
        forms.select("form", inline("crowds"))
        .join(called, "crowd")
        .groupBy("form")
        .agg(collect_list(struct("traffic", "crowd")).alias("crowds"))
    )
    small, large = (
        part.select("*", inline("crowds")).drop("crowds")
        for part in _split_by_leaf_size(forms.drop("crowds").join(calls, "form"))
    )

    same = zip_with(_split_tokens(), "constants", equal_null)
    agreeing = size(array_remove(same, False))
    template = transform("constants", lambda token: coalesce(token, lit(WILDCARD)))
    fitting = materialize(
        _local_majority_vote(small)
        .union(_distributed_majority_vote(large))
        .filter(agreeing >= rules.tokens_needed(size("constants")))
        .select("crowd", *_VOTER_COLUMNS, xxhash64(template).alias("template"))
    )
    carried = (
        fitting.groupBy("crowd", "quorum")
        .agg(F.count("*").alias("forms"), F.sum("texts").alias("reach"))
        .filter((col("forms") > 1) & (col("reach") >= col("quorum")))
    )
    busiest = F.max(struct("traffic", "template"))["template"].alias("template")
    return lookup(fitting, carried, ["crowd"], "left_semi").groupBy("form").agg(busiest)


def _local_majority_vote(members: DataFrame) -> DataFrame:
    """`members` with their crowd's majority in each place, the `constants`, found within one row.

    A token that most lines have in some place is the middle one when that place's are sorted.
    """

    def majority(tokens: Column) -> Column:
        middle = get(tokens, shiftright(size(tokens), 1))
        return when(2 * size(array_remove(tokens, middle)) < size(tokens), middle)

    def tokens_at(_: Column, place: Column) -> Column:
        return sort_array(transform("ballots", lambda tokens: get(tokens, place)))

    voters = collect_list(struct(*_VOTER_COLUMNS, "line")).alias("voters")
    return (
        members.groupBy("crowd", "leaf")
        .agg(voters)
        .withColumn(
            "ballots",
            evaluate_once(
                transform("voters", lambda voter: _split_tokens(voter["line"]))
            ),
        )
        .withColumn(
            "constants", transform(transform(get("ballots", 0), tokens_at), majority)
        )
        .select("crowd", inline("voters"), "constants")
    )


def _distributed_majority_vote(members: DataFrame) -> DataFrame:
    """What `_gathered_vote` gives, for crowds of any size."""
    votes = members.select("crowd", posexplode(_split_tokens()).alias("place", "token"))
    tallies = votes.groupBy("crowd", "place", "token").count()
    winner = when(2 * F.max("count") > F.sum("count"), max_by("token", "count"))
    places = tallies.groupBy("crowd", "place").agg(winner.alias("token"))
    in_order = sort_array(collect_list(struct("place", "token")))["token"]
    templates = places.groupBy("crowd").agg(in_order.alias("constants"))
    return lookup(members, templates, ["crowd"]).select(
        "crowd", *_VOTER_COLUMNS, "line", "constants"
    )
