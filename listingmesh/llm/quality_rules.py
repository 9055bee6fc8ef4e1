"""Rules that reject bad documents, tried in the order that settles most documents for the least work.

A document is kept if no rule rejects it, so the order of the rules never changes a verdict, only
its price. The order comes from a sample: each rule is timed on it, and rules are then picked one
by one by how many of the sample's remaining documents they reject per second. In the chosen order
they form one conditional expression, which stops at the first rule that rejects a document.

Everything is built from Spark's own functions. Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Mapping
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingmesh.session import stage_table

WINDOW_WORDS = 8
SAMPLE_DOCUMENTS = 2_000
_SPACE = r"\x20\x09-\x0D"
_SPACES = " \t\n\x0b\f\r"
_CODES = "__word_codes"


def _bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _word_codes(text: Column) -> Column:
    """A 64-bit hash of every word, in order."""
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.when(trimmed != "", F.split(trimmed, f"[{_SPACE}]+")).otherwise(F.array().cast("array<string>"))
    return F.transform(words, lambda word: F.xxhash64(word))


def _lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))


def _covered_words(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more.

    Windows are sorted by hash, which puts equal ones side by side. Their places, in order, then
    each add the words that the place before them doesn't cover.
    """
    def repeated(found: Column) -> Column:
        def has_twin(window: Column, k: Column) -> Column:
            before = F.get(found, k - 1)["code"].eqNullSafe(window["code"])
            return before | F.get(found, k + 1)["code"].eqNullSafe(window["code"])

        return F.sort_array(F.transform(F.filter(found, has_twin), lambda window: window["place"]))

    def added(places: Column) -> Column:
        steps = F.transform(places, lambda place, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(place - F.get(places, k - 1), F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    placed = F.transform(windows, lambda code, place: F.struct(code.alias("code"), place.alias("place")))
    return _bind(_bind(F.sort_array(placed), repeated), added)


def _repeated_words(codes: Column) -> Column:
    """The number of words in runs of eight words that the text holds twice or more."""
    def doubled(runs: Column, width: int) -> Column:
        """Hashes of runs of twice ``width`` words from those of its halves."""
        return _bind(runs, lambda half: F.transform(half, lambda code, k: F.xxhash64(code, F.get(half, k + width))))

    windows = F.slice(doubled(doubled(doubled(codes, 1), 2), 4), F.lit(1), F.greatest(F.size(codes) - (WINDOW_WORDS - 1), F.lit(0)))
    return _bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered_words(w)).otherwise(0))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id and text of every document, with what most rules look at.

    n_words; word_chars, the characters in words; n_symbols, the characters of ``#*$%&|<>``;
    n_dup_lines, the lines with a word that equal an earlier line; n_repeat_words, the words in runs
    of eight words that the text holds twice or more, the first time included. Runs are compared by a
    64-bit hash within one text. A text that is NULL, empty or blank has 0 everywhere.
    """
    text = F.coalesce("text", F.lit(""))
    coded = docs.select("doc_id", text.alias("text")).withColumn(_CODES, _word_codes(F.col("text")))
    numbers = {
        "n_words": F.size(_CODES),
        "word_chars": F.length(F.regexp_replace("text", f"[{_SPACE}]+", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": _bind(_lines(F.col("text")), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": _repeated_words(F.col(_CODES)),
    }
    return coded.select("doc_id", "text", *[number.cast("bigint").alias(name) for name, number in numbers.items()])


def too_short() -> Column:
    return F.col("n_words") < 20


def repeats_itself() -> Column:
    return 100 * F.col("n_repeat_words") > 30 * F.col("n_words")


def _share_of_lines(pattern: str, percent: int) -> Column:
    """Whether more than ``percent`` of a text's lines match a pattern."""
    found = F.regexp_count("text", F.lit(f"(?m){pattern}"))
    return (found > 0) & (100 * found > percent * F.size(_lines(F.col("text"))))


def default_rules() -> dict[str, Column]:
    """Name and condition of each rule, over the columns of ``measured``. A rule rejects where it is true."""
    return {
        "too short": too_short(),
        "repeats itself": repeats_itself(),
        "words too short or too long": ~F.col("word_chars").between(3 * F.col("n_words"), 10 * F.col("n_words")),
        "many symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "many repeated lines": (F.col("n_dup_lines") > 0) & (100 * F.col("n_dup_lines") > 50 * F.size(_lines(F.col("text")))),
        "many capitals": 100 * F.regexp_count("text", F.lit(r"\p{Lu}")) > 30 * F.regexp_count("text", F.lit(r"\p{L}")),
        "few words with letters": 100 * F.regexp_count("text", F.lit(rf"\p{{L}}[^{_SPACE}]*")) < 80 * F.col("n_words"),
        "mostly list items": _share_of_lines(r"^[ \t]*[-*•]", 90),
        "many unfinished lines": _share_of_lines(r"(?:\.\.\.|…)[ \t\r]*$", 30),
    }


def cascade_order(rejected: Mapping[frozenset[str], int], costs: Mapping[str, float]) -> list[str]:
    """Rules by documents rejected per second among those that the rules before them leave.

    ``rejected`` counts the sample's documents by the set of rules that reject them. Rules that reject
    nothing more come last, cheapest first; ties keep the order of ``costs``.
    """
    left, order, waiting = dict(rejected), [], list(costs)
    while waiting:
        gain = {rule: sum(n for rules, n in left.items() if rule in rules) for rule in waiting}
        best = max(waiting, key=lambda rule: (gain[rule] / costs[rule], -costs[rule]))
        order.append(best)
        waiting.remove(best)
        left = {rules: n for rules, n in left.items() if best not in rules}
    return order


def _seconds(sample: DataFrame, rule: Column) -> float:
    """The shorter of two runs of a rule over the sample."""
    times = []
    for _ in range(2):
        start = perf_counter()
        sample.agg(F.count_if(rule)).collect()
        times.append(perf_counter() - start)
    return min(times)


def ordered_rules(docs: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """The rules' names in the order to try them, judged by about ``SAMPLE_DOCUMENTS`` random documents."""
    fraction = min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1))
    sample = stage_table(measured(docs.select("doc_id", "text").sample(fraction, seed=1)), "rule_sample")
    idle = _seconds(sample, F.lit(False))
    costs = {name: max(_seconds(sample, rule) - idle, 1e-3) for name, rule in rules.items()}
    failed = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    patterns = sample.groupBy(failed.alias("rules")).count().collect()
    return cascade_order({frozenset(row["rules"]): row["count"] for row in patterns}, costs)


def judge_documents(docs: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, the numbers of ``measured``, failed_rule and kept.

    ``kept`` is false if any rule rejects the document. ``failed_rule`` is the first that does, in
    the order of this run; where several do, another run may name another. It is NULL for kept
    documents. A rule whose condition is NULL doesn't reject. Repeated rows are judged each by
    itself, other columns of ``docs`` are ignored, and an empty table gives no rows.
    """
    rules = default_rules() if rules is None else rules
    verdict = F.lit(None).cast("string")
    for name in reversed(ordered_rules(docs, rules)):
        verdict = F.when(rules[name], F.lit(name)).otherwise(verdict)
    judged = measured(docs).withColumn("failed_rule", verdict)
    return judged.drop("text").withColumn("kept", F.col("failed_rule").isNull())
