"""Rule measures against plain Python, the order of rules, and verdicts on odd texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from listingmesh.llm.queries import documents_by_rules
from listingmesh.llm.quality_rules import cascade_order, default_rules, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NUMBERS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def numbers(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def odd_texts() -> list[str | None]:
    """Made up for the test: blanks, other kinds of white space, NUL, repeats that overlap, symbols."""
    rng = random.Random(5)
    texts = [
        None, "", " \t\n\x0b\f\r ", "word", "a " * 9, "a " * 8, "\x00 \x00\n\x00", "a b   c", "x\r\nx\r\n\n\nx",
        "#*$%&|<> \\ ^ ]", " lead and trail \n", "🙂 ü é\n🙂 ü é", "line\n line\nline", "a b c d e f g h " * 40,
    ]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += ["\n".join(" ".join(rng.choice("abcdef") for _ in range(3)) for _ in range(rng.randrange(30))) for _ in range(40)]
    return texts


def test_numbers_equal_plain_python(spark, sf001):
    texts = [row.text for row in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()] + odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row.doc_id: tuple(row[name] for name in NUMBERS) for row in judge_documents(docs).collect()}
    assert found == {k: numbers(text) for k, text in enumerate(texts)}


def test_verdict_does_not_depend_on_the_order(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rules = default_rules()
    judged = judge_documents(docs, rules).join(docs.select("doc_id", "text"), "doc_id")
    rejected = F.coalesce(F.lit(False), F.lit(False))
    for rule in rules.values():
        rejected = rejected | rule
    assert judged.where(F.col("kept") == rejected).count() == 0
    assert 0 < judged.where("kept").count() < judged.count()


def test_each_rule_rejects_its_own_kind(spark):
    words = "some plain words that say little about homes near the old river bank and its two stone bridges today again".split()
    plain = " ".join(words)
    texts = {
        None: plain,
        "too short": "only four words here",
        "repeats itself": " ".join([plain] * 2),
        "words too short or too long": " ".join(w * 6 for w in words),
        "many symbols": plain.replace(" ", "| "),
        "many repeated lines": "\n".join(words + ["river"] * 40),
        "many capitals": plain.upper(),
        "few words with letters": plain + " 123 456 789 012 345 678 901" * 1,
        "mostly list items": "\n".join(f"- {w} {w}" for w in words),
        "many unfinished lines": "\n".join(f"{w} {w} ..." for w in words[:10]) + "\n" + plain,
    }
    for name, text in texts.items():
        rules = default_rules() if name is None else {name: default_rules()[name]}
        docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
        assert judge_documents(docs, rules).first().failed_rule == name


def test_rules_are_ordered_by_rejections_per_cost():
    rejected = {frozenset("ab"): 50, frozenset("b"): 10, frozenset("c"): 20, frozenset(): 100}
    assert cascade_order(rejected, {"a": 1.0, "b": 3.0, "c": 2.0, "d": 0.5}) == ["a", "c", "b", "d"]
    assert cascade_order({}, {"a": 2.0, "b": 1.0}) == ["b", "a"]


def test_repeated_rows_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", 7, True), (1, "a", 8, None), (None, None, None, None)], "doc_id bigint, text string, n_words int, kept boolean")
    assert [(row.doc_id, row.n_words, row.kept) for row in judge_documents(docs).orderBy("doc_id").collect()] == [
        (None, 0, False), (1, 1, False), (1, 1, False),
    ]
    assert judge_documents(docs.limit(0)).collect() == []


def test_base_rules_of_the_corpus(spark, sf001):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in documents_by_rules(spark, sf001).collect():
        n_words, *_, n_repeat = numbers(texts[row.doc_id])
        assert row.base_failed == (n_words < 20 or 100 * n_repeat > 30 * n_words)
        assert not (row.base_failed and row.kept)
