"""Document operators against brute force and exact round trips, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from listingmesh.llm.decontamination import benchmark_passages, without_benchmark_passages
from listingmesh.llm.grouping import stars
from listingmesh.llm.line_quality import line_quality
from listingmesh.llm.near_duplicates import near_duplicates, one_of_each_group
from listingmesh.llm.repeated_lines import without_repeated_lines
from listingmesh.llm.source_mixing import mix_sources, repetition_rates
from listingmesh.llm.text import joined_texts, word_hashes, word_spans
from listingmesh.llm.token_files import from_planes, read_tokens, to_planes, write_tokens
from listingmesh.llm.toxicity import toxicity, without_toxic

SCHEMA = "doc_id long, text string, source string, kept string, row int"
WORDS = [f"w{k}" for k in range(400)]


def _rows() -> list[tuple]:
    """Invented texts: near copies of three originals, short, empty, NULL and very long ones, repeated rows."""
    draw = random.Random(5)
    texts = []
    for _ in range(3):
        base = draw.choices(WORDS, k=150)
        for _ in range(40):
            copy = list(base)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(150)] = draw.choice(WORDS)
            texts.append(" ".join(copy[:75]) + "\n" + " ".join(copy[75:]))
    texts += [" ".join(draw.choices(WORDS, k=20_000)), "", None, " \n ", "One two.", "one TWO.", "x", texts[0]]
    return [(k, t, f"s{k % 3}" if k % 7 else None, "clash", 1) for k, t in enumerate(texts)] + [(500, "same row", "s0", None, None)] * 2 + [(None, "no id", None, None, 2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


def _shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    rows = [r for r in _rows() if r[0] is not None]
    sets = {r[0]: _shingles(r[1]) for r in rows}
    component = {k: k for k in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    got = near_duplicates(docs).collect()
    assert len(got) == len(_rows())
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        (k, len(sets[k]), component[k], component[k] == k) for k in sets
    }
    left = one_of_each_group(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {k for k in sets if component[k] == k} | {None}


def test_benchmark_passages_equal_brute_force(spark, docs):
    texts = {r[0]: r[1] for r in _rows()}
    items = [(1, " ".join(texts[3].split()[20:45]).upper()), (2, "one, two"), (3, None), (4, "!?"), (None, "x"), (5, texts[80]), (5, texts[80])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    phrases = {}
    for item, text in items:
        found = words(text)
        size = min(10, len(found))
        for k in range(len(found) - size + 1 if size and item is not None else 0):
            phrases.setdefault(tuple(found[k : k + size]), set()).add(str(item))
    for row in benchmark_passages(docs, benchmark).collect():
        found, hit, named = words(texts[row.doc_id]), set(), set()
        for size in {len(p) for p in phrases}:
            for k in range(len(found) - size + 1):
                if owners := phrases.get(tuple(found[k : k + size])):
                    hit.update(range(k, k + size))
                    named |= owners
        assert row.n_words == len(found) and set(row.item_ids) == named
        assert {k for p in row.passages for k in range(p.start, p.end)} == hit
    cut = without_benchmark_passages(docs, benchmark)
    assert cut.schema == docs.schema and cut.count() == docs.count()
    assert benchmark_passages(cut, benchmark).where("size(passages) > 0").count() == 0
    assert benchmark_passages(docs, benchmark.limit(0)).where("size(passages) > 0").count() == 0


def test_repeated_lines_go_and_everything_else_stays(spark):
    long = " ".join(WORDS[:30])
    rows = [(1, f"{long}\n\nA b c"), (2, f"new line\n{long} more\nc B a"), (3, None), (4, ""), (5, "new LINE"), (None, "first of all"), (6, "first of all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert got == {1: f"{long}\n\nA b c", 2: "new line", 3: None, 4: "", 5: "", None: "first of all", 6: ""}


def test_tokens_survive_the_round_trip(spark, docs, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = spark.createDataFrame([(900, "a  b\tc"), (901, "it's, 1,000. ...\n\nx ,y"), (902, "é 日本 語。x,")], "doc_id long, text string")
    texts = docs.select("doc_id", "text").unionByName(odd)
    write_tokens(texts, str(tmp_path / "tokens"), file, 2)
    got = sorted(read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    known, at = Tokenizer.from_file(file), 0
    wanted = sorted(texts.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    assert [r.doc_id for r in got] == [r.doc_id for r in wanted]
    for row, doc in zip(got, wanted):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == at and ids == [*known.encode(doc.text or "", add_special_tokens=False).ids, 2]
        at += len(ids)
    ids = np.random.default_rng(1).integers(0, 2**32, 150_000, dtype=np.uint32)
    assert (from_planes(to_planes(ids)) == ids).all()


def test_mix_reaches_its_shares(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.when(F.col("id") % 10 > 0, "large").alias("source")
    )
    mixed = mix_sources(docs, {"large": 1.0, None: 3.0})
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns
    assert abs(count[None] - 22_500) < 1_000 and abs(count["large"] - 7_500) < 500
    times = [r["count"] for r in mixed.where("source is null").groupBy("doc_id").count().collect()]
    assert abs(sum(t * (t - 1) for t in times) / 3_000 - 7.5**2) < 4  # as a Poisson distribution of mean 7.5 has it
    assert mix_sources(docs.limit(0)).count() == 0
    assert [r.rate for r in repetition_rates(docs.withColumn("text", F.lit(None).cast("string"))).collect()] == [1.0, 1.0]


def test_models_judge_unseen_documents(spark):
    draw = random.Random(3)  # invented texts; "vile" marks toxic sentences and "###" bad lines
    rows, labels = [], []
    for k in range(600):
        lines = [" ".join(draw.choices(WORDS, k=8)) + "." for _ in range(draw.randrange(2, 9))]
        toxic, bad = k % 5 == 0, k % 4 == 0
        if toxic:
            lines[0] = "you are vile " + lines[0]
        if bad:
            lines[1:] = [line.replace(" ", "### ") for line in lines[1:]]
        rows.append((k, "\n".join(lines)))
        labels.append((k, int(not bad), int(toxic)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, ""), (None, "w1 w2")], "doc_id long, text string")
    known = spark.createDataFrame([*labels[:400], (None, 1, 1), (7000, None, None)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r for r in toxicity(docs, known).collect()}
    assert sum((scores[k].score >= 0.3) != bool(labels[k][2]) for k in range(400, 600)) <= 4
    assert "vile" in scores[400].toxic_sentences[0].text and scores[1000].score == scores[1001].score == 0
    assert without_toxic(docs, known).count() == sum(r.score < 0.3 for r in scores.values())
    quality = {r.doc_id: r for r in line_quality(docs, known).collect()}
    assert sum((quality[k].score >= 0.3) != bool(labels[k][1]) for k in range(400, 600)) <= 6
    assert quality[1000].bad_lines == [] and 0 <= quality[1001].score <= 1
    assert toxicity(docs, known.limit(0)).count() == line_quality(docs, known.limit(0)).count() == len(rows) + 3


def test_models_read_control_characters(spark):
    """Made-up texts with NUL and U+0001, alone and inside words."""
    good, bad = "some words that nobody minds. And more of them.", "fine words here. you are vile. the end"
    docs = spark.createDataFrame([(k, bad if k % 2 else good) for k in range(60)] + [
        (100, "a \0 b\n\0\n\0\0 c\0d"), (101, "\0"), (102, "one \1 two\1three. \1. you are vile. b"),
    ], "doc_id long, text string")
    labels = spark.createDataFrame([(k, (k + 1) % 2, k % 2) for k in range(60)], "doc_id long, quality int, toxic int")
    assert line_quality(docs, labels).count() == 63
    found = {r.doc_id: r.toxic_sentences for r in toxicity(docs, labels).collect()}
    assert [s.text for s in found[102]] == ["you are vile"] and found[100] == found[101] == []


def test_stars_keep_components_with_one_pair_a_node():
    draw = random.Random(4)
    for size in (0, 1, 30, 400):
        pairs = [(draw.randrange(300), draw.randrange(300)) for _ in range(size)] + [(1000 + k, 1001 + k) for k in range(size)]

        def components(links):
            of = {}
            for a, b in links:
                joined = of.get(a, {a}) | of.get(b, {b})
                of |= dict.fromkeys(joined, joined)
            return {frozenset(x) for x in of.values() if len(x) > 1}

        found = list(zip(*(x.tolist() for x in stars(*np.array(pairs, np.int64).reshape(-1, 2).T))))
        assert components(found) == components(pairs)
        assert len(found) == sum(len(x) - 1 for x in components(pairs))


def test_word_hashes_are_those_of_lower_cased_words():
    draw = random.Random(5)
    texts = [bytes(draw.choices(b"ab A\n\tB\xc3\xa9", k=draw.randrange(40))) for _ in range(500)] + [b"x" * 600_000 + b" Yy", b"", None]
    data, bounds = joined_texts(pa.array(texts, pa.binary()).slice(5))
    words = [w for text in texts[5:] for w in (text or b"").lower().split()]
    starts, ends = word_spans(data, bounds)
    assert [data[a:b].tobytes().lower() for a, b in zip(starts, ends)] == words
    hashes = word_hashes(data, starts, ends).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_repeated_lines_equal_a_comparison_of_all_pairs(spark):
    """Lines made up to lie around the threshold, below and above the length where single words take over."""
    draw = random.Random(6)
    vocabulary = [f"w{k}" for k in range(400)]
    lines = []
    for size in [*range(8, 24), 40, 58, 59, 63, 64, 65, 66, 70, 71, 120]:
        base = draw.sample(vocabulary, size)
        for changed in (0, 1, 2, 3, 5, 7):
            lines.append(" ".join(draw.sample(base, max(1, size - changed)) + draw.sample(vocabulary, draw.choice((0, changed)))))
    lines += [" ".join(draw.sample([f"v{k}" for k in range(24)], 20)) for _ in range(120)]  # many that share their rarest words
    draw.shuffle(lines)
    got = without_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")).collect()
    sets = [set(line.split()) for line in lines]
    kept = {b for b in range(len(lines)) if not any(4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]) for a in range(b))}
    assert {r.doc_id for r in got if r.text} == kept
    assert 20 < len(kept) < len(lines) - 20


def test_lines_stay_that_only_resemble_a_later_one(spark):
    words = [f"w{k}" for k in range(40)]
    lines = [words[:32], words[8:], words]  # the last one is similar to both, which aren't similar to each other
    got = without_repeated_lines(spark.createDataFrame([(k, " ".join(line)) for k, line in enumerate(lines)], "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in got if r.text} == {0, 1}


@pytest.mark.parametrize("run", [near_duplicates, without_repeated_lines, one_of_each_group])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0
