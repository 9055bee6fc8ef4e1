"""URL, archive and embedding operators on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from listingmesh.llm.embedding_duplicates import near_duplicate_vectors
from listingmesh.llm.line_quality import line_quality
from listingmesh.llm.toxicity import toxicity
from listingmesh.llm.url_templates import judge_urls, path_templates
from listingmesh.llm.warc import captures, read_warc, write_warc


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>page</p>" * 20
    html = {1: long, 2: "short", 3: long, 4: "short", 5: None, 6: "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "WARC/1." * 3, 7: "é" * 60}
    pages = spark.createDataFrame([(k, None if k == 4 else f"http://a.com/{k}", h) for k, h in html.items()], "page_id long, url string, html string")
    write_warc(pages, str(tmp_path / "warc"))
    got = {int(r.capture_id.split(":")[2]): r for r in captures(read_warc(spark, str(tmp_path / "warc"))).collect()}
    assert set(got) == set(html)
    for key, row in got.items():
        payload = (html[key] or "").encode()
        assert (row.response.payload_bytes, row.response.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert bytes(row.response.payload) == (b"" if key == 3 else payload)
        assert (row.type, row.refers_to) == (("revisit", "<urn:page:1:response>") if key == 3 else ("response", None))
        assert row.request.record_id and f"page_id: {key}" in bytes(row.metadata.fields).decode()


def test_archives_keep_urls_that_look_like_a_record(spark, tmp_path):
    urls = {1: "http://a.com/WARC/1.1/WARC/1.", 2: "http://a.com/2", 3: "WARC/1.", 4: "http://a.com/?q=WARC/1.0"}  # made up to hold the mark of a record
    write_warc(spark.createDataFrame([(k, u, f"page {k}") for k, u in urls.items()], "page_id long, url string, html string").coalesce(1), str(tmp_path / "warc"))
    got = captures(read_warc(spark, str(tmp_path / "warc"))).collect()
    assert {int(r.capture_id.split(":")[2]): (r.target_uri, bytes(r.response.payload).decode()) for r in got} == {k: (u, f"page {k}") for k, u in urls.items()}
    assert len(got) == 4 and all(r.request.record_id and r.metadata.record_id for r in got)


def test_rules_and_templates(spark):
    urls = [f"http://a.bad.net/ads/{k}" for k in range(40)] + [f"http://a.bad.net/news/{k}" for k in range(40)]
    urls += ["HTTP://X.Good.com/ads/1?q#f", None, "no scheme", "http://a.bad.net/ads/old/1"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", f"bad.net/ads/{k}") for k in range(1, 4)] + [("allow", "good.com/"), ("block", "good.com/adsx")]
    got = {r.page_id: r for r in judge_urls(rows, rules).collect()}
    assert len(got) == len(urls)
    assert (got[80].host, got[80].path, got[80].rule, got[80].verdict) == ("x.good.com", "/ads/1", "good.com/", "allow")
    assert (got[81].host, got[81].path, got[81].rule) == (got[82].host, got[82].path, None) == ("", "", None)
    assert got[0].template == "/ads/*" and {got[k].verdict for k in range(40, 80)} == {"allow"}
    assert got[0].verdict == "block" and got[0].purity == 34 / 35 > got[40].purity  # all 33 with a label are bad
    few = {r.page_id: r for r in judge_urls(rows, [("block", f"bad.net/ads/{k}") for k in range(33, 40)]).collect()}
    assert few[0].verdict == "allow" and few[0].purity == 8 / 9  # 7 labels are too few to block the rest
    more = [*rules, *[("block", f"bad.net/ads/{k}") for k in range(4, 10)]]
    assert {r.verdict for r in judge_urls(rows, more).where("page_id < 40").collect()} == {"block"}


def test_unlabelled_branches_are_judged_by_those_built_alike(spark):
    paths = [f"{section}/{k}" for section in ("es", "fr", "en") for k in range(20)] + [f"help/{k}/{k}" for k in range(20)] + ["rare/x"]
    rows = spark.createDataFrame([(k, f"http://a.net/{path}") for k, path in enumerate(paths)], "page_id long, url string")
    rules = [("block", "net/es/"), ("block", "net/fr/")]
    once = {r.page_id: (r.template, r.verdict) for r in judge_urls(rows, rules).collect()}
    assert once[40] == ("/en/*", "block") and once[60] == ("/help/*/*", "allow") and once[80][0] == "/*/*"
    often = judge_urls(rows.crossJoin(spark.range(20).select()), rules).collect()
    assert len(often) == 20 * len(paths) and {r.page_id: r.template for r in often} == {k: template for k, (template, _) in once.items()}


def test_deep_branches_are_judged_apart(spark):
    start = "http://a.net/a/b/c/d/e/f/g/h/i"
    urls = [f"{start}/{section}/{k}/{k}" for section in ("ads", "news") for k in range(20)] + [f"{start}/ads/x/1"]
    rules = [("block", f"a.net/a/b/c/d/e/f/g/h/i/ads/{k}") for k in range(1, 10)] + [("allow", "a.net/a/b/c/d/e/f/g/h/i/news/1")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert got[0].template == "/a/b/c/d/e/f/g/h/i/ads/*/*" and got[20].template == "/a/b/c/d/e/f/g/h/i/news/*/*"
    assert (got[0].verdict, got[20].verdict) == ("block", "allow")


def test_templates_equal_plain_python(spark):
    """Made-up paths, some of them 1,000 segments deep, as a crawler trap has them."""
    draw = random.Random(7)
    paths = ["".join("/" + draw.choice(("en", "fr", "a1", "", f"s{draw.randrange(60)}x", "news")) for _ in range(draw.randrange(6))) for _ in range(900)]
    paths += ["/trap" + "/calendar/next" * 500 + f"/{k}" for k in range(60)]
    urls = [(draw.choice(("a.com", "b.com")), path, None) for path in paths]
    shapes = [(host, re.sub("[0-9]+", "0", path)) for host, path, _ in urls]
    size, taken = Counter(host for host, _ in shapes), Counter((h, *at) for h, shape in shapes for at in enumerate(shape.split("/")))

    def template(host: str, shape: str) -> str:
        literal = [s if "0" not in s and taken[host, k, s] >= 0.05 * size[host] else "*" for k, s in enumerate(shape.split("/"))]
        return "/".join(["", *literal[1:]])

    found = path_templates(spark.createDataFrame(urls, "host string, path string, blocked boolean")).collect()
    assert {(r.host, r.shape): r.template for r in found} == {key: template(*key) for key in shapes} and len(found) == len(set(shapes))


def test_only_alike_branches_are_merged(spark):
    def counts(**blocked: int) -> dict[str, tuple[int, int]]:
        urls = [("a.com", f"/{name}/{k}", k < bad) for name, bad in blocked.items() for k in range(40)]
        found = path_templates(spark.createDataFrame(urls, "host string, path string, blocked boolean")).collect()
        return {r.template: (r.bad, r.labelled) for r in found}

    assert counts(aa=38, bb=37, cc=1) == {"/aa/*": (75, 80), "/bb/*": (75, 80), "/cc/*": (1, 40)}
    found = counts(aa=38, bb=36, cc=22)
    assert found == {"/aa/*": (38, 40), "/bb/*": (36, 40), "/cc/*": (22, 40)}  # /bb is like the whole, which the others aren't


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(20, 16))
    vectors = [(centres[k % 20] + draw.normal(size=16) * 0.25).astype(np.float32).tolist() for k in range(600)]
    rows = [(k, v, k % 20 % 3) for k, v in enumerate([*vectors, vectors[0], vectors[0]])]
    rows[-2:] = [(600, vectors[0], 0), (601, vectors[0], None)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0] * 4]
    rows += [(700 + k, v, 0) for k, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(got) == len(rows)
    usable = np.array([v for _, v, _ in rows[:601]], float)
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    label = np.array([x for _, _, x in rows[:601]])
    linked = (usable @ usable.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    component, before = np.arange(601), None
    while before is None or (before != component).any():
        before = component
        component = np.minimum(component, np.where(linked, component[None, :], 601).min(axis=1))
    assert [got[k].n_links for k in range(601)] == linked.sum(axis=1).tolist()
    assert [got[k].component_id for k in range(601)] == component.tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in (601, *range(700, 707)))


def test_empty_tables_and_clashing_columns(spark):
    """Further columns with the names of results are ignored."""
    clash = ", host string, path string, n int, template string, score double, n_links int, component_id int, kept int"
    urls = spark.createDataFrame([(1, "http://a.com/x", *[None] * 8)], "page_id long, url string" + clash)
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 0, *[None] * 8)], "vec_id long, embedding array<float>, label int" + clash)
    docs = spark.createDataFrame([(1, "some words.", *[None] * 8)], "doc_id long, text string" + clash)
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    runs = [(urls, lambda t: judge_urls(t, [])), (vectors, near_duplicate_vectors), (docs, lambda t: toxicity(t, labels)), (docs, lambda t: line_quality(t, labels))]
    assert [(run(table).count(), run(table.limit(0)).count()) for table, run in runs] == [(1, 0)] * 4
