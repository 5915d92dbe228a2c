"""URL lists, text extraction and archive conversion, against plain versions on made-up pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import time

import pytest
import support
from pyspark.sql import functions as F

from varlake.llm import archives, html_text, url_filter
from varlake.llm.jobs import SITE_RULES

URLS = [None, "", "no scheme", "http://", "https://Net", "https://NET/", "http://a.net/x?y://b.org/fr/", "ftp://example.net/en", "http://example.net/en/1",
        "http://www.EXAMPLE.net/en/#x", "http://badexample.net/en/", "http://example.com/de/", "http://example.com/DE/", "http://x.org/fr/a/b", "http://x.org?/fr/",
        "//x.net/", "a://b.net//", "http://É.net/é", "http://" + "a." * 50 + "net/" + "b/" * 500, "http://.net/", "http://net./"]


def judged(url, rules):
    rest = (url or "").partition("://")[2]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def many_rules():
    rng = random.Random(4)
    hosts = [f"{a}.{b}" for a in "abcdefghij" for b in ("com", "net", "org")]
    rules = {(rng.choice(hosts), "/" + rng.choice(["", "x/", "xy", "x/y/"]), rng.choice(["allow", "block"])) for _ in range(150)}
    urls = [f"http://{rng.choice(['', 'www.', 'a.'])}{h}/{p}" for h in hosts for p in ("", "x", "xyz", "x/", "x/y/z", "z")]
    return sorted(rules), urls


@pytest.mark.parametrize("rules, urls", [(SITE_RULES, URLS), many_rules(), ([], URLS)])
def test_url_verdicts_match_plain_version(spark, rules, urls):
    pages = spark.createDataFrame([(i, u, "theirs") for i, u in enumerate([*urls, *urls[:3]])], "page_id bigint, url string, keys string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages, listed).collect()
    assert len(rows) == pages.count()
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == judged(r.url, rules), r.url


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), F.col("id")).alias("key"))
    cascade = url_filter.Cascade(universe.where("xxhash64(key) % 20 = 0"), universe.union(universe))
    assert len(cascade.levels) > 2
    held = universe.select("key", F.array("key").alias("keys"), cascade.filters().alias("bits"))
    wrong = held.select("key", F.size(cascade.listed_among(F.col("keys"), F.col("bits"))).alias("n")).where("(n = 1) <> (xxhash64(key) % 20 = 0)")
    assert wrong.count() == 0


def test_urls_are_judged_without_joins(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id bigint, url string")
    plan = url_filter.judge_urls(pages, spark.createDataFrame(SITE_RULES, "host string, path string, verdict string"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Python" not in plan


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body class="home"><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies and say so at length.</div>
<div id=main class="post-17 entry"><h2>Title &amp; more</h2><script>var x = "</p>";</script><p>First  <b>bold</b>,
 next<br>line<!-- no --> here.<p>Second &lt;p&gt; &eacute;<aside>Read this too</aside><form><p>Your mail</p></form><ul><li>one<li>two</ul>
<div class="comments"><p>A reader's long comment, much longer than the article itself, goes on and on and on.</p></div></div>
<div class='sidebar'><p>Other stories of some length that nobody asked for</p></div><footer>&copy; us</footer></body></html>"""
TEXT = "Title & more\nFirst bold, next\nline here.\nSecond <p> é\none\ntwo"


def test_main_text_leaves_out_what_is_not_the_article():
    assert html_text.main_text(PAGE) == TEXT
    for odd in ("", " ", "<", "<p", "<!-- open", "<script>x", "</p></div>", "<a href='", "<div>" * 3000):
        assert html_text.main_text(odd) == ("<" if odd == "<" else "")
    assert html_text.main_text("plain words") == "plain words"
    headed = "<body><div class=a><h1>Headline</h1><div><p>A text of several words.</div></div><div class=b>x</div>"
    assert html_text.main_text(headed) == "Headline\nA text of several words."


def test_names_hide_boxes_but_no_text_of_the_article():
    kept = {
        '<h2 id="related-work">Related work</h2><p>x y</p>': "Related work\nx y",
        '<p id="social-impact">Social impact</p>': "Social impact",
        '<p>a <span class="search-term">term</span> b</p>': "a term b",
        '<article><div class="article-header"><h1>Head</h1></div><p>text</p></article>': "Head\ntext",
        "<p>so <math><mi>x</mi><mo>=</mo><mn>1</mn></math> and <object data=x>this</object> hold</p>": "so x=1 and this hold",
        '<div class="site-header">Site</div><p>text</p><ul class="related-posts-2"><li>other</ul><div id="comments">a long comment</div>': "text",
        '<div class="widget">nothing but a widget</div>': "nothing but a widget",
    }
    assert {page: html_text.main_text(page) for page in kept} == kept


@pytest.mark.parametrize("tag", ["button", "select", "script", "a", "div"])
def test_a_page_cut_off_inside_a_tag_takes_no_time(tag):
    page = f"<p>text</p><{tag}" + "".join(f" a{k}=\"it's\"" for k in range(1000))
    started = time.perf_counter()
    assert html_text.main_text(page) == html_text.main_text(page + " b='") == "text"
    assert time.perf_counter() - started < 1


def test_hosts_agree_on_the_container(spark):
    usual = "<body><div class=story-{0}><p>{1}</div><div class=related><p>no</div><div class=latest><p>{2}</div></body>"
    rows = [(i, "http://h.example/x", usual.format(i, f"text {i} of the story", "x")) for i in range(5)]
    rows += [(5, "http://H.example/y", usual.format(5, "brief", "a much longer list of the latest headlines of today")), (6, "http://other.example", "<div class=latest><p>all</div>"),
             (7, None, None), (8, "http://h.example/z", "<main><p>alone</main>"), (8, "http://h.example/z", "<main><p>alone</main>")]
    pages = spark.createDataFrame([(*r, "theirs") for r in rows], "page_id bigint, url string, html string, path string")
    got = sorted((r.page_id, r.text, r.path) for r in html_text.extract_text(pages).collect())
    assert got == [(i, f"text {i} of the story", "theirs") for i in range(5)] + [(5, "brief", "theirs"), (6, "all", "theirs"), (7, "", "theirs")] + [(8, "alone", "theirs")] * 2
    assert html_text.extract_text(pages.where("page_id < 0")).count() == 0


def arc(version, about, lines):
    block = f"{version} 0 Example\n{about}\n".encode()
    parts = [f"filedesc:x.arc 0.0.0.0 19970101000000 text/plain {len(block)}\n".encode() + block]
    return b"\n".join([*parts, *(f"{head} {len(body)}\n".encode() + body for head, body in lines)]) + b"\n"


def test_both_arc_versions_become_warc(spark, workdir):
    page = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n" + b"<p>\xe9\r\n\r\nWARC/1.1\r\n\r\n" * 100  # not valid UTF-8
    first = arc("1", "URL IP-address Archive-date Content-type Archive-length", [
        ("http://a.example/ 192.0.2.1 19970102030405 text/html", page), ("http://b.example/ 192.0.2.1 1998 text/plain", b""), ("http://c.example/ 192.0.2.1 19990101 text/plain", b"\nx\n\n")])
    second = arc("2", "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
                 [("http://d.example/ 192.0.2.1 20000101000000 text/html 200 - - 0 x.arc", page)])
    (w := __import__("pathlib").Path(workdir, "arc")).mkdir()
    (w / "1.arc").write_bytes(first)
    (w / "2.arc.gz").write_bytes(gzip.compress(second))
    records = archives.read_arc(spark, str(w))
    assert {(r.uri[7], r.date) for r in records.collect()} == {("a", "1997-01-02T03:04:05Z"), ("b", "1998-01-01T00:00:00Z"), ("c", "1999-01-01T00:00:00Z"), ("d", "2000-01-01T00:00:00Z")}
    archives.write_warc(records, f"{workdir}/warc")
    found = {r.uri[7]: r for r in archives.resolve_revisits(archives.read_warc(spark, f"{workdir}/warc")).collect()}
    body = page.partition(b"\r\n\r\n")[2]
    for name, payload, refers in (("a", body, "http://d.example/"), ("b", b"", None), ("c", b"\nx\n\n", None), ("d", body, None)):
        r = found[name]
        assert (r.payload_bytes, r.payload_digest, r.refers_to_uri) == (len(payload), hashlib.sha1(payload).hexdigest(), refers)
        assert r.record_type == ("revisit" if refers else "response")


def test_only_declared_responses_lose_their_headers(spark, workdir):
    # Made-up contents, all of which begin like an HTTP response.
    plain, parted = b"HTTP/1.1 explained <p>text", b"HTTP/2 explained\r\n\r\n<p>text"
    records = {"page:1/": (plain, plain), "page:2/": (parted, parted), "HTTPS://a.example/": (parted, b"<p>text")}
    (w := __import__("pathlib").Path(workdir, "declared")).mkdir()
    (w / "1.arc").write_bytes(arc("1", "x", [(f"{uri} 192.0.2.1 19990101 text/html", content) for uri, (content, _) in records.items()]))
    read = archives.read_arc(spark, str(w))
    archives.write_warc(read, f"{workdir}/declared-warc")
    found = archives.read_warc(spark, f"{workdir}/declared-warc").collect()
    assert {r.uri: bytes(r.payload) for r in found} == {uri: payload for uri, (_, payload) in records.items()}
    assert {r.uri: r.digest for r in found} == {uri: "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode() for uri, (_, payload) in records.items()}


def test_large_archives_are_read_in_small_batches():
    contents = [b"x" * 6_000_000] * 7 + [b"y"]
    rows = ((str(k), content) for k, content in enumerate(contents))
    assert [b.num_rows for b in archives._batches(rows, ["uri", "payload"])] == [3, 3, 2]


def test_first_filter_mistakes_no_more_keys_than_are_listed(spark):
    listed = spark.createDataFrame([(f"listed{k}",) for k in range(50)], "key string")
    others = spark.range(200_000).selectExpr("concat('other', id) AS key")
    cascade = url_filter.Cascade(listed, others.union(listed))
    assert cascade.levels[0].bits > 50 * url_filter.BITS_PER_KEY and all(level.bits < 5_000 for level in cascade.levels[1:])


def test_broken_arc_header_is_an_error():
    with pytest.raises(ValueError, match="no ARC record header at byte"):
        list(archives.arc_records(arc("1", "x", [("http://a.example/ with space 192.0.2.1 1997 text/html", b"x")])))


def test_rules_of_the_odd_pages(spark):
    pages = spark.read.parquet(f"{support.data_dir('odd')}/pages.parquet").select("page_id", "url")
    for r in url_filter.judge_urls(pages, spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")).collect():
        assert (r.host, r.path, r.rule, r.verdict) == judged(r.url, SITE_RULES)
