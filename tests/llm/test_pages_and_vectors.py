"""Operators on web pages, URLs and vectors."""

from __future__ import annotations

import base64
import hashlib
import re
import time

import numpy as np
from pyspark.sql import functions as F

from gelsift.llm import html_text, url_filter, vector_search, warc
from gelsift.sources.tables import read_table

PAGE = "page_id long, url string, html string, digest string, refers_to long"


def test_archives_return_every_payload(spark, rows, small_root, tmp_path):
    odd = [(5, "u", "same", "x", 1), (3, None, "same", None, None), (9, "a b\r\nc", None, None, 2), (4, "u", "", None, None), (None, "u", "x", None, None)]
    for pages in (read_table(spark, small_root, "pages"), rows(odd, PAGE)):
        folder = str(tmp_path / str(pages.count()))
        got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
        first = {}
        for r in sorted((r for r in pages.collect() if r.page_id is not None), key=lambda r: r.page_id):
            payload = (r.html or "").encode()
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            refers = first.setdefault(digest, r.page_id)
            kind = ("response", None) if refers == r.page_id else ("revisit", refers)
            assert tuple(got.pop(r.page_id)) == (r.page_id, len(payload), digest, *kind)
        assert not got
    empty = warc.write_archives(rows([], PAGE), str(tmp_path / "none"))
    assert warc.read_archives(empty, str(tmp_path / "none")).count() == 0


def test_short_payloads_are_never_revisits(rows, tmp_path):
    pages = rows([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(pages, str(tmp_path), min_revisit_bytes=3), str(tmp_path)).collect()
    assert {r.page_id: r.refers_to for r in got} == {1: None, 2: None, 3: None, 4: 3}


def test_record_ids_carry_the_page_id():
    for page_id in (0, 1, 2**40 + 77, 2**63 - 1, -3):
        assert warc.page_of(warc.record_id(page_id)) == page_id


def test_archives_hold_a_dictionary(spark, mid_root, tmp_path):
    files = warc.write_archives(read_table(spark, mid_root, "pages"), str(tmp_path)).collect()
    heads = [(tmp_path / r.file).read_bytes()[:12] for r in files]
    assert all(int.from_bytes(h[:4], "little") == warc.DICTIONARY_FRAME for h in heads)
    assert any(int.from_bytes(h[4:8], "little") > 0 for h in heads)


def test_main_text_leaves_out_everything_around_the_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href=x>Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
    <div id=c><h2>Fish &amp; chips</h2><p>First <b>bo</b>ld   line<br>and more of it, long enough to be text.<p>Second block &lt;here&gt;.
    <form><input name=q> Search</form><script>var a="</p>";</script></div>
    <aside>Related</aside><section class=comments><p>Nice post, thank you so much for sharing it!</section>
    <footer>&copy; us</footer></body></html>"""
    want = "Fish & chips First bold line and more of it, long enough to be text. Second block <here>."
    assert html_text.main_text(page) == want
    assert html_text.main_text(page.replace("<div id=c>", "<article>").replace("</script></div>", "</script></article>")) == want


STORY = [f"<p>Paragraph {i} of the story is long enough, and plain enough, to be taken for the text of an article.</p>" for i in range(8)]


def _plain(*parts):
    return re.sub(r"\s+", " ", re.sub("<[^>]+>", " ", " ".join(parts))).strip()


def test_main_text_beside_and_across_article_elements():
    card = '<article><h3><a href="/x">Another story to read</a></h3><p>Short teaser.</p></article>'
    story = "".join(STORY)
    for page in (f"<div>{story}</div><div>{card * 5}</div>", f"<aside>{card * 5}</aside><div>{story}</div>"):
        assert html_text.main_text(f"<body>{page}</body>") == _plain(*STORY)
    split = f"<main><article>{''.join(STORY[:5])}</article><p><a href=/s>Share</a></p><article>{''.join(STORY[5:])}</article></main>"
    assert html_text.main_text(split) == _plain(*STORY)
    assert html_text.main_text(f"<nav><a href=/>Home</a><article>{story}</article>") == _plain(*STORY)


def test_main_text_inside_elements_with_misleading_attributes():
    story = "".join(STORY)
    for start in (
        'div class="overflow-hidden"', 'div aria-hidden="false"', 'div data-x="/hidden-valley"', 'div class="no-sidebar"',
        'section id="related-work"', 'form action="/"',
    ):
        name = start.split()[0]
        assert html_text.main_text(f"<body><{start}>{story}</{name}></body>") == _plain(*STORY)
        part = f"<article>{''.join(STORY[:6])}<{start}>{''.join(STORY[6:])}</{name}></article>"
        assert html_text.main_text(part) == _plain(*STORY)
    link = story.replace("story", '<a href="/hidden-valley">story</a>', 1)
    assert html_text.main_text(f"<article>{link}</article>") == _plain(*STORY)
    for start in ("div hidden", 'div aria-hidden="true"', 'div style="color:red; display: none"'):
        assert html_text.main_text(f"<article>{story}<{start}>{STORY[0]}</div></article>") == _plain(*STORY)


def test_main_text_of_broken_and_empty_pages():
    assert [html_text.main_text(p) for p in (None, "", "<p>", "<<<", "<script>x", "<nav>a</nav>")] == ["", "", "", "<<<", "", ""]
    assert html_text.main_text("just text") == "just text"
    assert html_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_page_texts_of_odd_rows(rows):
    pages = rows([(1, None, None, "x", 1), (1, None, None, "x", 1), (None, "u", "<p>a b</p>", None, None)], PAGE)
    assert sorted((r.text, r.n_chars) for r in html_text.extract_text(pages).collect()) == [("", 0), ("", 0), ("a b", 3)]


def _slow_verdict(url, rules):
    host, path = url_filter.split_url(url)
    best = (0, 0, None, "allow")
    for rule, verdict in rules:
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            best = max(best, (len(rule), len(h), rule, verdict))
    return host, path, *best[2:]


def test_url_verdicts_equal_brute_force(spark, rows, mid_root, monkeypatch):
    pages = read_table(spark, mid_root, "pages").select("page_id", "url")
    extra = [(-1, None), (-2, "no scheme"), (-3, "http://A.Example.COM/en/?q=/de/"), (-4, "http://com"), (-3, "http://x.net/es/")]
    pages = pages.unionByName(rows(extra, "page_id long, url string"))
    hosts = sorted({url_filter.split_url(r.url)[0] for r in pages.collect()} - {""})
    rules = url_filter.LANGUAGE_RULES + [(f"{h}/{p}/", v) for h, p, v in zip(hosts, ["en", "de"] * 99, ["allow", "block", "block"] * 99)]
    table = rows([*rules, (None, "block"), ("x/", None)], "rule string, verdict string")
    want = sorted(map(str, ((r.page_id, *_slow_verdict(r.url, rules)) for r in pages.collect())))
    for most in (url_filter.MAX_FILTER_BITS, 0):  # by cascades, then by a join
        monkeypatch.setattr(url_filter, "MAX_FILTER_BITS", most)
        assert sorted(str(tuple(r)) for r in url_filter.filter_urls(pages, table).collect()) == want


def test_cascade_is_exact_over_its_universe(rows, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 2)  # many false positives, so many levels
    universe = [f"k{i}" for i in range(3000)]
    cascade = url_filter.build_cascade(rows([(k,) for k in universe[:700]], "key string"), rows([(k,) for k in universe], "key string"))
    assert len(cascade.levels) > 3
    assert cascade.listed(universe).tolist() == [i < 700 for i in range(3000)]
    assert "k1" in cascade and "k999" not in cascade


def _slow_search(vectors, k):
    whole = {i: np.floor(np.array(v, float) * 1024).astype(object) for i, v in vectors}
    out = []
    for q in (i for i in whole if i % 100 == 0):
        near = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:k]
        out += [(q, r, i, -s) for r, (s, i) in enumerate(near, 1)]
    return sorted(out)


def test_vector_search_equals_brute_force(rows, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 60)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 5)
    rnd = np.random.default_rng(7)
    good = [(i, rnd.normal(size=6).round(2).tolist()) for i in range(900)] + [(i, [0.5] * 6) for i in range(900, 1101)]
    good += [(1200, [1e5, 3e5]), (1201, [2e5 + 0.25, 3e5])]  # too large for exact doubles, and of another length
    bad = [(1, None), (200, [None] * 6), (300, [float("nan")] * 6), (400, [float("inf")] * 6), (500, []), (None, [1.0] * 6)]
    good = [(i, v) for i, v in good if i not in (1, 200, 300, 400, 500)]
    table = rows(good + bad, "vec_id long, embedding array<double>")
    got = vector_search.top_inner_products(table, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, got.collect())) == _slow_search(good, 10)
    assert vector_search.top_inner_products(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_a_page_fetched_twice_keeps_all_its_payloads(rows, tmp_path):
    pages = [(1, "u", "same"), (5, "u", "same"), (5, "u", "other"), (5, "u", "third"), (6, "u", "third")]
    files = warc.write_archives(rows(pages, "page_id long, url string, html string"), f"file://{tmp_path}")
    got = warc.read_archives(files, f"file://{tmp_path}").collect()
    digests = {t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for _, _, t in pages}
    stored = {r.payload_digest for r in got if r.record_type == "response"}
    assert len(got) == len(pages) and stored == set(digests.values())
    assert {(r.page_id, r.refers_to) for r in got if r.refers_to} == {(5, 1), (6, 5)}


def _seconds(page):
    start = time.process_time()
    html_text.main_text(page)
    return time.process_time() - start


def test_time_for_broken_markup_follows_its_length():
    for part, end in (("<nav><article>", ""), ("<a b ", '"'), ("<a b=' ", "")):
        assert _seconds(part * 16_000 + end) < 4 * _seconds(part * 8_000 + end) + 0.5
    assert html_text.main_text("<nav>menu<article><p>A story, at last.</article>") == "A story, at last."


def test_rules_of_very_long_hosts():
    host = "." * 100_000 + "a.example.com"
    assert url_filter.rule_keys(host, "/x", [1], 11) == ["example.com/", "com/"]
    assert url_filter.rule_keys("example.com", "/x", [1, 2], 11) == ["example.com/x", "example.com/", "com/x", "com/"]
