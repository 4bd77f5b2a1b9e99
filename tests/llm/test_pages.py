"""Operators on web pages. All pages are made up."""

import hashlib
import itertools
import random

from tablewright.llm import extraction, url_rules, warc

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def test_longest_rule_wins(spark):
    urls = {
        "https://a.com/x": ("com/", "allow"),
        "http://Example.COM/en/1?q": ("example.com/en/", "block"),
        "http://m.example.com/en/": ("example.com/en/", "block"),
        "http://www.example.com/en/a#b": ("www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("com/", "allow"),
        "http://x.net/es/": ("net/es/", "block"),
        "http://x.net/est": (None, "allow"),
        "http://a.com": (None, "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    rows = [(k, u) for k, u in enumerate(urls)] + [(0, "https://a.com/x")]
    found = url_rules.judge(spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(found) == len(rows)
    assert {r.page_id: (r.rule, r.verdict) for r in found} == dict(enumerate(urls.values()))


def test_records_survive_the_round_trip(spark, tmp_path):
    long = "é<p>" * 100_000
    contents = ["x" * 200, "short", "short", "x" * 200, None, long, "y\r\n\r\nWARC/1.1\r\n" * 20, long]
    pages = spark.createDataFrame([(k + 1, f"http://h/{k}\n", c, "clash") for k, c in enumerate(contents)], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"file://{tmp_path}/whole")
    assert warc.split_members(spark, f"file://{tmp_path}/whole", f"file://{tmp_path}/split") == len(contents)
    found = {r.page_id: r for r in warc.read_records(spark, f"file://{tmp_path}/split").collect()}
    for k, content in enumerate(contents):
        data = (content or "").encode()
        assert (found[k + 1].payload_bytes, found[k + 1].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {4: 1, 8: 6}


def test_main_text_without_furniture(spark):
    page = lambda body: f"<html><head><title>T</title></head><body><nav>menu</nav><div class='ad'>buy</div>{body}<footer>end</footer></body>"
    pages = {
        "http://h/a/1": page("<p>Site slogan</p><article><h1>One &amp; two</h1><p>Same line<br>more<script>x='</p>'</script><div class=comments>hi</div></article>"),
        "http://h/a/2": page("<p>Site slogan</p><p>Loose text</p><article><p>Same line</article>"),
        "http://other/": "<p>Site slogan</p><foo",
        None: None,
    }
    found = extraction.extract_pages(spark.createDataFrame([(k, u, h) for k, (u, h) in enumerate(pages.items())], "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {0: "One & two Same line more", 1: "Loose text Same line", 2: "Site slogan", 3: ""}


def test_copies_of_a_page_keep_their_text(spark):
    page = lambda *lines: "<div>Site slogan</div>" + "".join(f"<div>{x}</div>" for x in lines)
    first, second = page("First story", "More of it"), page("Second story")
    rows = [(k, f"http://h/a?from={k}", first) for k in range(400)]  # fill several ranges
    rows += [(400, "http://h/b", second), (400, "http://h/b", second), (401, "http://alone/", first), (402, "http://alone/?x", first)]
    found = extraction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    texts = {k: "First story More of it" for k in range(400)} | {400: "Second story"} | dict.fromkeys((401, 402), "Site slogan First story More of it")
    assert all(r.text == texts[r.page_id] for r in found)


def test_names_and_forms_around_an_article(spark):
    article = "<article><h1>Rates</h1><p class='share-price'>42</p><p id=legal-history>Old laws</p><ul class='social share-buttons'><li>Post</ul></article>"
    bodies = [f"<div class='layout has-sidebar'>{article}</div>", f"<div class=no-sidebar>{article}</div>", f"<form>{article}</form>", f"<div id=siteFooter>{article}</div>"]
    rows = [(k, None, f"<body>{b}<div class='site-footer'>end</div></body>") for k, b in enumerate(bodies)]
    found = extraction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == ["Rates 42 Old laws"] * 3 + [""]


def test_near_copies_without_an_article_keep_their_text(spark):
    story = "".join(f"<p>Sentence {k} of the story</p>" for k in range(20))
    pages = ["<p>Slogan</p>" + story + "<p>Seen 7 times</p>", "<p>Slogan</p>" + story + "<p>Seen 8 times</p>", "<p>Slogan</p><p>Another story</p>"]
    rows = [(k, f"http://h/{k}", p) for k, p in enumerate(pages)]
    found = extraction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [len(r.text) for r in found] == [len(" ".join(["Slogan", *(f"Sentence {k} of the story" for k in range(20)), "Seen 7 times"])), len(found[0].text) - 7, 13]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(300):
        own, other = ([rng.choice("abcd") for _ in range(rng.randrange(14))] for _ in range(2))
        table = [[0] * (len(other) + 1) for _ in range(len(own) + 1)]
        for i, j in itertools.product(range(len(own)), range(len(other))):
            table[i + 1][j + 1] = table[i][j] + 1 if own[i] == other[j] else max(table[i][j + 1], table[i + 1][j])
        shared = sorted(extraction.shared_lines(own, other))
        assert len(shared) == table[-1][-1]
        rest = iter(other)
        assert all(own[k] in rest for k in shared)
    lines = [str(k % 9000) for k in range(40_000)]
    assert len(extraction.shared_lines(lines, lines[::2] + lines)) == 40_000
