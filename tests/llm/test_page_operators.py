"""Page text and web archives on small pages that the tests make up."""

import base64
import hashlib
import itertools
import random
import time

import pytest

from donata.llm import page_text, web_archive

PAGE = """<html><head><title>T</title></head><body class="with-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a> <a href=/a>About</a></nav>
<form id=aspnet><main><article><header><h1>Cats &amp; dogs</h1></header><p>First  para with <a href=x>a link</a> in it.<br>More.
<div class="ad">Buy this great thing now, it is very good.</div><p>Short.<ul><li>One<li>Two</ul><script>if (a < b) { "</p>" }</script>
<section class="comments"><article class="comment"><p>I like this article a lot, thanks for it.</p></article></section></article></main></form>
<aside><p>A long sidebar text about other things that goes on for a while.</p></aside><div class="cookie-notice">We use cookies.</div><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page():
    assert page_text.main_text(PAGE) == "Cats & dogs\nFirst para with a link in it. More.\nShort.\nOne\nTwo"


@pytest.mark.parametrize("name", ["button", "select", "noscript", "svg", "math", "object", "canvas"])
def test_an_element_left_open_does_not_hide_the_article(name):
    assert page_text.main_text(PAGE.replace("<nav>", f"<nav><{name} class=x>")) == page_text.main_text(PAGE)


def test_a_button_left_open_ends_at_the_next():
    page = PAGE.replace("<nav>", "<nav><button>Menu").replace("<footer>", "<footer><button>Top</button>")
    assert page_text.main_text(page) == page_text.main_text(PAGE)


def test_a_script_left_open_hides_the_rest():
    assert page_text.main_text("<p>Some text of the page.<script>let a = 1 <p>More text.") == "Some text of the page."


# A made-up page whose elements have no telling names or tags.
UNNAMED = """<body><div class=k1><div>Sections</div><div><a href=/>Home</a></div><div><a href=/n>News of the day</a></div><div><a href=/s>Sport</a></div></div>
<div class=k2><h1>The bridge is open again</h1><div>After two years of work the old bridge is open, and the town came out to walk across it.</div>
<div>By our reporter</div><div>"I was the first one over," said a baker, who had closed his shop for the morning, as most others in the street had.</div></div>
<div class=k3><div><a href=/b>Great shoes for every road</a></div><div>Only 9.99, this week!</div><div><a href=/c>See all the colours</a></div><div><a href=/d>Buy now</a></div></div></body>"""


def test_the_cut_decides_where_names_do_not_tell(monkeypatch):
    lines = page_text.main_text(UNNAMED).split("\n")
    assert [x.split()[0] for x in lines] == ["The", "After", "By", '"I']
    monkeypatch.setattr(page_text, "minimum_cut", lambda scores, edges: [s > 0 for s in scores])
    alone = page_text.main_text(UNNAMED)
    assert "9.99" in alone and "By our reporter" not in alone


@pytest.mark.parametrize("piece", ["a <b ", 'a <b "x>" ', "a <b '>", "<b>x<hr>", "x</i><div>", "<svg>", "<p", "<!-", "<a href=x>y</a>"])
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    page_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_cut_is_minimal():
    draw = random.Random(9)
    for _ in range(200):
        n = draw.randint(1, 8)
        scores = [draw.uniform(-1, 1) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 1)) for a, b in itertools.combinations(range(n), 2) if draw.random() < 0.5]
        cost = lambda sides: sum(abs(s) for s, x in zip(scores, sides, strict=True) if (s > 0) != x) + sum(w for a, b, w in edges if sides[a] != sides[b])
        best = min(cost(sides) for sides in itertools.product([False, True], repeat=n))
        assert abs(cost(page_text.minimum_cut(scores, edges)) - best) < 1e-6


def _pages(spark):
    odd = [None, "", "", "<p>", "<a title='", "text only", "<!-- open", "你好 &nbsp; x", PAGE, PAGE]
    rows = [(i, f"http://e.example/{i}", h) for i, h in enumerate(odd)] + [(None, None, PAGE), (3, "http://e.example/3", "<p>")]
    return rows, spark.createDataFrame(rows, "page_id long, url string, html string")


def test_odd_pages(spark):
    rows, pages = _pages(spark)
    got = page_text.with_main_text(pages).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert {r.page_id: r.text for r in got}[0] == ""
    assert page_text.with_main_text(pages.limit(0)).count() == 0


def test_archives_return_every_page(spark, scratch):
    rows, pages = _pages(spark)
    web_archive.write_archives(pages.repartition(3), f"{scratch}/a")
    got = sorted(web_archive.read_archives(spark, f"{scratch}/a").collect(), key=str)
    expected = []
    for page, _, html in rows:
        payload = (html or "").encode()
        first = min(p for p, _, h in rows if (h or "") == (html or "") and p is not None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page, len(payload), digest, "response" if page == first else "revisit", None if page == first else first))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    web_archive.write_archives(pages.repartition(1), f"{scratch}/small", archive_bytes=300)
    assert sorted(web_archive.read_archives(spark, f"{scratch}/small").collect(), key=str) == got
    assert spark.read.format("binaryFile").load(f"{scratch}/small").count() > 3
    web_archive.write_archives(pages.limit(0), f"{scratch}/b")
    assert web_archive.read_archives(spark, f"{scratch}/b").count() == 0
