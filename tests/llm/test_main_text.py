import math
import random

import pytest

from chorus.llm import main_text

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div id="cookie-notice">We use cookies, a lot of cookies, and more cookies than you can count.</div>
{main}
<aside>Other news that nobody asked for</aside><div class="comments"><p>First! A long comment by a reader of this page.</p></div>
<script>var x = "<p>no</p>";</script><form>Search <input></form><footer>&copy; all</footer></body></html>"""
TEXT = "Café & tea\n\n“One” two three\n\nfour five\n\nitem"
BODY = "<h1>Caf&eacute; &amp;\n tea</h1><p>&#8220;One&#x201d; <b>two<br>three<p>four\t <a href=x>five</a></p><div class='share-bar'>Share</div><ul><li>item</ul>"


@pytest.mark.parametrize("main", [f"<article>{BODY}</article>", f"<main><article>{BODY}</article></main>", f"<div class=post>{BODY}</div>"])
def test_furniture_is_left_out(main):
    assert main_text.extract_main_text(PAGE.format(main=main)) == TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [(None, ""), ("", ""), ("<", "<"), ("plain &lt;text", "plain <text"), ("<p>a<p>b", "a\n\nb"), ("<nav>x</nav>", ""), ("</p></div>a", "a"), ("<head><title>t</title><p>a", "a")],
)
def test_odd_pages(html, text):
    assert main_text.extract_main_text(html) == text


LONG, SHORT = "A sentence with quite a few plain words in it. " * 4, "Only some words here."
LINKS = "<ul>" + "".join(f"<li><a href=/{i}>Place {i}</a></li>" for i in range(12)) + "</ul>"


def paragraphs(text, n):
    return f"<p>{text}</p>" * n


@pytest.mark.parametrize(
    "page",
    [
        f"<section>{paragraphs(LONG, 5)}</section><section>{paragraphs(LONG, 4)}{paragraphs(SHORT, 2)}</section>",
        f"<section>{paragraphs(LONG, 5)}</section>{LINKS}<section>{paragraphs(LONG, 4)}</section><div>{paragraphs(SHORT, 2)}</div>",
        f"<article>{paragraphs(LONG, 5)}</article><div><article>{paragraphs(LONG, 4)}{paragraphs(SHORT, 2)}</article></div>",
        f"<div>{LINKS}<a href=/>Start</a> | <a href=/in>Log in</a><div>{paragraphs(LONG, 9)}</div>{SHORT}<p>{SHORT}</p></div>",
        f"<div>{LINKS}<div>{paragraphs(LONG, 9)}</div><div>{LINKS}{paragraphs(SHORT, 2)}</div></div>",
    ],
)
def test_all_parts_are_kept_without_link_lists(page):
    assert main_text.extract_main_text(f"<body>{page}</body>").split("\n\n") == [LONG.strip()] * 9 + [SHORT] * 2


MAIN = f"<h1>Title</h1>{paragraphs(LONG, 6)}"
TEASER = "<article><h3><a href=/o>Other news</a></h3><p>Read what happened.</p></article>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>We use cookies to improve this site.</div><div>Buy two lamps, pay for one!</div><div>{MAIN}</div><div>&copy; 2020 Example</div>",
        f"<div><p>This site uses cookies.</p></div><div>{MAIN}</div><div><p>Copyright 2020 Example</p></div>",
        f"<article><header class='entry-header'><h1>Title</h1></header>{paragraphs(LONG, 6)}</article>",
        f"<article><div class='article-header'><h1 class=banner>Title</h1></div>{paragraphs(LONG, 6)}</article>",
        f"<div class='post'><div class='post-header'><h1>Title</h1></div>{paragraphs(LONG, 6)}</div>",
        f"<main><article>{MAIN}</article>{LINKS}{TEASER}</main>",
        f"<article>{MAIN}</article><div>{LINKS}</div>{TEASER}{TEASER}",
        f"<main><h1>Title</h1><article>{paragraphs(LONG, 6)}</article></main>",
        f"<main>{LINKS}{MAIN}</main>",
        f"{LINKS}{MAIN}<div>&copy; 2020 Example</div>",
        f"<article>{MAIN}</article><article class='comment'>{paragraphs(LONG, 3)}</article>",
    ],
)
def test_what_stands_beside_the_text_is_left_out(page):
    assert main_text.extract_main_text(f"<body>{page}</body>").split("\n\n") == ["Title"] + [LONG.strip()] * 6


def test_densities_equal_those_counted_node_by_node():
    rng = random.Random(5)

    def grow(depth):
        tag = rng.choice(["div", "section", "span", "a", "b"])
        return tag, [grow(depth - 1) if depth and rng.random() < 0.6 else "x" * rng.randrange(30) for _ in range(rng.randrange(4))]

    render = lambda n: n if isinstance(n, str) else f"<{n[0]}>{''.join(map(render, n[1]))}</{n[0]}>"
    below = lambda n: [] if isinstance(n, str) else [d for c in n[1] if not isinstance(c, str) for d in (c, *below(c))]
    chars = lambda n: len(n) if isinstance(n, str) else sum(map(chars, n[1]))
    linked = lambda n: 0 if isinstance(n, str) else sum(chars(c) if c[:1] == ("a",) else linked(c) for c in n[1])

    for _ in range(40):
        page = ("html", [grow(5) for _ in range(3)])
        tree = main_text._Tree()
        tree.feed(render(page))
        tree.close()
        nodes = main_text._walk(tree.root)
        main_text._measure(nodes)
        want = []
        for n in (page, *below(page)):
            c, l, t, lt = chars(n), linked(n), max(1, len(below(n))), max(1, sum(d[0] == "a" for d in below(n)))
            base = math.log(c / max(1, c - l) * l + linked(page) / max(1, chars(page)) * c + math.e)
            want.append(round(c / t * math.log(c / max(1, l) * t / lt + 1, base + math.e), 6) if c else 0)
        assert sorted(round(n.density, 6) for n in nodes) == sorted(want)
        assert all(math.isclose(n.density_sum, sum(c.density for c in n.content if not isinstance(c, str))) for n in nodes)


def test_deep_nesting():
    assert main_text.extract_main_text("<div><b>" * 20_000 + "deep" + "</i>" * 20_000) == "deep"


def test_table_of_pages(spark):
    rows = [(1, "u", PAGE.format(main=f"<article>{BODY}</article>"), "x"), (1, None, None, None), (None, "v", "<p>" + "word " * 100_000, "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = main_text.main_texts(pages).collect()
    assert sorted((r.page_id or 0, r.url or "", len(r.text)) for r in found) == [(0, "v", 499_999), (1, "", 0), (1, "u", len(TEXT))]
    assert main_text.main_texts(pages.limit(0)).count() == 0
