import random

import pytest

from lifelens.llm.html_extraction import aligned, extract_text, folded, infer_wrappers, slots_of, written_out
from lifelens.llm.html_tokens import blocks

# Made-up pages: one template with articles of several lengths and everything that surrounds them.
FRAME = """<!DOCTYPE html><html><head><title>T {i}</title><style>p{{x:1}}</style><script>var a="</p><article>no</article>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a">A {i}</a></li><li><a href="/b">B</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies {i}</p></div><!-- <article><p>old</p></article> --><div class="ad">Buy {i}</div>
<article><h1>Title&nbsp;{i} &amp; more</h1>{body}<div id="comments"><p>Nice one {i}</p></div><p class="notice">Moved {i}</p><form><p>Your mail</p></form></article>
<aside><p>Aside {i}</p></aside><footer>&copy; {i}</footer>{end}"""


def page(i):
    body = "".join(f"<p><b>Part {k}\n of&#32;{i}<br>goes on<p>open one" for k in range(i % 4))
    return FRAME.format(i=i, body=body, end="</body></html>" if i % 2 else "")


def article(i):
    return "\n\n".join([f"Title {i} & more", *([f"Part {k} of {i} goes on", "open one"][n] for k in range(i % 4) for n in (0, 1))])


def test_article_text_only(spark):
    rows = [(i, f"http://h{i % 2}.com/{i}", page(i), "x") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(pages).collect()}
    assert got == {i: (article(i), len(article(i))) for i in range(40)}


def test_pages_without_an_article_element_use_the_template(spark):
    frame = '<body><div><a href="/">Home</a> <a href="/x">All</a></div><div>All rights reserved</div><div><p>Own text {0}</p><p>ends {0}</p></div></body>'
    pages = spark.createDataFrame([(i, "http://a.com/", frame.format(i)) for i in range(9)], "page_id long, url string, html string")
    assert {r.text for r in extract_text(pages).collect()} == {f"Own text {i}\n\nends {i}" for i in range(9)}


def texts(spark, htmls):
    pages = spark.createDataFrame([(i, "http://a.com/", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    return [r.text for r in extract_text(pages.repartition(3)).orderBy("page_id").collect()]


def test_place_in_the_template_tells_equal_paths_apart(spark):
    # Made-up pages: menu, notice, text and imprint all stand in body/div/p; some pages have more text.
    frame = '<body><div><p><a href="/{0}">Go {0}</a></p></div><div><p>We use cookies</p></div>{1}<div><p>All rights reserved</p></div></body>'
    own = [[f"Text {i} part {k}" for k in range(1 + i % 3)] for i in range(12)]
    got = texts(spark, [frame.format(i, "".join(f"<div><p>{t}</p></div>" for t in own[i])) for i in range(12)])
    assert got == ["\n\n".join(t) for t in own]


@pytest.mark.parametrize("frame", ["<main><p>{}</p></main>", "<div><p>{}</p></div><div>The end</div>"])
def test_copies_of_one_page_keep_their_text(spark, frame):
    got = texts(spark, [frame.format("One text")] * 7)
    assert len(set(got)) == 1 and got[0].startswith("One text")


def test_constant_subheadings_and_lone_template_text_stay(spark):
    page = "<body><main><h2>Summary</h2><p>{}</p></main><div>Imprint</div></body>"
    got = texts(spark, [page.format(f"Text {i}") for i in range(8)] + ["<body><main></main><div>Imprint</div></body>"])
    assert got == [f"Summary\n\nText {i}" for i in range(8)] + ["Imprint"]


def test_odd_pages(spark):
    html = [None, "", "plain &lt;text&gt;", "<p>a < b</p>", '<article title="a>b"><p>x', "<article>" + "<p>y</p>" * 50_000, "<script>never closed <p>z", "<!-- open", "<" * 9000]
    rows = [(i, u, h) for i, h in enumerate(html) for u in (None, f"http://{i}.com")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = extract_text(pages).collect()
    assert len(got) == len(rows)
    text = {r.page_id: r.text for r in got if r.url}
    assert text == {0: "", 1: "", 2: "plain <text>", 3: "a < b", 4: "x", 5: "\n\n".join(["y"] * 50_000), 6: "", 7: "", 8: "<" * 9000}
    assert extract_text(pages.limit(0)).count() == 0


def test_mismatches_become_repeated_and_optional_groups():
    one = folded(["ul", "li", "#", "/ul", "p", "#"])
    two = folded(["ul", "li", "#", "li", "#", "li", "#", "/ul", "h1", "p", "#"])
    assert written_out(two) == "ul (li #)+ /ul h1 p #"
    both = aligned(two, one)
    assert "(li #)" in written_out(both) and "(h1)?" in written_out(both)


def test_one_wrapper_for_each_host(spark):
    pages = spark.createDataFrame([(f"http://h{i % 3}.com/{i}", page(i)) for i in range(30)], "url string, html string")
    found = {r.host: r for r in infer_wrappers(pages).collect()}
    assert sorted(found) == ["h0.com", "h1.com", "h2.com"]
    assert all(r.pages == 10 and (")+" in r.wrapper or ")*" in r.wrapper) for r in found.values()), found


@pytest.mark.parametrize("text", ["<div class=x><p>a", "<p id='a\">b</p>c"])
def test_broken_markup_ends(text):
    assert list(blocks(text))


def test_names_of_the_subject_are_no_furniture(spark):
    # A made-up paper: its anchors and classes sound like furniture; what follows is furniture.
    page = """<article><h1>On menus {0}</h1><h2 id="related-work">Related work</h2><p class="search-results-discussed">Found {0}</p>
    <section id="discussion"><p>We discuss <math><mi>x</mi><mo>+</mo><mn>1</mn><annotation encoding="tex">x+1</annotation></math> here</p></section>
    <div class="related-posts"><p>More {0}</p></div><section id="comments"><p>Nice</p></section><div class="social shareButtons">Share</div></article>"""
    assert texts(spark, [page.format(i) for i in range(6)]) == [
        f"On menus {i}\n\nRelated work\n\nFound {i}\n\nWe discuss x+1 here" for i in range(6)
    ]


def test_places_are_found_on_long_pages_as_on_short_ones():
    # A made-up page of two kinds of containers without order, long enough that each is found everywhere.
    draw = random.Random(1)
    for length in (100, 2200):
        items = [((draw.choice("ab"),), 1, 1, False) for _ in range(length)]
        slots = slots_of([(("x",), 1, 1, False), *items], [(("y",), 1, 1, False), *items])
        assert slots == ["y", *(f"{i}.0.0" for i in range(1, length + 1))]
