"""Page extraction and vector search on small invented tables with odd rows."""

from __future__ import annotations

import numpy as np

from ridemart.llm.page_wrappers import align, extract_main_text, fold_repeats, infer_wrappers, main_text
from ridemart.llm.top_products import top_inner_products

PAGE = (
    '<html><head><title>t</title><script>"</p>"</script></head><body><nav><a>Home</a></nav><div class="ad">buy</div>'
    "<article><h1>Title {0}</h1><p>First&nbsp;&amp; <b>bold</b>\n text {0}<br><p>Second<table><tr><td>cell</table>"
    '<div class="comments"><p>nice</div></article><footer>end</footer></body></html>'
)
PLAIN = "<body><div><p>Welcome</div><div><p>Story {0} of today</div><p>All rights"


def test_main_text(spark):
    pages = [(i, f"https://a.example.org/{i}", PAGE.format(i)) for i in range(5)]
    pages += [(10 + i, f"http://B.example.org:80/{i}?x#y", PLAIN.format(i)) for i in range(4)]
    pages += [(20, None, None), (21, "", ""), (22, "x", "<p>unclosed <!-- "), (23, "x", "a < b &lt;i&gt;")]
    rows = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[3] == "Title 3\nFirst & bold text 3\nSecond\ncell"
    assert rows[12] == "Story 2 of today"
    assert (rows[20], rows[21], rows[22], rows[23]) == ("", "", "unclosed", "a < b <i>")
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_blocks_of_a_single_page_are_not_template(spark):
    quote = "<blockquote>Only here</blockquote><table><tr><td>same<td>same<td>same</table>"
    pages = [(i, f"http://c.example.org/{i}", f"<body><h2>Welcome</h2><div><p>Story {i} of today</div>{quote if i == 2 else ''}<p>All rights") for i in range(6)]
    pages += [(10 + i, f"http://c.example.org/copy{i}", pages[2][2]) for i in range(4)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for parts in (1, 4):
        rows = {r.page_id: r.text for r in extract_main_text(table.repartition(parts)).collect()}
        assert rows[2] == rows[10] == "Story 2 of today\nOnly here\nsame\nsame\nsame"
        assert rows[3] == "Story 3 of today"


def test_names_around_an_article_do_not_hide_it():
    article = '<article><div class="entry-header"><h1>Title</h1></div><p>Text<div class="comments"><article>nice</article></div></article>'
    for name in ("layout with-sidebar", "elementor-widget", "content sidebar", "widget"):
        assert main_text(f'<body><div class="{name}">{article}</div><div class="widget">buy</div>') == "Title\nText"
    assert main_text(f"<form>{article}</form>") == main_text(f'<main><div id="search">{article}</div></main>') == "Title\nText"
    assert main_text('<div class="elementor-widget"><p>Text</div><div class="site-footer">end</div>') == "Text"
    assert main_text(f'{article}<aside><article>teaser</article></aside><div id="comments"><article class="comment">nice</article></div>') == "Title\nText"


def test_wrappers_generalise():
    token = lambda path, text: (path, text, False, False)
    assert fold_repeats([token("li", "a"), token("li", "b"), token("p", "c")]) == [("li", None, False, True), ("p", "c", False, False)]
    wrapper = align([token("h1", "a"), token("p", "x")], [token("h1", "b"), token("div", "new"), token("p", "x")])
    assert wrapper == [("h1", None, False, False), ("div", "new", True, False), ("p", "x", False, False)]


def test_one_wrapper_for_each_host(spark):
    pages = spark.createDataFrame([(f"http://h{i % 2}.example.org/", PLAIN.format(i)) for i in range(20)], "url string, html string").repartition(5)
    found = {r.host: r for r in infer_wrappers(pages).collect()}
    assert {h: r.pages for h, r in found.items()} == {"h0.example.org": 10, "h1.example.org": 10}


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 24)) * draw.uniform(0.1, 3, (3000, 1))
    vectors[100:110] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [1.0, None]), (5002, [float("nan")] * 24), (5003, [float("inf")] * 24), (5004, []), (None, vectors[0].tolist())]
    found = top_inner_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), lambda i: i % 50 == 0)
    ints, expected = np.floor(256 * vectors).astype(int), []
    for i in range(0, 3000, 50):
        scores = ints @ ints[i]
        best = [j for j in np.lexsort((np.arange(3000), -scores)) if j != i][:5]
        expected += [(i, rank, j, scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    few = spark.createDataFrame([(0, [1.0]), (0, [2.0]), (7, [-1.0])], "vec_id long, embedding array<double>")
    assert top_inner_products(few, lambda i: i % 50 == 0).count() == 4
    assert top_inner_products(few.limit(0), lambda i: i % 50 == 0).count() == 0
