"""Main text of pages that are made up for the tests."""

import pytest

from farebox.llm import html_text

SCHEMA = "page_id long, url string, html string, host string, text string"

PAGES = {
    "closed drawing": ('<article><p>One</p><svg class="i"/><p>Two</p><svg><text>x</text></svg><p>Three</p></article>', "One\nTwo\nThree"),
    "header by name": ('<div class="header">Site</div><article><div class="header"><h1>Title</h1></div><p>Text</p></article>', "Title\nText"),
    "section about a marked word": ('<article><p>One</p><section id="social-history"><p>Two</p></section><div class="social-share">Share</div></article>', "One\nTwo"),
    "sibling blocks": ("<body><nav>menu</nav><div><p>First half</p></div><div><p>Second half</p></div><footer>end</footer></body>", "First half\nSecond half"),
    "long quotation": (f"<body><div><p>Before</p><blockquote>{'said ' * 50}</blockquote><p>After</p></div></body>", f"Before\n{('said ' * 50).strip()}\nAfter"),
    "adverts among blocks": ('<article><p>One</p><p class="advert">Buy</p><p>Two<ul><li>a<li class="ad">Buy<li>b</ul></article>', "One\nTwo\na\nb"),
    "quote in an attribute": ("<article><p title=don't>One</p><p>it's</p></article>", "One\nit's"),
    "very long": (f"<article>{'<p>word &amp; word</p>' * 20_000}</article>", "\n".join(["word & word"] * 20_000)),
}


def texts(spark, rows):
    pages = spark.createDataFrame([(i, url, page, "clash", "clash") for i, (url, page) in enumerate(rows)], SCHEMA)
    return [r.text for r in html_text.main_text(pages).orderBy("page_id").collect()]


def test_kinds_of_pages(spark):
    got = texts(spark, [(f"http://{i}.example/", page) for i, (page, _) in enumerate(PAGES.values())])
    assert dict(zip(PAGES, got, strict=True)) == {name: text for name, (_, text) in PAGES.items()}


@pytest.mark.parametrize("most_hosts_sent", [0, 100_000])
def test_text_on_all_pages_of_a_host_is_template(spark, most_hosts_sent):
    page = "<body><div><h2>Summary</h2><p>Own words of page {}, and more of them</p><p>Read our terms</p></div></body>"
    rows = [(i, "http://a.example/p", page.format(i)) for i in range(8)] + [(8, "http://b.example/p", page.format(8))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(pages, most_hosts_sent=most_hosts_sent).collect()}
    assert got == {i: f"Summary\nOwn words of page {i}, and more of them" + "\nRead our terms" * (i == 8) for i in range(9)}


def test_copies_of_a_page_keep_their_text(spark):
    assert texts(spark, [("http://a.example/", "<article><p>Same words</p></article>")] * 9) == ["Same words"] * 9


def test_no_pages(spark):
    assert html_text.main_text(spark.createDataFrame([], SCHEMA)).count() == 0
