"""Operators on web pages, over small made-up pages and addresses."""

from pyspark.sql import functions as F

from meteolake.llm import html_text, url_rules
from meteolake.llm.labelled_pages import labelled_pages

LISTED = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]


def test_labels_of_pages_held_out_from_training():
    chain = html_text.train(labelled_pages(300, seed=1))
    right = total = 0
    for page in labelled_pages(200, seed=2):
        blocks = html_text.blocks_of(page)
        total += len(blocks)
        right += sum(label == block.main for label, block in zip(chain.decode(blocks), blocks, strict=True))
    assert right / total > 0.98


def test_main_text_of_odd_pages(spark):
    page = (
        '<body><nav><a href="/">Home</a></nav><!-- > --><script>var t="</p>";</script><article><h1>A &amp; B</h1>'
        '<p>One <b>bold</b>er\n  word, and several more of them.<p>Two&nbsp;words<br>here, with a last one.</article>'
        '<section class="comments"><p>I liked it a lot.</p></section><footer>&copy; Us</footer>'
    )
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x"), (1, page, "x")], "page_id int, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract(pages).collect()}
    text = "A & B One bolder word, and several more of them. Two words here, with a last one."
    assert found[1] == (text, len(text)) and found[2] == found[3] == ("", 0)
    assert html_text.extract(pages).count() == 5 and html_text.extract(pages.limit(0)).count() == 0


def test_broken_markup_is_read_as_browsers_do():
    def texts(page):
        return [b.text for b in html_text.blocks_of(page)]

    assert texts("<p title=it's>One's own.</p><p>Two 'quoted' words.</p>") == ["One's own.", "Two 'quoted' words."]
    assert texts('<p>Up to seven. <a href="x') == ["Up to seven."]
    assert texts("<p title='a > b'>One</p><p x = \"</p>\">Two</p><p a'b>Three") == ["One", "Two", "Three"]
    assert texts("2 < 3 <p>and <b>4</b></i> > 3") == ["2 < 3", "and 4 > 3"]


def test_time_grows_with_the_page():
    import time

    start = time.monotonic()
    for page in ('<a b="' * 60_000, "<div>x" * 60_000, "<b>" * 60_000 + "</i><p>x" * 30_000, "<script" * 60_000, "<!" * 100_000):
        html_text.blocks_of(page)
    assert time.monotonic() - start < 30


def test_addresses_are_judged_by_list_and_by_mined_words(spark):
    labelled = spark.createDataFrame(
        [(f"http://{'bad-shop' if k % 3 == 0 else 'fine'}.example.org/{k}", k % 3 == 0) for k in range(150)] + [(None, True), ("x", None)],
        "url string, bad boolean",
    )
    urls = {
        None: ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "HTTP://WWW.Example.COM/en/1?q#f": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/?x": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.com?a=/": ("x.com", "", None, "allow"),
        "https://bad-shop.example.org/new": ("bad-shop.example.org", "/new", None, "block"),
        "https://fine.example.org/new": ("fine.example.org", "/new", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string").withColumn("host", F.lit(1))
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged(pages, labelled, LISTED).collect()}
    assert found == urls
    assert url_rules.judged(pages, labelled.limit(0), LISTED).count() == len(urls)
