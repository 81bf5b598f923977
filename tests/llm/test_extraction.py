"""Articles planted in templates come back whole, without what stands around them."""

from __future__ import annotations

import os
import re

from airshed.llm import extraction

ARTICLE = ["Title &amp; more", "First  paragraph\n with <b>bold</b>, a <a href='/x'>link</a> &#233;&nbsp;x.",
           "Second one<br>goes on for quite a while, so that it holds most of the text."]
TEXT = "Title & more\nFirst paragraph with bold, a link é x.\nSecond one goes on for quite a while, so that it holds most of the text."

# Page templates made up for the tests.
TEMPLATES = [
    "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>"
    "<div class='cookie-notice'>We use cookies</div><article id=1><h1>%s</h1><p>%s<p>%s</article>"
    "<aside>Side</aside><section class=comments><p>Reader says a lot about this article here</p></section>"
    "<form>Name <input></form><footer>&copy; x</footer><script>var a='<p>no</p>'</script></body></html>",
    "<body><table><tr><td class=menu><a href=/a>A</a><td class=content-17><h2>%s</h2><!-- <p>x</p> --><p>%s</p><div>%s"
    "<div class='ad'>Buy</div></div></td></tr></table><div class=footer>End</div>",
]


def test_templates(spark):
    rows = [(10 * k + i, f"http://h{k}.org/{i}", t % tuple(ARTICLE)) for k, t in enumerate(TEMPLATES) for i in range(3)]
    # A page that is mostly an advert follows its host's path; odd rows give no text.
    rows += [(100, "http://h0.org/9", "<html><body><div class=x>" + "Long unmarked promotion. " * 30
              + "</div><article><p>Short.</p></article>"),
             (101, None, None), (102, "", ""), (103, "http://h2.org", "plain &lt;text"), (103, "http://h2.org", "plain &lt;text")]
    got = extraction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    assert {texts[i] for i in texts if i < 100} == {TEXT}
    assert [texts[i] for i in (100, 101, 102, 103)] == ["Short.", "", "", "plain <text"]


def test_parts_beside_the_body(spark):
    """Title, lead and end stay when most paragraphs lie in a container of their own."""
    body = "<div class=entry-content>" + "<p>One of many paragraphs.</p>" * 20 + "</div>"
    # Page templates made up for the tests.
    pages = ["<body><div class=top><a href=/>Start</a> <a href=/n>News</a></div>" + p for p in (
        f"<article><h1>Title</h1><p>Lead</p>{body}<p>End</p></article><div>Unmarked remark</div>",
        f"<div class=post><h1>Title</h1><div><p>Lead</p></div><div class=inner>{body}</div><p>End</p></div>",
        f"<main><h1>Title</h1><article><p>Lead</p>{body}<p>End</p></article></main><div>Unmarked remark</div>")]
    rows = [(i, f"http://h{i}.org/", p) for i, p in enumerate(pages)]
    got = extraction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {"\n".join(["Title", "Lead", *["One of many paragraphs."] * 20, "End"])}


def test_marked_wrappers(spark):
    """An element around the whole page is no sidebar or form, whatever it is called."""
    article = "<h1>Title</h1><p>A text that is long enough to be the article of this page.</p>"
    aside = "<aside><article>A teaser</article></aside><div class=sidebar>Beside it</div>"
    comments = "<div id=comments><article class=comment><p>" + "A reader writes. " * 30 + "</p></article></div>"
    # Page templates made up for the tests.
    pages = [f"<div class='layout has-sidebar'><article>{article}</article>{aside}{comments}</div>",
             f"<form id=page><nav><a href=/>Start</a></nav><div>{article}</div>{aside}{comments}</form>",
             f"<form><div class='search-page'><main>{article}</main>{aside}</div>{comments}</form>",
             f"<div class=content>{article}</div>{aside}{comments}",
             f"<div class='layout has-sidebar'><div>{article}</div></div><footer>{'Legal words. ' * 5}</footer>{comments}",
             f"<div class=x>{'Long unmarked promotion. ' * 3}</div><div class=has-sidebar><article>{article * 4}</article></div>"]
    pages.append(f"<div class=content>{article}</div><div class=related><article>A teaser</article></div>")
    rows = [(i, f"http://h{i}.org/", p) for i, p in enumerate(pages)]
    # A short article follows its host's path.
    rows.append((7, "http://h0.org/7", "<div class='layout has-sidebar'><article>Short.</article></div><div>"
                 + "Long unmarked promotion. " * 30 + "</div>"))
    rows += [(0, "http://h0.org/", pages[0])] * 2
    got = extraction.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "Title\nA text that is long enough to be the article of this page."
    assert {r.page_id: r.text for r in got} == dict.fromkeys(range(5), text) | {
        5: "\n".join([text] * 4), 6: text, 7: "Short."}


def test_stray_quotes():
    """A quote opens a value only after an equals sign; markup made up for the test."""
    for tag in ("p title=Bob's", "p title='a'b'", 'p "', "p 'x", 'p title="a>b" \'', "p title = 'a>b' x=\"", 'p ="',
                "p title=a=\"b", "p title=\"<b>'\""):
        html = f"<article><{tag}>First it's here</p><p>Then \"more</p></article>"
        if tag.endswith('x="'):
            html = html.replace('"more', "more")
        assert extraction.main_text(html, None).replace('"', "") == "First it's here\nThen more", tag


def test_crawled_pages(spark, sf01):
    """Articles of the sample crawl, read by a pattern that knows its template."""
    pages = spark.read.parquet(os.path.join(sf01, "pages.parquet"))
    html = {r.page_id: r.html for r in pages.collect()}
    for r in extraction.extract_pages(pages).collect():
        article = re.search(r"(?s)<article>(.*?)</article>", html[r.page_id])[1]
        blocks = [re.sub("<[^>]*>", " ", b) for b in re.split(r"</?(?:p|h1)>", article)]
        plain = [" ".join(extraction.references.unescape(b).split()) for b in blocks]
        assert r.text == "\n".join(b for b in plain if b)


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert extraction.extract_pages(none).count() == 0


def test_headers_of_articles_and_buttons():
    """An article's own header holds its title; buttons are no text of it."""
    body = "<p>The text of the article, long enough.</p>" * 5
    for name in ("entry-header", "post-header", "article-header wide"):
        for tag in ("header", "div"):
            title = f"<{tag} class='{name}'><h1>Title</h1></{tag}>"
            for around in ("article", "div", "main"):
                # A page made up for the test.
                page = (f"<header class=site-header>Site</header><{around}>{title}<p>Before <button class=x>Subscribe "
                        f"<b>now</b></button>after</p>{body}</{around}><footer>End</footer>")
                lines = extraction.main_text(page, None).split("\n")
                assert lines == ["Title", "Before after", *["The text of the article, long enough."] * 5], (page, lines)
    assert extraction.main_text("<p>One <button>two<p>three", None) == "One two\nthree"
