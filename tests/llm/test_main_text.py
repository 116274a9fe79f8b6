"""Article extraction from pages made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgermatch.llm.main_text import main_text, main_text_of

PROSE = "The committee met on Tuesday and agreed, after a long debate, to repair the old bridge by spring."
PAGE = f"""<!DOCTYPE html><html><head><title>Bridge</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Daily News</h1><p>{PROSE}</p></header>
<div id="main-menu"><ul><li><a href=x>Home</a></li><li><a href=y>Sport</a></li></ul></div>
<div class="cookie-notice"><p>We use cookies to improve your visit.</p></div>
<div class="content"><h2>The  bridge</h2><div class="post-body"><p>{PROSE}<br>Really &amp; truly.</p><p>Short.</p>
<ul><li>one<li>two</ul><form><label>Name</label><input></form><!-- ad --><p>{PROSE} <a href="z?a>b">More</a>.</p></div>
<section id="comments"><h3>Comments</h3><p>{PROSE}</p></section></div>
<aside>Related</aside><footer>&copy; Daily News</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE).split("\n\n") == [
        "The bridge", f"{PROSE} Really & truly.", "Short.", "one", "two", f"{PROSE} More.",
    ]


def test_articles_survive_open_heads_page_wide_forms_and_closed_drawings():
    article = f"<div><p>{PROSE}</p><p>{PROSE}</p></div>"
    menu = f"<nav>{'<a href=x>Home and further links</a> ' * 40}</nav>"
    controls = "<input type=hidden><select><option>One</select><button>Go</button>"
    pages = [
        f"<html><head><title>Bridge</title><meta charset=utf-8><body>{article}</body></html>",
        f"<head><title>Bridge</title><link rel=x>{article}",
        f"<body><form id=page action='./'>{controls}{menu}{article}</form></body>",
        f"<body>{menu}<form>{article}</form></body>",
        f"<body><svg viewBox='0 > 1'/><math/>{article}<svg><title>Logo</title></svg></body>",
    ]
    assert [main_text(page) for page in pages] == [f"{PROSE}\n\n{PROSE}"] * len(pages)


def test_short_blocks_and_own_titles_belong_to_a_marked_up_article():
    article = f"<header><h1>Title</h1><p>Share</p></header><p>Short lead.</p><div>{PROSE}</div><p>Short end.</p>"
    page = f"<body><header><h1>Site</h1></header><article>{article}</article><footer>Imprint</footer></body>"
    assert main_text(page) == f"Title\n\nShort lead.\n\n{PROSE}\n\nShort end."


def test_odd_pages(spark):
    pages = {
        None: "", "": "", "plain text": "plain text", "<p>a<p>b <b>c": "a\n\nb c", "<div": "", "1 < 2 &lt; 3": "1 < 2 < 3",
        "<div>" * 3000 + "deep": "deep", "<script>never closed": "", "<p>&#233;&nbsp;\n x</p>": "é x",
    }
    rows = spark.createDataFrame([(p,) for p in pages], "html string")
    assert {r.html: r.text for r in rows.select("html", main_text_of(F.col("html")).alias("text")).collect()} == pages
