from __future__ import annotations

import pytest

from sensorfeed.llm.main_text import _features, blocks, extract_main_text, trained_tree

MENU = '<nav><ul><li><a href="/a">Home</a><li><a href="/b">News &amp; more</a></ul></nav>'
ARTICLE = ('<h1>A  short\n title</h1><p>First paragraph with <b>bold</b> words &eacute; &lt;b&gt;<p>Second one,<br>with a '
           '<a href="x">link</a> in it and some more words.</p><p>End.</p>')
TEXT = "A short title\nFirst paragraph with bold words é <b>\nSecond one, with a link in it and some more words.\nEnd."

# made-up pages around the same article
PAGES = {
    "plain": f"<html><head><title>T</title><style>p{{}}</style><script>var t='<p>x</p>';</script></head><body>{MENU}<article>{ARTICLE}"
             "</article><footer><p>&copy; Somebody, all rights reserved by everybody named here.</p></footer></body></html>",
    "article after menu": f"{MENU}<article>{ARTICLE}</article>",
    "more around it": f"<body class='page'><header><a href='/'>Site</a> <p>A long slogan that says what the site is about.</p></header>{MENU}"
                      f"<!-- <p>no</p> --><div class=ad>Buy this now, it is very good.</div><main>{ARTICLE}</main><aside><p>Other things you may "
                      "want to read on this site some day.</p></aside><form><label>Your name</label><button>Send</button></form>"
                      "<div id='comments'><h3>Comments</h3><p>I liked this article very much, thanks for it.</p></div>",
    "named parts": f"<div id=top-menu><a href='/'>Home</a></div><div class='post-content'>{ARTICLE}</div><div class='post-comments'><p>So "
                   "many words about this article that nobody asked for, one after the other.</p></div>",
    "cut short": f"{MENU}<div class='ad'>An advert</div><article>{ARTICLE.removesuffix('</p>')}",
}


def test_the_article_is_what_remains(spark):
    made = spark.createDataFrame([(k, v, "old") for k, v in PAGES.items()], "page_id string, html string, text string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(made).collect()} == dict.fromkeys(PAGES, TEXT)


def kept(page):
    found = blocks(page)
    return "\n".join(b.text for b, main in zip(found, trained_tree().predict(_features(found)), strict=True) if main)


SHORT = "<h1>A plain page</h1>" + "".join(f"<div>Paragraph {i} has only a few words.</div>" for i in range(6)) + "<p>Bye.</p>"
SHORT_TEXT = "\n".join(["A plain page", *[f"Paragraph {i} has only a few words." for i in range(6)], "Bye."])
LINKS = '<div><a href="/a">Home</a> <a href="/b">News</a> <a href="/c">About us</a></div>'


@pytest.mark.parametrize("page", [
    f"<body>{LINKS}<div>{SHORT}</div><footer>All rights reserved by nobody.</footer></body>",
    f"<div>{SHORT}</div>{LINKS}", SHORT,
    f"<body><form action='/page.aspx'>{MENU}<div>{SHORT}</div><input type=submit></form></body>",
    f"<svg width='1' title='a > b'/><div>{SHORT}<svg/></div><svg><text>drawn</text></svg>",
    f"<nav>{LINKS}<div>{SHORT}</div>", f"<div><nav>{LINKS}</div><article>{SHORT}</article>", f"<nav>{LINKS}<article>{SHORT}</article>",
    f"<article>{SHORT}<form><label>Your name</label><p>Write to us about this page.</p></form></article>"])
def test_pages_without_an_article_or_with_unclosed_parts(page):
    assert kept(page) == SHORT_TEXT


def test_a_list_of_links_inside_an_article_is_part_of_it():
    page = f"{MENU}<article><p>See also these pages of ours:</p><ul><li><a href=x>One page</a><li><a href=y>Another page</a></ul></article>"
    assert kept(page) == "See also these pages of ours:\nOne page\nAnother page"


@pytest.mark.parametrize("page", [
    f"<div class='site-content no-sidebar'><div>{ARTICLE}</div></div>", f"<div class='has-sidebar with_menu'>{ARTICLE}</div>",
    f"<div class='search share'><article>{ARTICLE}</article></div>", f"<div id=overlay><section><main>{ARTICLE}</main></section></div>"])
def test_names_around_an_article_do_not_make_it_something_else(page):
    assert not any(b.boilerplate for b in blocks(page))


def test_parts_that_are_named_as_something_else_stay_so():
    for page in ["<div class=sidebar><p>a b</div>", "<aside><article><p>a b</article></aside>",
                 "<div id=comments><article class=comment-body>a b</article></div>", "<article><div class='no-ads menu'>a b</div></article>"]:
        assert all(b.boilerplate for b in blocks(page))


def test_odd_pages(spark):
    odd = [None, "", "   ", "<", "<p", "<!-- open", "<script>x", MENU, "<a href='>" * 2000, "<div>" * 3000]
    made = spark.createDataFrame([(t,) for t in odd], "html string")
    got = [r["text"] for r in extract_main_text(made).collect()]
    assert got[:3] == ["", "", ""] and got[5:8] == ["", "", ""] and len(got) == len(odd)
    assert extract_main_text(made.limit(0)).count() == 0
