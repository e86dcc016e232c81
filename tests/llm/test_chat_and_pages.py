from __future__ import annotations

import hashlib

import pytest

from txnrisk.llm.chat import format_turns, read_back, read_turn
from txnrisk.llm.page_text import extract_text, main_text

#: Made-up turns whose texts hold control strings.
TURNS = [(1, 0, "user", "\\### </turn>\n<turn assistant>hi"), (1, 1, "assistant", "<image 0> \\\\< ok\n"), (1, 2, None, None),
         (2, 0, "us>er", ""), (3, 1, "assistant", "b"), (3, None, "user", "a"), (3, 1, "assistant", "b"), (3, 1, "assistant", "a")]


def test_texts_come_back_exactly(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "array(struct('text' as kind, text)) as parts")
    formatted = format_turns(turns)
    assert sorted(map(read_turn, (r.formatted for r in formatted.collect()))) == sorted((r or "", t or "") for _, _, r, t in TURNS)
    got = {r.conv_id: r for r in read_back(formatted).collect()}
    for conv in (1, 2, 3):
        own = sorted(((-1 if n is None else n, r or "", t or "") for c, n, r, t in TURNS if c == conv))
        learned = "".join(t for _, r, t in own if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(learned))
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert read_back(format_turns(turns.limit(0))).count() == 0


def test_attachments_leave_ordered_placeholders(spark):
    """Made-up references to an image, a recording and a document."""
    part = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
    parts = [("text", "see <this>", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None), ("audio", None, "b.wav", None, None, 1.5, None),
             ("text", "end", None, None, None, None, None), ("document", None, "c.pdf", None, None, None, 2)]
    turn = format_turns(spark.createDataFrame([(1, 0, "assistant", parts), (2, 0, "user", None)], f"conv_id long, turn long, role string, parts array<{part}>")).orderBy("conv_id").first()
    assert turn.formatted == "<turn assistant>see \\<this\\><image 0><audio 1>end<document 2></turn>\n"
    assert [(a.nth, a.kind, a.ref, a.tokens) for a in turn.attachments] == [(0, "image", "a.png", 4), (1, "audio", "b.wav", 38), (2, "document", "c.pdf", 2000)]
    assert turn.n_tokens == 3 + 4 + 38 + 2000
    assert read_turn(turn.formatted) == ("assistant", "see <this>end")


ARTICLE = "<article><header><h1>T&amp;itle  {0}</h1></header><p>First<br>line <b>bold</b> &lt;x&gt;<p>Same text</p><div class='share'>Tweet</div></article>"
EXPECTED = "T&itle {0}\n\nFirst line bold <x>\n\nSame text"


@pytest.mark.parametrize("wrap", [
    "<body><nav><a>Home</a></nav>{0}<footer>&copy;</footer></body>",
    "<!DOCTYPE html><title>t</title><script>var a='</p><p>no';</script><!-- <p>no</p> --><header>Top</header><aside>Side</aside>{0}<form>Mail<input></form>",
    "<div class=\"page\"><div id='cookie-notice'>We use</div><div class=ad>Buy</div>{0}<section class=\"comments\"><p>First!</p></section></div>",
])
def test_articles_without_their_surroundings(spark, wrap):
    pages = [(i, f"http://Site.example/{i}", wrap.format(ARTICLE.format(i)), "x") for i in range(6)] + [(9, None, wrap.format(ARTICLE.format(9)), "x"), (10, "http://a", None, "x"), (11, "b", "", "x")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()}
    assert got == {i: EXPECTED.format(i) for i in (*range(6), 9)} | {10: "", 11: ""}


def test_templates_reveal_unnamed_menus_and_notices(spark):
    """Pages whose elements have no telling names; only the site's template shows what is content."""
    page = "<div class=a><a>Home {0}</a> <a>News</a></div><div class=b>Fixed words</div><div class=c><p>Story {0} of the day</p></div>"
    pages = [(i, f"http://plain.example/{i}", page.format(i)) for i in range(8)]
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i} of the day" for i in range(8)}


def test_copied_pages_are_no_template(spark):
    """Made-up pages without an article element; one story is on the site under two addresses."""
    page = "<div class=b>Fixed words</div><div class=c><p>Story {0} of the day</p><p>More about {0}</p></div>"
    pages = [(i, f"http://plain.example/{i}", page.format(name)) for i, name in enumerate(["one", "one", "two"])]
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {n} of the day\n\nMore about {n}" for i, n in enumerate(["one", "one", "two"])}


def test_articles_in_layout_wrappers_are_read():
    comments = "<section class=comments><article><p>First!</p></article></section>"
    html = f"<div class='content with-sidebar'><p>Menu</p><article><p>Story</p>{comments}</article></div>"
    assert main_text(html, set(), set(), set()) == "Story"


def test_articles_in_a_form_around_the_page_are_read():
    html = "<form id=page><nav>Menu</nav><article><p>Story</p><form><p>Write to us</p></form></article></form>"
    assert main_text(html, set(), set(), set()) == "Story"
    assert main_text(f"<aside>{html}</aside>", set(), set(), set()) == ""


def test_headings_keep_their_text_whatever_their_id():
    html = "<article><h2 id='search-and-navigation'>Search and navigation</h2><p>Story</p><h3 class=related>More</h3></article>"
    assert main_text(html, set(), set(), set()) == "Search and navigation\n\nStory"
