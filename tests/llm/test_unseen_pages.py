"""Main text of pages whose class names say nothing. All pages are made up for the tests."""

import pytest

from rollbook.llm import main_text

PROSE = ["The river rose by two metres overnight and the old bridge had to be closed to all traffic.",
         "Engineers examined the pillars in the morning and found a crack that was as long as a hand.",
         "Until the repair is finished, buses take the road along the northern bank of the river."]
LIST = ["Line 4 stops at the mill", "Line 7 starts at the market", "Night buses do not run"]

PAGES = {
    "plain containers": (
        '<html><body><div class="zq1"><a href="/">Home</a> <a href="/n">News</a> <a href="/s">Sport</a></div>'
        '<div class="gdprx"><p>We use cookies and ask for your consent. Change your privacy preferences at any time.</p></div>'
        f'<div class="k77"><h1>Bridge closed</h1><p>{PROSE[0]}</p><p>{PROSE[1]}</p><p>{PROSE[2]}</p></div>'
        '<div class="talkback"><h3>2 comments</h3><div><b>Ann</b> wrote 3 hours ago</div><div>I cross it every day, what a pity.</div><div><a href="#">Reply</a></div>'
        '<div><b>Bob</b> wrote 2 hours ago</div><div>They should have built a new one long ago.</div><div><a href="#">Reply</a></div></div>'
        '<div class="colophon">© 2024 River Post Ltd. All rights reserved.</div></body></html>',
        ["Bridge closed", *PROSE]),
    "list in the story": (
        f'<body><nav><a href="/">Home</a></nav><div class="story-body"><h1>Bridge closed</h1><p>{PROSE[0]}</p><ul>'
        + "".join(f"<li>{x}</li>" for x in LIST) + f"</ul><p>{PROSE[2]}</p></div><footer>Imprint</footer></body>",
        ["Bridge closed", PROSE[0], *LIST, PROSE[2]]),
    "table layout": (
        '<body><table><tr><td width=150><a href="a">Start</a><br><a href="b">Archive</a><br><a href="c">Links</a></td>'
        f'<td><h2>Bridge closed</h2><p>{PROSE[0]}</p><p>{PROSE[1]}</p><p>{PROSE[2]}</p></td></tr>'
        '<tr><td colspan=2>Copyright 2003 River Post. All rights reserved.</td></tr></table></body>',
        ["Bridge closed", *PROSE]),
    "links in the text": (
        f'<body><div id="c"><h1>Bridge closed</h1><p>See the <a href="1">report of the engineers</a> and <a href="2">the map</a>.</p><p>{PROSE[0]}</p></div></body>',
        ["Bridge closed", "See the report of the engineers and the map.", PROSE[0]]),
    "lists and a side column": (
        '<body><div class="hdrwrap"><a href="/">Kitchen</a></div><main><h1>Soup</h1><ul><li>2 onions<li>1 carrot</ul><ol><li>Cut the onions.<li>Boil everything for an hour.</ol></main>'
        '<div class="rail"><h3>More recipes</h3><a href="1">Bread</a><br><a href="2">Cake</a></div><div>Subscribe to our newsletter</div></body>',
        ["Soup", "2 onions", "1 carrot", "Cut the onions.", "Boil everything for an hour."]),
    "legal line in the article": (
        f'<body><article><h1>Bridge closed</h1><p>{PROSE[0]}</p><p>All rights reserved.</p></article><footer>© River Post</footer></body>',
        ["Bridge closed", PROSE[0], "All rights reserved."]),
    "no tags": ("Just a line of text.", ["Just a line of text."]),
    "inline parts": (
        f'<body><article><h1>Bridge<br>closed</h1><p>One <img src="a.png"> two <button>Share</button>three</p><p>{PROSE[0]}</p></article></body>',
        ["Bridge closed", "One two three", PROSE[0]]),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages_without_telling_names(name):
    page, want = PAGES[name]
    blocks = main_text.page_blocks(page)
    chances = main_text.trained_labeller().chances([blocks])[0]
    assert [b.text for b, c in zip(blocks, chances, strict=True) if c >= 0.5] == want


def test_odd_page_tables(spark):
    """An empty table gives no rows; repeated rows stay; other columns may have any name; a very long page stays whole."""
    kind = "page_id long, html string, text string, id string"
    assert main_text.main_texts(spark.createDataFrame([], kind)).collect() == []
    long_page = "<article>" + "".join(f"<p>{PROSE[i % 3]} {i}</p>" for i in range(5000)) + "</article>"
    rows = spark.createDataFrame([(1, PAGES["no tags"][0], "x", "y")] * 2 + [(None, long_page, None, None)], kind)
    found = sorted((r["page_id"] or 0, r["text"]) for r in main_text.main_texts(rows).collect())
    assert found == [(0, "\n".join(f"{PROSE[i % 3]} {i}" for i in range(5000))), (1, "Just a line of text."), (1, "Just a line of text.")]
