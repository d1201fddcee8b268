"""Main text of made-up web pages."""

from __future__ import annotations

import time

import pytest

from tallylake.llm.pages import judged_blocks, main_text, text_of_pages

FIRST = "The river rose in the night, and by the morning it was over the bridge that joins the two parts of the town."
SECOND = "Nobody was hurt, but the road to the north will be closed until the water is gone and the bridge has been checked."
REMARK = "I live near the bridge and it was the worst night that I have seen in all of my years in the town."


def text(page: str) -> str:
    return "\n\n".join(t for t, main in judged_blocks(page) if main)


LAYOUTS = {
    "article": f"""<!DOCTYPE html><html><head><title>Flood</title><style>p {{ margin: 0 }}</style></head><body>
        <header><a href="/">The Paper</a> <p>{REMARK}</p></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
        <div class="cookie-notice">{REMARK}</div><main><article><header><h1>Flood&nbsp;in town</h1></header><p>{FIRST}</p>
        <p>So it goes.</p><aside>{REMARK}</aside><p>{SECOND}</p></article>
        <section id="comments"><article class="comment"><p>{REMARK}</p></article></section></main><footer>&copy; The Paper</footer>""",
    "plain blocks": f"""<body class="with-sidebar"><div id="menu"><a href="/a">News</a> | <a href="/b">Sport</a></div><div class="sidebar">{REMARK}</div>
        <form action="/find"><input name="q">{REMARK}</form><div class="content no-sidebar"><h2>Flood in town</h2><div>{FIRST}</div>
        <script>if (a < b) document.write("<p>{REMARK}</p>");</script><div>So it goes.</div><div>{SECOND}</div></div>
        <ul><li><a href="/1">The ten best bridges of the world and how they were built</a></li><li><a href="/2">More</a></li></ul>
        <div>All rights reserved</div></body>""",
    "unclosed tags": f"""<article><h1>Flood in <i>town</h1><p><b>{FIRST}<br><p>So it   goes.<p>{SECOND}</article><div class=ad>{REMARK}<!-- cut""",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_article_without_its_surroundings(name):
    assert text(LAYOUTS[name]) == f"Flood in town\n\n{FIRST}\n\nSo it goes.\n\n{SECOND}"


def test_references_white_space_and_inline_tags():
    page = f"<article><p>{FIRST}</p><p>R&amp;D&nbsp;&#233;\n\t a<b>b</b>c<br/>x &lt;p&gt; 1 < 2</p></article>"
    assert text(page) == f"{FIRST}\n\nR&D é abc x <p> 1 < 2"


def test_short_blocks_follow_the_nearest_decided_one():
    links = '<p><a href="/x">Somewhere else</a></p>'
    page = f"<div><p>{FIRST}</p><p>near text</p><p>between</p><p>near links</p>{links}</div>"
    assert text(page) == f"{FIRST}\n\nnear text\n\nbetween"
    assert text("<p>Only this</p>") == "" and text("<article><p>Only this</p></article>") == "Only this"


def test_time_grows_with_the_length_of_the_page():
    """Markup that never ends must not be searched again from every tag."""
    for piece in ("<a", '<a "', "<div>", "</div>", "<p>x", "<!-", "&", "<a href='"):
        begin = time.perf_counter()
        judged_blocks(piece * 100_000)
        assert time.perf_counter() - begin < 10, piece


def test_odd_pages(spark, tmp_path):
    pages = [(1, "u", LAYOUTS["article"], "old"), (1, "u", LAYOUTS["article"], "old"), (2, None, None, None), (3, "", "", ""), (4, "v", f"<article>{FIRST * 3000}</article>", "")]
    pages = spark.createDataFrame(pages, "page_id bigint, url string, html string, text string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    rows = sorted(text_of_pages(spark, str(tmp_path)).collect())
    assert [(r["page_id"], r["text"], r["n_chars"]) for r in rows[2:]] == [(2, "", 0), (3, "", 0), (4, FIRST * 3000, len(FIRST) * 3000)]
    assert rows[0] == rows[1] and rows[0]["text"].endswith(SECOND) and rows[0]["n_chars"] == len(rows[0]["text"])
    assert pages.limit(0).select(main_text("html")).count() == 0
