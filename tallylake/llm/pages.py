"""Main text of web pages by two passes over their blocks.

A page is cut into blocks of text at its block-level tags.  The first pass
decides the clear cases: blocks in menus, footers, adverts and the like, and
blocks of links, are not main text; long blocks with as many stop words as prose
has are.  In the second pass the short and doubtful blocks between them take the
verdict of the nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

# Frequent words without a meaning of their own: English, German, French, Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his i in is it its not of on or she so that the
    their there they this to was we were which will with would you
    aber als am an auch auf aus bei das dass dem den der des die durch ein eine einen einer er es für hat ich im in ist
    man mit nach nicht noch oder sich sie sind über um und von vor war wie wird zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur lui mais ne nous on ou par pas plus
    pour qu que qui sa se ses son sont sur un une vous
    al como con de del el ella en entre era es esta este fue ha hay la las lo los más muy no o para pero por que se sin
    sobre son su sus también un una y ya""".split()
)
# Elements whose content is no text of the page.
UNSEEN = "script style title noscript template svg iframe object canvas audio video select textarea button".split()
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements, and words in their class, id or role, that hold something other than main text.
ASIDE = frozenset("nav aside footer menu dialog".split())
ASIDE_WORDS = frozenset(
    """ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice
    alert popup modal newsletter subscribe signup login sidebar complementary menu menubar nav navbar navigation breadcrumb
    breadcrumbs toolbar header masthead footer contentinfo share sharing social related recommended pagination pager
    widget""".split()
)
COMMENT_WORDS = frozenset("comment comments reply replies respond disqus".split())
# Words beside those above that make a class speak of the page's layout: "no-sidebar", "content-with-menu".
LAYOUT_WORDS = frozenset("no has with without content main article body wrapper container page layout".split())

SHORT, LONG = 70, 200
LINKED = 0.4
PROSE, SOME_PROSE = 0.2, 0.1

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<unseen>{"|".join(UNSEEN)})\b[^>]*>.*?(?:</(?P=unseen)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/<>]*)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*)>
    |<[a-z/!?][^<>]*(?:>|\Z)""",
    re.I | re.S | re.X,
)
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """Text between two block-level tags: where it stands and how much of it is linked."""

    text: str
    linked: int
    region: int
    place: str


def _place(name: str, attributes: str, outer: str) -> str:
    """What an element inside ``outer`` holds: main text, something aside, comments, or no telling."""
    if outer == "comments":
        return outer
    named = [re.findall("[a-z]+", t) for m in _NAMING.findall(attributes.lower()) for t in "".join(m).split()] if attributes else []
    if any(COMMENT_WORDS.intersection(words) for words in named):
        return "comments"
    if name in ("article", "main"):
        return "main"
    if name in ASIDE or any(ASIDE_WORDS.intersection(words) and not LAYOUT_WORDS.intersection(words) for words in named):
        return "aside"
    # A form may wrap a whole page, and an article has a header of its own.
    return "aside" if name == "form" or name == "header" and outer != "main" else outer


def page_blocks(page: str) -> Iterator[Block]:
    """Cut a page into blocks with text, in page order, with character references decoded."""
    opened, count = [("", "open", 0)], Counter()
    text, linked, link, regions, at = [], 0, 0, 0, 0

    def block() -> Iterator[Block]:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            yield Block(words, linked, opened[-1][2], opened[-1][1])

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at : m.start()])
            linked += (m.start() - at) * bool(link)
        at, name = m.end(), (m["name"] or "").lower()
        if name == "br":
            text.append(" ")
        elif name == "a":
            link = len(opened) if not m["close"] and "href" in m["attributes"].lower() else 0
        elif name and name not in INLINE:
            yield from block()
            text, linked = [], 0
            if not m["close"]:
                # Paragraphs and the like are often left open; they hold no blocks that matter here.
                if name not in ("p", "li", "dt", "dd", "tr", "td", "th", "hr", "meta", "link", "base", "html", "body", "head"):
                    place = _place(name, m["attributes"], opened[-1][1])
                    regions += place != opened[-1][1]
                    opened.append((name, place, regions if place != opened[-1][1] else opened[-1][2]))
                    count[name] += 1
            elif count[name]:
                while opened[-1][0] != name:
                    count[opened.pop()[0]] -= 1
                count[opened.pop()[0]] -= 1
                link *= link <= len(opened)
    text.append(page[at:])
    linked += (len(page) - at) * bool(link)
    yield from block()


def _clear_verdict(b: Block) -> bool | None:
    """Main text or not, by a block's own look; None if that doesn't tell."""
    if b.place in ("aside", "comments") or b.linked > LINKED * len(b.text):
        return False
    if len(b.text) < SHORT:
        return None
    words = _LETTERS.findall(b.text.lower())
    prose = sum(w in STOP_WORDS for w in words) / max(len(words), 1)
    if prose >= PROSE or (prose >= SOME_PROSE and len(b.text) >= LONG):
        return True
    # An article may quote code or figures; elsewhere text without stop words is no prose.
    return None if b.place == "main" else False


def judged_blocks(page: str) -> list[tuple[str, bool]]:
    """Every block's text and whether it belongs to the main text.

    A doubtful block asks its nearest decided neighbours in the same part of
    the page; at equal distance main text wins.  Without any, it belongs to the
    main text if the page marks that part as an article.
    """
    blocks = list(page_blocks(page))
    clear = [_clear_verdict(b) for b in blocks]

    def nearest(order: range) -> list[tuple[int, bool] | None]:
        found, last = [None] * len(blocks), {}
        for i in order:
            if clear[i] is not None:
                last[blocks[i].region] = i, clear[i]
            found[i] = last.get(blocks[i].region)
        return found

    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    out = []
    for i, b in enumerate(blocks):
        near = [(abs(i - n[0]), not n[1]) for n in (before[i], after[i]) if n]
        out.append((b.text, not min(near)[1] if near else b.place == "main"))
    return out


@F.pandas_udf(ArrayType(StructType([StructField("text", StringType()), StructField("main", BooleanType())])))
def text_blocks(pages: pd.Series) -> pd.Series:
    """Blocks of each page with their verdict; none for null and empty pages."""
    return pages.map(lambda p: [{"text": t, "main": m} for t, m in judged_blocks(p or "")])


def main_text(page: Column | str) -> Column:
    """The main text of an HTML page: its blocks in page order, an empty line between them.

    Null and empty pages, and pages without main text, give an empty text.
    Markup that is cut off or never closed is read as far as it goes.
    """
    kept = F.filter(text_blocks(page), lambda b: b["main"])
    return F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n")


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table, with its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
