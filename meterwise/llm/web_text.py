"""Main text of web pages by two passes over their blocks.

The first pass labels blocks by where they stand (menus, footers, forms and the
like go; an article stays) and, on pages that mark no article, by length,
stop-word density and link density.  Short blocks stay undecided; the second
pass gives them the label of their nearest decided neighbours.

Class and id names are only hints: "content-sidebar-wrap" may hold the whole
page.  What stands in elements with such names goes if the page has main text
outside them, and counts like any other text if it hasn't.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.columns import text_function

TOKEN = re.compile(
    r"""(?s)<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)"""
)
ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

#: Elements whose content is not parsed, and elements that have none.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)

#: Elements and roles that mark what isn't main text, and words of class or id names that hint at it.
ASIDE_TAGS = set("aside button dialog footer form head menu nav object select svg template".split())
ASIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = set(
    "a and are as at be by for from in is it of on or that the this to was with "
    "au avec ce dans de des du en est et la le les ou par pas pour que qui sur un une "
    "als auch das dem den der die ein eine für ist mit nicht sich und von zu "
    "al con del el es las los no para por se su una y".split()
)


@dataclass
class Block:
    """A run of text between block elements."""

    area: str  # "aside", "article" or "page"
    hints: int = 0  # elements around it whose names hint that it isn't main text
    parts: list[str] = field(default_factory=list)
    linked: int = 0  # characters inside links
    in_list: bool = False

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def area_of(tag: str, attributes: str, outer: str, hints: int) -> tuple[str, int]:
    """Where the content of an element stands and the hints against it, given those around the element."""
    if outer == "aside" or tag in ASIDE_TAGS or tag == "header" and outer != "article":
        return "aside", hints
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
    names = set(re.findall(r"[a-z]+", f"{found.get('class', '')} {found.get('id', '')}".lower()))
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
    if hidden or found.get("role", "").lower() in ASIDE_ROLES:
        return "aside", hints
    is_article = tag in ("article", "main") or found.get("role") == "main" or found.get("itemprop") == "articleBody"
    if is_article:
        return "article", hints
    return outer, hints + (tag not in ("html", "body") and bool(names & ASIDE_NAMES))


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in order, those without text left out."""
    blocks, stack, at = [Block("page")], [], 0  # the stack holds open elements and their areas
    places: dict[str, list[int]] = {}  # where each open element stands on it

    def area() -> tuple[str, int]:
        return stack[-1][1] if stack else ("page", 0)

    def close(tag: str, within: tuple[str, ...] = ()) -> None:
        if opened := places.get(tag):
            depth = opened[-1]
            if not any(places.get(name, [-1])[-1:] > [depth] for name in within):
                while len(stack) > depth:
                    places[stack.pop()[0]].pop()

    def add(text: str) -> None:
        if text:
            blocks[-1].parts.append(text)
            if links:
                blocks[-1].linked += len(text.strip())

    links = 0
    while match := TOKEN.search(page, at):
        add(page[at : match.start()])
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            links -= tag == "a" and links > 0
            close(tag)
        elif tag in RAW:
            end = re.compile(f"(?i)</{tag}\\b[^>]*(?:>|\\Z)").search(page, at)
            at = end.end() if end else len(page)
            continue
        else:
            links += tag == "a"
            if tag in BLOCKS:
                close("p", ("article", "aside", "body", "div", "footer", "li", "main", "nav", "section", "td"))
            if tag == "li":
                close("li", ("ul", "ol", "menu"))
            if tag not in EMPTY and not match[3].endswith("/"):
                places.setdefault(tag, []).append(len(stack))
                stack.append((tag, area_of(tag, match[3], *area())))
        if tag in BLOCKS:
            links = 0
            blocks.append(Block(*area(), in_list=tag == "li" and not match[1]))
        elif tag == "br":
            add(" ")
        elif (blocks[-1].area, blocks[-1].hints) != area():  # an inline element, such as an advert, in a block of another area
            blocks.append(Block(*area()))
    add(page[at:])
    return [block for block in blocks if any(part.strip() for part in block.parts)]


def first_label(block: Block, text: str, marked: bool, known: bool = True) -> bool | None:
    """True for main text, False for the rest, None if the block alone doesn't tell.

    ``marked``: the page has an article; ``known``: its language is one whose stop words are known.
    """
    density = block.linked / max(len(text), 1)
    if block.area == "aside" or marked and block.area == "page":
        return False
    if block.area == "article":
        return not (block.in_list and density > 0.9) if len(text) >= 30 or density > 0.9 else None
    if density > 0.4:
        return False
    words = text.lower().split()
    if not known:
        # Scripts without spaces say more with fewer characters.
        return True if len(text) >= (70 if len(words) * 20 > len(text) else 30) else None
    if len(text) < 70 or len(words) < 8:
        return None
    return sum(word.strip(".,;:!?") in STOP_WORDS for word in words) / len(words) >= 0.1


def set_hinted_aside(blocks: list[tuple[Block, str]]) -> None:
    """Move blocks aside that have more hints against them than the page's main text."""
    inside = [(block, text) for block, text in blocks if block.area != "aside"]
    articles = [block.hints for block, _ in inside if block.area == "article"]
    least = min(articles or [block.hints for block, _ in inside], default=0)
    marked = bool(articles)
    if not any(block.hints <= least and first_label(block, text, marked) for block, text in inside):
        # Nothing there is sure to be main text: text under more hints is, if it reads like prose.
        prose = [b.hints for b, text in inside if first_label(Block("page", linked=b.linked), text, False)]
        least = max(least, min(prose, default=0))
    for block, _ in inside:
        if block.hints > least:
            block.area = "aside"


def unmark_teasers(blocks: list[tuple[Block, str]]) -> None:
    """Treat articles like the rest of the page if the prose around them is more than twice as long."""
    within = sum(len(text) for block, text in blocks if block.area == "article")
    around = [(b, text) for b, text in blocks if b.area == "page" and not b.hints and first_label(b, text, False)]
    if sum(len(text) for _, text in around) > 2 * within:
        for block, _ in blocks:
            if block.area == "article":
                block.area = "page"


def main_text(page: str) -> str:
    """The main text of a page: its blocks joined by line feeds, white space within each made one space."""
    blocks = [(block, text) for block in blocks_of(page) if (text := block.text())]
    unmark_teasers(blocks)
    set_hinted_aside(blocks)
    marked = any(block.area == "article" for block, _ in blocks)
    labels = [first_label(block, text, marked) for block, text in blocks]
    if not any(labels):
        labels = [first_label(block, text, marked, known=False) for block, text in blocks]
    before, after = list(labels), list(labels)
    for order, found in ((range(len(labels)), before), (range(len(labels) - 1, -1, -1), after)):
        last = None
        for i in order:
            if blocks[i][0].area != "aside":  # what stands aside says nothing about the text around it
                last = labels[i] if labels[i] is not None else last
                found[i] = last
    kept = []
    for (block, text), label, left, right in zip(blocks, labels, before, after, strict=True):
        if label is None:
            near = [side for side in (left, right) if side is not None]
            label = any(near) if near else block.area == "article"
        if label:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars.  NULL and empty pages, and pages
    without main text, have an empty text.  One row per input row.
    """
    text = text_function("string", lambda: main_text)(F.col("html")).alias("text")
    return pages.select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("bigint"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
