"""Main text of web pages by tag-path ratios.

A page's text is split into blocks, each with the path of block-level tags that
leads to it. For each path, the mean length of the text outside links and the
mean count of punctuation marks of its blocks are taken, smoothed over
neighbouring blocks and fused into one score: article paragraphs are long and
punctuated, menus and labels are not. An article or main element on a path
raises its score. Paths that score above a share of the page's best are content,
and so is what stands beside them in the same container, such as headings, short
paragraphs and lists, but not lists of links. Elements that by tag, role, class or
id are menus, headers, footers, sidebars, notices, adverts, forms or comments are
not content. A class, an id or a form that holds most of the page's text says
nothing about it and is passed over: layouts name wrappers after their parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Comments, elements whose content is not markup, tags, declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NAME = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…、。，]")

# Elements that end with their start tag.
VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text: they neither end a block nor count in paths.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rt rp s samp small"
    " span strike strong sub sup time tt u var".split()
)
# Elements that a start tag of the same kind ends.
ALIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE = frozenset("aside button datalist dialog fieldset footer head header menu nav object select".split())
# Words in class names, ids and roles of elements that are not part of an article: parts of a layout,
LAYOUT_NAMES = frozenset(
    "banner breadcrumb breadcrumbs complementary contentinfo footer header masthead menu nav navbar navigation"
    " pagination search sidebar toolbar widget".split()
)
# and text beside the page's own, which may well be longer than it.
FOREIGN_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert comment comments consent cookie cookies dialog discussion"
    " disqus gdpr modal newsletter notice popup promo promotion recommended related reply replies respond share sharing"
    " social sponsor sponsored subscribe".split()
)
# Words that may follow these in the name of such an element. Others name something else: a "share-quote" is a quote.
PARTS = frozenset(
    "area bar block body bottom box btn button buttons card cards center container content count counter desktop feed field"
    " form frame group heading holder icon icons inline inner input item items label large layer left link links list message"
    " mobile module outer overlay page panel placeholder post posts primary right row secondary section signup slot small strip"
    " text thread title toggle tools top unit view wrap wrapper zone".split()
)
# "has-sidebar" names what an element has, not what it is.
HAVING = frozenset(("has", "no", "with", "without"))
_STRUCTURE = PARTS | LAYOUT_NAMES | FOREIGN_NAMES
# Levels of a path that are told apart; what is nested more deeply counts as part of the element there.
DEPTH = 200
# Characters of a short paragraph.
PARAGRAPH = 100
CONTAINERS = frozenset(("article", "main"))
HEADINGS = {f"h{level}": level for level in range(1, 7)}
SHARE_OF_BEST = 0.5
# How much an article or main element raises the score of the paths through it.
RAISED = 1.5


class Block(NamedTuple):
    """A run of text between block-level tags."""

    path: tuple[str, ...]
    elements: tuple[int, ...]  # the number of each element on the path, in page order
    text: str
    linked: int  # characters inside links
    signs: frozenset[str]  # names that speak for boilerplate, of all elements on the path


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): "".join(values) for name, *values in reversed(_ATTRIBUTE.findall(text))}


def _signs(tag: str, text: str, number: int) -> frozenset[str] | None:
    """Names by which an element seems to be boilerplate; None if it surely is.

    A name is a class, id or role up to the telling word, so that "page-sidebar-wrap" and "sidebar" differ.
    """
    if tag in BOILERPLATE:
        return None
    found = {f"form {number}"} if tag == "form" else set()
    if text and tag not in ("html", "body"):
        attributes = _attributes(text)
        if any(attributes.get(name, "false").lower() != "false" for name in ("hidden", "aria-hidden")):
            return None
        names = () if tag in CONTAINERS else " ".join(attributes.get(x, "") for x in ("class", "id", "role")).lower().split()
        for name in names:
            words = list(_NAME.finditer(name))
            for k, word in enumerate(words):
                telling = word[0] in LAYOUT_NAMES or word[0] in FOREIGN_NAMES and all(w[0] in _STRUCTURE for w in words[k + 1 :])
                if telling and (not k or words[k - 1][0] not in HAVING):
                    found.add(name[: word.end()])
    return frozenset(found)


def _is_foreign(sign: str) -> bool:
    return _NAME.findall(sign)[-1] in FOREIGN_NAMES


def _without_boilerplate(blocks: list[Block]) -> list[Block]:
    """Blocks that no sign speaks against, but for signs that hold most of the page's text."""
    if not any(b.signs for b in blocks):
        return blocks

    def size(b: Block) -> int:
        return 0 if b.path and b.path[-1] in HEADINGS else len(b.text) - b.linked

    own = [b for b in blocks if not any(map(_is_foreign, b.signs))]
    total = sum(map(size, own))
    # Foreign names are doubted only if nothing but headings and links is left without them.
    least = 1 if total else PARAGRAPH
    if not total:
        own, total = blocks, sum(map(size, blocks))
    held: dict[str, int] = {}
    for b in own:
        for sign in b.signs:
            held[sign] = held.get(sign, 0) + size(b)
    passed = {sign for sign, n in held.items() if 2 * n > total and n >= (least if n == total else PARAGRAPH)}
    return [b for b in blocks if b.signs <= passed]


def text_blocks(html: str) -> list[Block]:
    """The blocks of text outside sure boilerplate, in page order."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, frozenset[str] | None]] = []
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    links: list[str] = []
    in_link = False

    def finish() -> None:
        text, linked = (" ".join(unescape("".join(x)).split()) for x in (pieces, links))
        pieces.clear()
        links.clear()
        signs = stack[-1][2] if stack else frozenset()
        if text and signs is not None:
            path = stack[: DEPTH - 1] + stack[-1:] if len(stack) > DEPTH else stack
            blocks.append(Block(tuple(x[0] for x in path), tuple(x[1] for x in path), text, len(linked), signs))

    def close() -> str:
        tag = stack.pop()[0]
        opened[tag] -= 1
        return tag

    at = 0
    for n, m in enumerate(_MARKUP.finditer(html)):
        pieces.append(html[at : m.start()])
        if in_link:
            links.append(pieces[-1])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        signs = _signs(tag, m["attributes"], n) if tag and not m["close"] else frozenset()
        # Inside an inline element that counts, others of its kind count too, so that its end is found.
        inline = tag in INLINE and signs == frozenset() and not opened[tag]
        if tag and tag != "br" and not inline:
            finish()
            if m["close"]:
                if opened[tag]:
                    while close() != tag:
                        pass
            elif tag not in VOID and not m["attributes"].endswith("/"):
                if stack and stack[-1][0] == "p":
                    close()
                if tag in ALIKE and stack and stack[-1][0] in ALIKE[tag]:
                    while stack and stack[-1][0] in ALIKE[tag]:
                        close()
                around = stack[-1][2] if stack else frozenset()
                opened[tag] += 1
                stack.append((tag, n, None if signs is None or around is None else around | signs))
        if tag == "a":
            in_link = not m["close"] and "href" in _attributes(m["attributes"])
    pieces.append(html[at:])
    if in_link:
        links.append(pieces[-1])
    finish()
    return blocks


def main_text(html: str | None) -> str:
    """The page's article; empty for NULL, for blank pages and for pages of boilerplate only."""
    blocks = _without_boilerplate(text_blocks(html or ""))
    if not blocks:
        return ""
    total = np.array([len(b.text) for b in blocks])
    unlinked = total - [b.linked for b in blocks]
    if not (2 * unlinked >= total).any():  # a page of links, judged by their texts
        unlinked = total
    paths = {path: k for k, path in enumerate(dict.fromkeys(b.path for b in blocks))}
    of = np.array([paths[b.path] for b in blocks])
    nodes = np.bincount(of)
    length = np.bincount(of, unlinked) / nodes
    marks = np.bincount(of, [len(_PUNCTUATION.findall(b.text)) for b in blocks]) / nodes
    fused = (np.sqrt(length) * (1 + np.sqrt(marks)))[of]
    smooth = np.convolve(np.pad(fused, 1, "edge"), (0.25, 0.5, 0.25), "valid")
    raised = np.array([1 if CONTAINERS.isdisjoint(path) else RAISED for path in paths])
    text = 2 * unlinked >= total
    score = np.bincount(of, smooth) / nodes * raised * (np.bincount(of, text) > 0)
    good = (score >= SHARE_OF_BEST * score.max())[of]
    return " ".join(b.text for b, kept in zip(blocks, _with_surroundings(blocks, good, text, unlinked)) if kept)


def _with_surroundings(blocks: list[Block], good: np.ndarray, text: np.ndarray, unlinked: np.ndarray) -> list[bool]:
    """Which blocks are content: ``good`` ones that are ``text``, not links, and what belongs to them."""
    best = [b for b, is_best in zip(blocks, good & text) if is_best]
    containers = {_container(b) for b in best}
    above = {element for b in best for element in b.elements[:-1]}
    # Text outside links less text inside, by the element around a block: below zero for lists of links.
    balance: dict[int, int] = {}
    around = [b.elements[-2] if len(b.elements) > 1 else -1 for b in blocks]
    for b, element, n in zip(blocks, around, unlinked.tolist()):
        balance[element] = balance.get(element, 0) + 2 * n - len(b.text)

    # What stands between two best blocks, in an element that holds all three, belongs to them.
    at = np.flatnonzero(good & text)
    after = np.searchsorted(at, np.arange(len(blocks)))
    shared = [_part(blocks[a]) & _part(blocks[b]) for a, b in zip(at, at[1:])]

    kept = [False] * len(blocks)
    # By level of heading, whether text and whether links follow before the next heading of that level or above.
    text_follows, links_follow = [False] * 7, [False] * 7
    for k in reversed(range(len(blocks))):
        b = blocks[k]
        nearest = _nearest_container(b)
        inside = nearest in containers if nearest is not None else -1 in containers or not containers.isdisjoint(b.elements)
        if nearest is None and not inside and 0 < after[k] < len(at):
            inside = not shared[after[k] - 1].isdisjoint(b.elements)
        level = HEADINGS.get(b.path[-1]) if b.path else None
        if level:
            kept[k] = text_follows[level] or not links_follow[level] if inside else text_follows[level] and around[k] in above
            text_follows[level:] = links_follow[level:] = [False] * (7 - level)
        elif inside:
            kept[k] = bool(text[k] and good[k] or (text[k] or good[k]) and balance[around[k]] >= 0)
            follows = text_follows if kept[k] else links_follow
            follows[:] = [True] * 7
    return kept


def _part(block: Block) -> frozenset[int]:
    """The elements around a block, less those that hold the whole page."""
    return frozenset(e for tag, e in zip(block.path, block.elements) if tag not in ("html", "body"))


def _nearest_container(block: Block) -> int | None:
    """The innermost article or main element around a block."""
    return next((e for tag, e in zip(reversed(block.path), reversed(block.elements)) if tag in CONTAINERS), None)


def _container(block: Block) -> int:
    """The innermost article or main element around a block, else the element around its own; -1 is the page.

    Text that stands in a part of the body without paragraphs has that part as its container.
    """
    nearest = _nearest_container(block)
    if nearest is not None:
        return nearest
    if len(block.path) > 1 and block.path[-1] in ("div", "section") and block.path[-2] == "body":
        return block.elements[-1]
    return block.elements[-2] if len(block.path) > 1 else -1


def extract_text(html: Column) -> Column:
    """:func:`main_text` of a column."""

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None).astype(object)

    return of(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` without ``html`` and with ``text``, its main text, and ``n_chars``, the text's code points."""
    names = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    return pages.select(*names, extract_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
