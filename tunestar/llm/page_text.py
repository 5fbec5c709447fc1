"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text. A classifier of each block's surroundings, links and
length gives the cost of calling it content or boilerplate; neighbouring blocks and
blocks of one parent element pay for different labels. The cheapest labelling is a minimum
cut, found by maximum flow, so unclear blocks follow their surroundings.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

BLOCK_TAGS = frozenset((
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form frameset h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol optgroup option p "
    "pre section select summary table tbody td tfoot th thead title tr ul").split())
#: Elements whose text is never shown or never read as an article.
SILENT_TAGS = "script|style|noscript|template|svg|iframe|object|textarea|select|title|canvas|audio|video|annotation"
EMPTY_TAGS = frozenset(("p", "hr", "h1", "h2", "h3", "h4", "h5", "h6", "dt", "dd", "option"))
BOILERPLATE_TAGS = frozenset(("nav", "footer", "aside", "form", "button", "menu", "dialog", "fieldset", "head", "label"))
#: Words in a class, id or role that speak for page furniture.
BOILERPLATE_WORDS = frozenset((
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline-share comment "
    "comments consent cookie cookies copyright disclaimer disqus footer gdpr header hidden login masthead menu modal nav "
    "navbar navigation newsletter notice notification pager pagination popup promo promotion promoted recommended related "
    "replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "tags toolbar widget").split())
CONTENT_WORDS = frozenset("article content entry main post story text".split())
#: First and last words of names that tell how something is laid out or filed, not what it is.
LAYOUT_STARTS = frozenset("category format has is js no not tag type with without".split())
LAYOUT_ENDS = frozenset("closed disabled enabled layout off on open visible".split())

#: Evidence of such a name. Long texts beside an article can outweigh it.
NAMED_FURNITURE = -3.0

# Quotes count only behind an equals sign: title=it's is a whole attribute.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')|=)*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b{_ATTRIBUTES}(?<=/)>|<({SILENT_TAGS})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})>|<[!?][^>]*>|<[/!?a-z][^<>]*\Z", re.I | re.S)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    parent: int  # number of the element that holds the block
    mark: float  # evidence of the elements around it; positive for content
    heading: bool
    paragraph: bool = False


def _named(attributes: str) -> tuple[bool, bool]:
    """Whether a class, id or role of an element speaks for furniture, and whether one speaks for content."""
    furniture = content = False
    for name in " ".join(value.strip("\"'").lower() for value in _NAMES.findall(attributes)).split():
        words = [w for w in re.split(r"[^a-z0-9]+", name) if w]
        if not words or len(words) > 1 and (words[0] in LAYOUT_STARTS or words[-1] in LAYOUT_ENDS):
            continue
        inner = not CONTENT_WORDS.isdisjoint(words)
        content |= inner
        # The header of an entry is its title, that of a page is not.
        furniture |= any(w in BOILERPLATE_WORDS and not (inner and w == "header") for w in words)
    return furniture, content


def _wrappers(found: list[tuple[Block, tuple[int, ...]]], holding: set[int]) -> set[int]:
    """Elements named like furniture that hold the page's main part, so that the name must mean something else."""
    plain: dict[int, int] = {}
    for block, named in found:
        for element in named:
            plain[element] = plain.get(element, 0) + len(block.text) - block.linked
    total = sum(len(block.text) - block.linked for block, _ in found)
    return {element for element, size in plain.items() if size > total * (0.5 if element in holding else 0.9)}


def blocks(page: str) -> list[Block]:
    """Non-empty text blocks in page order, with character references decoded."""
    found: list[tuple[Block, tuple[int, ...]]] = []
    # Tag, number, evidence of the tags and content names so far, and elements named like furniture.
    stack: list[tuple[str, int, float, tuple[int, ...]]] = [("", 0, 0.0, ())]
    holding: set[int] = set()
    parts: list[str] = []
    state = {"linked": 0, "heading": False}
    opened, in_link, at = 0, False, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag, parent, mark, named = stack[-1]
            found.append((Block(text, min(state["linked"], len(text)), parent, mark, state["heading"], tag == "p"), named))
        parts.clear()
        state["linked"] = 0

    def read(text: str) -> None:
        parts.append(text)
        state["linked"] += len(text) * in_link

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            read(page[at:token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag, ends = token[3].lower(), bool(token[2])
        if tag == "a":
            in_link = not ends
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            close()
            state["heading"] = not ends and tag[0] == "h" and tag[1:].isdigit()
            if ends:
                if any(x[0] == tag for x in stack):
                    while stack.pop()[0] != tag:
                        pass
            else:
                if stack[-1][0] == tag and tag in EMPTY_TAGS | {"li", "tr", "td", "th"}:
                    stack.pop()
                opened += 1
                around, named = stack[-1][2:]
                furniture, content = _named(token[4]) if token[4] and tag != "body" else (False, False)
                if tag == "header":  # an article's own header is part of it
                    own = 0.0 if around > 0 else -8.0
                else:
                    own = -8.0 if tag in BOILERPLATE_TAGS else 4.0 if tag in ("article", "main") else 2.0 * content
                if tag in ("article", "main", "h1") and not furniture:
                    holding.update(named)
                stack.append((tag, stack[-1][1] if tag in EMPTY_TAGS else opened,
                              min(own, around) if min(own, around) < 0 else max(own, around),
                              (*named, opened) if furniture else named))
    if at < len(page):
        read(page[at:])
    close()
    wrappers = _wrappers(found, holding)
    return [block if wrappers.issuperset(named) else block._replace(mark=min(block.mark, NAMED_FURNITURE))
            for block, named in found]


def score(block: Block) -> float:
    """Cost of calling the block boilerplate less that of calling it content."""
    words = block.text.count(" ") + 1
    sentence = block.paragraph and block.text[-1] in ".!?:;…。！？\"'”»)"
    links = min(1.0, block.linked / len(block.text))
    return block.mark + min(words, 30) / 15 - 0.6 - 4 * links * (block.mark <= 0 or words < 4) + 0.5 * block.heading + 0.5 * sentence


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the source's side of a minimum cut.

    A positive score is the capacity from the source, a negative one that to the sink;
    ``edges`` join two nodes both ways. Flow is sent along shortest paths, level by level.
    """
    left = list(scores)
    ways: list[list[list]] = [[] for _ in scores]  # [to, capacity, the way back]
    for i, j, capacity in edges:
        there, back = [j, capacity, None], [i, capacity, None]
        there[2], back[2] = back, there
        ways[i].append(there)
        ways[j].append(back)
    while True:
        level = {i: 0 for i, x in enumerate(left) if x > 1e-9}
        queue, reached = deque(level), False
        while queue:
            i = queue.popleft()
            for to, capacity, _ in ways[i]:
                if capacity > 1e-9 and to not in level:
                    level[to] = level[i] + 1
                    reached |= left[to] < -1e-9
                    queue.append(to)
        if not reached:
            return [i in level for i in range(len(scores))]
        tried = [0] * len(scores)
        for start in [i for i, n in level.items() if n == 0]:
            path: list[list] = []
            i = start
            while left[start] > 1e-9:
                if left[i] < -1e-9:
                    sent = min([left[start], -left[i], *(way[1] for way in path)])
                    left[start] -= sent
                    left[i] += sent
                    for way in path:
                        way[1] -= sent
                        way[2][1] += sent
                    path, i = [], start
                elif tried[i] < len(ways[i]):
                    way = ways[i][tried[i]]
                    if way[1] > 1e-9 and level.get(way[0]) == level[i] + 1:
                        path.append(way)
                        i = way[0]
                    else:
                        tried[i] += 1
                elif path:
                    i = path.pop()[2][0]
                    tried[i] += 1
                else:
                    break


def main_text(page: str | None) -> str:
    """The article of a page: its content blocks in order, joined by line feeds."""
    found = blocks(page or "")
    edges = [(i, i + 1, 0.3 + 0.7 * (a.parent == b.parent)) for i, (a, b) in enumerate(zip(found, found[1:]))]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if last.get(block.parent, i) < i - 1:
            edges.append((last[block.parent], i, 0.5))
        last[block.parent] = i
    return "\n".join(b.text for b, content in zip(found, minimum_cut([score(b) for b in found], edges)) if content)


def _extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(page) for page in batch["html"]]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page (page_id, url, html).

    Null and empty pages, and pages without an article, give an empty text. Repeated rows
    give repeated results; further columns are ignored; an empty table gives an empty result.
    """
    return pages.select("page_id", "url", "html").mapInPandas(
        _extracted, "page_id long, url string, text string, n_chars long")
