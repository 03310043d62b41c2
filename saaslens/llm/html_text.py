"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is split into blocks, the stretches of text between block-level tags.
A linear classifier gives each block a cost for either label, from its length,
its links and the elements around it.  Blocks that follow one another, or are
children of the same element, pay for different labels.  The cheapest
labelling is a minimum cut, found by maximum flow.

Names such as `with-sidebar` tell what an element has, not what it is.  What
holds the page's main element or main article is no boilerplate either,
whatever its name.

Scripts, styles, forms and the head never give blocks.  A null or empty page
has an empty text.  Broken markup is read as far as it goes; repeated rows are
read one by one.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from saaslens.llm.words import slices

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp noembed noframes iframe".split())
DROPPED = frozenset("head form button select option template noscript svg math canvas object audio video dialog".split()) | RAW
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr br".split()
)
#: What an element, or a word of its class, id or role, says about the blocks inside.
ELEMENTS = {"article": 4.0, "main": 3.0, "nav": -7.0, "aside": -7.0, "footer": -6.0, "header": -3.0, "menu": -6.0}
HINTS = {
    **dict.fromkeys("article content entry main post story text body".split(), 1.5),
    **dict.fromkeys(
        "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer disqus "
        "footer gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related reply "
        "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split(),
        -8.0,
    ),
}
#: What follows these words in a name is a part of the element, or missing from it.
HAVING = frozenset("has have having with without no".split())
BIAS, PER_WORD, MOST_WORDS, LINKED = -0.05, 0.08, 25, -4.0
NEXT_TO, SAME_PARENT = 0.5, 1.5


@dataclass
class Block:
    text: str
    parent: int  # the element that holds the block
    leaning: float  # what the elements around it say
    linked: int  # characters inside links

    def score(self) -> float:
        """Above 0 for content, below for boilerplate."""
        words = min(self.text.count(" ") + 1, MOST_WORDS)
        return BIAS + PER_WORD * words + LINKED * self.linked / len(self.text) + self.leaning


def _hints(names: str) -> Iterator[float]:
    """What the words of a class, id or role say about the element itself."""
    for token in names.lower().split():
        for word in _WORDS.findall(token):
            if word in HAVING:
                break
            if word in HINTS:
                yield HINTS[word]


def _leaning(name: str, attributes: str, outer: float, is_frame: bool) -> float:
    """The leaning inside an element; boilerplate within an article loses the article's bonus."""
    own = 0.0 if name == "header" and outer > 0 else ELEMENTS.get(name, 0.0)  # an article's header holds its title
    if "=" in attributes and name not in ("body", "html") and not is_frame:
        for found in _NAMES.findall(attributes):
            own += min(_hints("".join(found)), default=0.0)
    return min(outer, 0.0) + own if own < 0 else outer + own


@dataclass
class Framed:
    """A main or article element inside elements with names of boilerplate."""

    name: str
    around: set[int]  # the elements that hold it
    first: int  # its blocks
    end: int | None = None


def _frame(found: list[Block], framed: list[Framed]) -> set[int]:
    """The elements around the main element, or around an article with more text than all other content."""
    size = lambda some: sum(len(b.text) - b.linked for b in some)
    best = next((f for f in framed if f.name == "main"), None)
    if not best and framed:
        best = max(framed, key=lambda f: size(found[f.first : f.end]))
        if size(found[best.first : best.end]) <= size(b for b in found if b.score() > 0):
            return set()
    return best.around if best else set()


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with references decoded and white space joined."""
    frame: set[int] = set()
    while True:
        found, framed = _read(page, frame)
        more = _frame(found, framed) - frame
        if not more:
            return found
        frame |= more


def _read(page: str, frame: set[int]) -> tuple[list[Block], list[Framed]]:
    """The text blocks, where names of the elements in `frame` say nothing, and what may show more such elements."""
    out: list[Block] = []
    framed: dict[int, Framed] = {}
    stack: list[tuple[str, int, float]] = [("", 0, 0.0)]  # (element, number, leaning) from the outside in
    parts: list[str] = []
    linked = dropped = links = number = at = 0

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                parent = next(e for e in reversed(stack) if e[0] not in INLINE)
                inner = parent if parent[0] != "p" or len(stack) < 2 else stack[max(stack.index(parent) - 1, 0)]
                out.append(Block(text, inner[1], parent[2], min(linked, len(text))))
            parts.clear()
        linked = 0

    def pop_to(depth: int) -> None:
        nonlocal dropped, links
        for name, which, _ in stack[depth:]:
            if which in framed:
                framed[which].end = len(out)
            dropped -= name in DROPPED
            links -= name == "a"
        del stack[depth:]

    def add(text: str) -> None:
        nonlocal linked
        if text and not dropped:
            parts.append(text)
            linked += len(text) if links else 0

    last = page.rfind(">") + 1  # no tag ends later, and looking for one from every "<" would take long
    while found := _TAG.search(page, at, last):
        add(page[at : found.start()])
        at = found.end()
        if at == last and found[0].startswith("<!--") and not found[0].endswith("-->"):
            at = len(page)  # a comment without an end
        closing, name, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name == "br":
            add(" ")
        if name not in INLINE:
            close_block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                pop_to(depth)
            continue
        if name in VOID or attributes.endswith("/") and name not in RAW:
            continue
        if name not in INLINE:  # an open paragraph ends here, and a list item at the next one
            ends = {"p"} | ({name} if name in ("li", "dt", "dd", "tr", "td", "th", "option") else set())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ends:
                    pop_to(i)
                    break
                if stack[i][0] not in INLINE:
                    break
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        number += 1
        outer = stack[-1][2]
        leaning = _leaning(name, attributes, outer, number in frame)
        if name in ("main", "article") and outer < 0 and leaning > outer and not any(ELEMENTS.get(e[0], 0.0) < 0 for e in stack):
            framed[number] = Framed(name, {e[1] for e in stack[1:]}, len(out))
        stack.append((name, number, leaning))
        dropped += name in DROPPED
        links += name == "a"
    add(page[at:].split("<!--", 1)[0])
    close_block()
    return out, list(framed.values())


def min_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node, whether it ends up on the source's side of a minimum cut.

    A node's score is its capacity from the source if positive, else to the
    sink.  Edges work both ways.  One node after the other sends what it can
    supply along shortest paths to nodes with demand left.  Once it reaches none
    any more, neither does anything that it reaches: these nodes are settled on
    the source's side, and later searches pass them by.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    left, settled = list(scores), [False] * len(scores)
    for start in range(len(scores)):
        while left[start] > 1e-9 and not settled[start]:
            came = {start: -1}
            queue, sink = deque(came), -1
            while queue and sink < 0:
                a = queue.popleft()
                for b, capacity in near[a].items():
                    if capacity > 1e-9 and b not in came and not settled[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            sink = b
                            break
                        queue.append(b)
            if sink < 0:
                for i in came:
                    settled[i] = True
                break
            path = [sink]
            while came[path[-1]] >= 0:
                path.append(came[path[-1]])
            flow = min(left[start], -left[sink], *(near[a][b] for b, a in zip(path, path[1:])))
            left[start] -= flow
            left[sink] += flow
            for b, a in zip(path, path[1:]):
                near[a][b] -= flow
                near[b][a] += flow
    return settled


def main_text(page: str | None) -> str:
    """The content blocks in page order, joined by an empty line."""
    found = blocks(page or "")
    scores = [b.score() for b in found]
    if scores and (min(scores) > 0 or max(scores) <= 0):
        return "\n\n".join(b.text for b in found) if scores[0] > 0 else ""
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, NEXT_TO))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    return "\n\n".join(b.text for b, keep in zip(found, min_cut(scores, edges), strict=True) if keep)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "html"):
            texts = [main_text(page) for page in rows.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars, its length in code points."""
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(_extract, f"page_id {kind}, url string, text string, n_chars long")
