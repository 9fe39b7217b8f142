"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks of text.  A classifier gives every block the costs of
calling it content or boilerplate; they become capacities to the two terminals
of a graph.  Neighbouring blocks, and those close in the element tree, are joined
by smoothness edges.  The minimum cut is the cheapest labelling, and the blocks
on the content side, in page order, are the main text.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Elements whose text belongs to no block, with everything inside them.
HIDDEN = set("script style noscript template head title svg iframe object canvas textarea select datalist annotation annotation-xml".split())
#: Those of them that run to the end of the page if they are never closed.
RAW = {"script", "style", "title", "textarea", "iframe"}
#: Elements that sit within a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter output picture progress q rp rt ruby s samp "
    "small source span strike strong sub sup time track tt u var wbr link meta base area embed param col audio video map nobr "
    "math semantics mi mn mo ms mtext mrow mfrac msqrt mroot mstyle merror mpadded mphantom msub msup msubsup munder mover munderover mmultiscripts mtable mtr mtd".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of the key ends an open element of the value.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
#: Elements that an implied end does not reach beyond.
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "main", "div", "body", "nav", "aside", "header", "footer", "form", "td", "th", "blockquote"}

#: Evidence in points, above 0 for content, that an element gives for the blocks inside it.
ELEMENTS = {"article": 6, "main": 5, "nav": -14, "footer": -12, "aside": -12, "form": -14, "menu": -12, "button": -14, "dialog": -12, "header": -5, "fieldset": -12, "address": -3}
ROLES = {"navigation": -14, "banner": -12, "contentinfo": -12, "complementary": -12, "search": -14, "alert": -12, "dialog": -12, "main": 5, "article": 6, "form": -14}
UNWANTED = set(
    "ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored nav navbar navigation menu header masthead footer sidebar side aside "
    "cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup login register comment comments "
    "disqus respond reply replies share sharing social related recommended recommendations breadcrumb breadcrumbs pagination pager widget toolbar copyright legal "
    "disclaimer search form tags hidden skip".split()
)
#: Parts that hang on an article without being its text; no main text lies inside them.
ATTACHED = set("comment comments disqus respond reply replies related recommended recommendations share sharing newsletter subscribe".split())
#: Unwanted words that also name subjects; within an article they count only beside words of layout.
SUBJECTS = set("legal search notice notices notification notifications alert social form tags copyright disclaimer banner header menu login register signup subscription skip".split())
LAYOUT = set("area bar block body box col column container content group inner item items link links list outer panel row section slot unit wrap wrapper".split())
#: Elements whose ids are anchors named after their subject.
ANCHORED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
WANTED = set("article content post entry story main body text prose maintext articlebody".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*?)(?:>|\Z)|[^<]++|<", re.DOTALL)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|itemprop)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")
_SPACE = re.compile(r"\s+")

#: Smoothness of two blocks next to each other, shared out by their distance in the element tree.
SMOOTHNESS = 4.0
#: Distances in the element tree are not followed beyond this, where smoothness is next to nothing.
FAR = 100
#: Evidence for blocks that nothing speaks against, on pages that mark no article.
UNMARKED = 3.0


@dataclass
class Block:
    text: str
    linked: int
    heading: bool
    evidence: float
    #: Number of the innermost element around it; -1 if there is none.
    parent: int


@dataclass
class Element:
    """What a block element says about the text inside it."""

    parent: int
    depth: int
    points: float = 0.0
    #: Points of unwanted words in class and id, which say nothing on a wrapper of the whole article.
    unwanted: float = 0.0
    attached: bool = False
    main: bool = False


def _names(value: str, in_article: bool) -> set[str]:
    """Words of a class or id; within an article without the unwanted words of compounds that name a subject."""
    found: set[str] = set()
    for name in value.split():
        words = {w.lower() for w in _NAME.findall(name)}
        if in_article and words & UNWANTED <= SUBJECTS and words - UNWANTED - LAYOUT:
            words -= UNWANTED
        found |= words
    return found


def _element(tag: str, attributes: str, parent: int, depth: int, inside: Counter) -> Element:
    """Evidence of a tag with its class, id and role; ``inside`` counts the tags around it."""
    found = Element(parent, depth, float(ELEMENTS.get(tag, 0)), main=tag in ("article", "main"))
    in_article = bool(inside["article"] or inside["main"])
    if tag == "header" and inside["article"]:
        found.points = 0.0  # the head of an article holds its title
    for name, *values in _ATTRIBUTE.findall(attributes):
        value = next(filter(None, values), "")
        kind = name.lower()
        if kind == "role":
            found.points += ROLES.get(value.strip().lower(), 0)
            found.main |= value.strip().lower() in ("article", "main")
        elif kind == "hidden" or kind == "aria-hidden" and value.lower() == "true":
            found.points -= 12
        else:
            names = _names(value, in_article)
            if kind == "id" and tag in ANCHORED and in_article and not (tag == "section" and names <= ATTACHED):
                continue
            if names & UNWANTED:
                found.unwanted -= 12
                found.attached |= bool(names & ATTACHED)
            elif names & WANTED:
                found.points += 4
                found.main = True
    if tag in ("html", "body"):
        found.unwanted, found.attached, found.main = 0.0, False, False
    return found


def _weigh(blocks: list[Block], elements: list[Element]) -> None:
    """Sum up the evidence around each block, without the unwanted words on wrappers of the main article.

    That article is the innermost element marked as one that holds more than half of the text of the largest.
    """
    n = len(elements)
    sizes, last = [0] * n, list(range(n))  # text inside each element, and the last element inside it
    for block in blocks:
        if block.parent >= 0:
            sizes[block.parent] += len(block.text) - block.linked
    for i in range(n - 1, -1, -1):  # elements come after those around them
        parent = elements[i].parent
        if parent >= 0:
            sizes[parent] += sizes[i]
            last[parent] = max(last[parent], last[i])
    attached, marked = [False] * n, []
    for i, element in enumerate(elements):
        around = element.parent
        attached[i] = around >= 0 and (attached[around] or elements[around].attached)
        if element.main and not element.unwanted and not attached[i]:
            marked.append(i)
    wrappers: set[int] = set()
    if marked:
        largest = max(marked, key=lambda i: sizes[i])
        article = max(i for i in marked if i == largest or largest < i <= last[largest] and 2 * sizes[i] > sizes[largest])
        while (article := elements[article].parent) >= 0:
            wrappers.add(article)
    evidence = []
    for i, element in enumerate(elements):
        own = element.points + (0.0 if i in wrappers else element.unwanted)
        evidence.append(own + (evidence[element.parent] if element.parent >= 0 else 0.0))
    for block in blocks:
        block.evidence = evidence[block.parent] if block.parent >= 0 else 0.0
        if not marked and block.evidence >= 0:
            block.evidence += UNMARKED


def blocks_of(html: str) -> tuple[list[Block], list[Element]]:
    """Text blocks of a page in order, runs of text between the borders of block elements, and those elements."""
    blocks: list[Block] = []
    elements: list[Element] = []
    stack: list[tuple[str, int]] = []  # open block elements: tag, number
    inside: Counter = Counter()  # how many of each are open
    parts: list[str] = []
    linked = links = 0

    def flush() -> None:
        nonlocal parts, linked
        text = _SPACE.sub(" ", "".join(parts)).strip()
        if text:
            blocks.append(Block(text, linked, any(inside[h] for h in HEADINGS), 0.0, stack[-1][1] if stack else -1))
        parts, linked = [], 0

    def end(tags: set[str], limit: set[str]) -> None:
        """Close the nearest open element of ``tags`` and all inside it, if no ``limit`` element lies between."""
        for at in range(len(stack) - 1, -1, -1):
            if stack[at][0] in tags:
                flush()
                inside.subtract(t for t, _ in stack[at:])
                del stack[at:]
                return
            if stack[at][0] in limit:
                return

    at, size = 0, len(html)
    while at < size:
        token = _TOKEN.match(html, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            if token[0][:2] in ("<!", "<?"):
                continue
            text = unescape(token[0]) if "&" in token[0] else token[0]
            parts.append(text)
            linked += len(text) if links else 0
            continue
        tag = tag.lower()
        if tag in HIDDEN and not token[1]:
            if not token[3].endswith("/"):
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
                if close:
                    at = close.end()
                elif tag in RAW:
                    at = size
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if token[1] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        if token[1]:
            if inside[tag]:
                end({tag}, set())
            else:
                flush()
            continue
        end(CLOSES.get(tag, {"p"}), SCOPES - CLOSES.get(tag, set()))
        flush()
        if tag not in VOID:
            elements.append(_element(tag, token[3], stack[-1][1] if stack else -1, len(stack), inside))
            stack.append((tag, len(elements) - 1))
            inside[tag] += 1
    flush()
    _weigh(blocks, elements)
    return blocks, elements


def block_cost(block: Block) -> float:
    """How much cheaper it is to call a block content than boilerplate."""
    words = block.text.count(" ") + 1
    points = block.evidence - 8.0 * min(1.0, block.linked / len(block.text))
    points += min(words, 40) / 10 - 1 + (0.5 if block.text[-1] in ".!?…:;\"”»" else 0)
    return points + (1.0 if block.heading else 0.0)


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source side of a minimum cut.

    ``costs`` above 0 are capacities from the source, below 0 to the sink; ``edges``
    have one capacity for both directions.  A node whose terminal outweighs all its edges
    is settled at once and hands its pull on; augmenting paths settle the rest.
    """
    n = len(costs)
    pull, near = list(costs), [{} for _ in range(n)]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    side: list[bool | None] = [None] * n
    todo = deque(range(n))
    while todo:
        i = todo.popleft()
        if side[i] is None and abs(pull[i]) >= sum(near[i].values()):
            side[i] = pull[i] > 0
            for j, capacity in near[i].items():
                pull[j] += capacity if side[i] else -capacity
                del near[j][i]
                todo.append(j)
            near[i] = {}
    rest = [i for i in range(n) if side[i] is None]
    if not rest:
        return side
    source, sink = n, n + 1
    flow: dict[int, dict[int, float]] = {i: dict(near[i]) for i in rest} | {source: {}, sink: {}}
    for i in rest:
        flow[source][i], flow[i][source] = max(pull[i], 0.0), 0.0
        flow[i][sink], flow[sink][i] = max(-pull[i], 0.0), 0.0
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, left in flow[i].items():
                if left > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            break
        path, j = [], sink
        while j != source:
            path.append((came[j], j))
            j = came[j]
        least = min(flow[i][j] for i, j in path)
        for i, j in path:
            flow[i][j] -= least
            flow[j][i] += least
    for i in rest:
        side[i] = i in came
    return side


def distance(elements: list[Element], a: int, b: int) -> int:
    """Steps from one element to another in the element tree, ``FAR`` if there are more."""
    steps = 0
    while a != b and steps < FAR:
        if a < 0 or b >= 0 and elements[b].depth > elements[a].depth:
            a, b = b, a
        a = elements[a].parent
        steps += 1
    return steps


def main_text(html: str) -> str:
    """Content blocks of a page joined by blank lines; a page without content gives an empty text.

    Time and memory grow with the page's length, however deeply its elements are nested.
    """
    blocks, elements = blocks_of(html)
    edges, last_in = [], {}
    for i, block in enumerate(blocks):
        around = elements[block.parent].parent if block.parent >= 0 else None
        before = {i - 1} if i else set()
        if around in last_in:
            before.add(last_in[around])
        for j in before:
            edges.append((j, i, SMOOTHNESS / (1 + distance(elements, blocks[j].parent, block.parent))))
        last_in[around] = i
    content = minimum_cut([block_cost(b) for b in blocks], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, content) if keep)


def page_text(html: Column) -> Column:
    """Main text of an HTML column; a null or empty page gives an empty text."""

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page or "") for page in batch.to_pylist()], pa.string())

    return extract(html)
