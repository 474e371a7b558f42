"""Extract the main text of web pages by scoring the tree of their elements.

Every paragraph passes points for its length and commas to the elements around
it, less the further out they are. An element's points are discounted by the
share of its text that is link text. The best element is the page's text,
together with the text beside it that isn't mostly links. Elements that say by
their name or class that they are menus, notices and the like take no part,
unless the page's text is in them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

_WORDS = str.split

#: Elements without content, those that start a new block of text, and those
#: whose text is never part of an article.
VOID = frozenset(_WORDS("area base br col embed hr img input link meta param source track wbr"))
BLOCKS = frozenset(_WORDS(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead title tr ul"
))
LEFT_OUT = frozenset(_WORDS(
    "aside audio button canvas datalist dialog footer frameset head header iframe menu nav "
    "noembed noframes noscript object script select style svg template textarea title video"
))
#: Elements whose content is text to their end tag, with no elements inside.
RAW = _WORDS("script style textarea title iframe noembed noframes noscript xmp")

#: Words in a class, id or role that mark what surrounds an article.
MARKS = frozenset(_WORDS(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies disclaimer discussion "
    "disqus footer gdpr header masthead menu menubar modal nav navbar navigation newsletter "
    "notice notices notification overlay pager pagination popup promo promoted promotion "
    "related reply replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription tags toolbar widget"
))
#: Words that make a class tell what a page has beside its text: ``has-sidebar``.
_STATES = frozenset(_WORDS("has no with without open closed"))
_ARTICLES = frozenset(("article", "main"))
#: Levels of elements that get points from a paragraph. Those beyond would get
#: less than a sixtieth.
LEVELS = 60

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(RAW)})\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(
    r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE
)
_NAME_PARTS = re.compile(r"[a-z]+")

#: A start tag of the first kind ends an open element of the second.
_CLOSES = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
    "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    left_out: bool
    #: Is a form or says by its name that it isn't part of an article.
    marked: bool = False
    points: float = 0.0
    text_chars: int = 0
    link_chars: int = 0
    #: Numbers of the first block inside the element and the first after it.
    span: list[int] = field(default_factory=lambda: [0, 0])
    children: list[Element] = field(default_factory=list)

    def __post_init__(self) -> None:
        around = self.parent
        #: The nearest element, itself included, that is a block or the root.
        self.holder: Element = self if around is None or self.tag in BLOCKS else around.holder
        #: The nearest marked element, itself included.
        self.mark: Element | None = self if self.marked else around and around.mark
        self.in_link: bool = self.tag == "a" or around is not None and around.in_link

    def score(self) -> float:
        return self.points * (1 - self.link_chars / max(self.text_chars, 1))

    def around(self) -> Iterator[Element]:
        """The element itself and those that hold it, from the inside out."""
        element = self
        while element is not None:
            yield element
            element = element.parent


@dataclass(eq=False)
class Block:
    text: str
    element: Element
    #: Points for its length and commas.
    share: float
    #: Characters of link text.
    links: int


def _is_marked(attributes: str) -> bool:
    if not attributes:
        return False
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower()
    for name in names.split():
        parts = _NAME_PARTS.findall(name)
        if not MARKS.isdisjoint(parts) and _STATES.isdisjoint(parts):
            return True
    return False


def _leave_out_marked(blocks: list[Block]) -> None:
    """Leave marked elements out, but not the one that has the page's text.

    That is the one with twice the points of all that stands outside of marked
    elements. What is in a marked element inside another counts for the inner one.
    """
    points: dict[Element | None, float] = {None: 0.0}
    marked: set[Element] = set()
    for block in blocks:
        nearest = mark = block.element.mark
        while mark is not None and mark not in marked:
            marked.add(mark)
            mark = mark.parent.mark
        points[nearest] = points.get(nearest, 0.0) + block.share * (1 - block.links / len(block.text))
    most = max(points, key=points.__getitem__)
    if most is not None and points[most] > 2 * points[None]:
        marked.difference_update(most.around())
    for element in marked:
        element.left_out = True


def read_page(page: str) -> tuple[Element, list[Block]]:
    """The page's elements and its blocks of text in page order.

    Texts of left-out elements make no blocks or empty ones. Missing and stray end tags are
    taken as browsers do: an end tag without a start is skipped, and an
    element ends with the one around it.
    """
    root = current = Element("", None, False)
    blocks: list[Block] = []
    parts: list[str] = []
    links = 0
    open_tags: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            share = 1 + text.count(",") + min(len(text) / 100, 3)
            blocks.append(Block(text, current, share, min(links, len(text))))
        links = 0

    def close(element: Element) -> None:
        nonlocal current
        while current is not element.parent:
            if current.tag in BLOCKS:
                end_block()
            current.span[1] = len(blocks)
            open_tags[current.tag] -= 1
            current = current.parent

    at = 0
    for match in _TAG.finditer(page):
        if not current.left_out and match.start() > at:
            parts.append(page[at : match.start()])
            if current.in_link:
                links += match.start() - at
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if match[2]:
            if open_tags[tag]:
                close(next(e for e in current.around() if e.tag == tag))
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in BLOCKS:
            if current.holder.tag in ("p", *_CLOSES.get(tag, ())):
                close(current.holder)
            end_block()
        if tag not in VOID:
            page_wide = tag in ("html", "body")
            left_out = current.left_out or tag in LEFT_OUT or (
                not page_wide and bool(_HIDDEN.search(match[4]))
            )
            marked = tag == "form" or not page_wide and _is_marked(match[4])
            child = Element(tag, current, left_out, marked, span=[len(blocks), 0])
            current.children.append(child)
            open_tags[tag] += 1
            current = child
    if not current.left_out:
        parts.append(page[at:])
    while current is not root:
        close(current)
    end_block()
    root.span[1] = len(blocks)
    _leave_out_marked(blocks)
    _score(root, blocks)
    return root, blocks


def _score(root: Element, blocks: list[Block]) -> None:
    """Pass the blocks' points to the elements around them; empty the left-out blocks."""
    elements = [root]
    for element in elements:  # grows while it is read, outer elements first
        for child in element.children:
            child.left_out |= element.left_out
            elements.append(child)
    for block in blocks:
        if block.element.left_out:
            block.text = ""
            continue
        block.element.text_chars += len(block.text)
        block.element.link_chars += block.links
        holder = block.element.holder
        if holder.parent and holder.tag not in ("article", "body", "div", "form", "main", "section", "td"):
            holder = holder.parent.holder
        for distance in range(1, LEVELS + 1):
            holder.points += block.share / distance
            if holder.parent is None:
                break
            holder = holder.parent.holder
    for element in reversed(elements[1:]):
        element.parent.text_chars += element.text_chars
        element.parent.link_chars += element.link_chars


def main_text(page: str | None) -> str:
    """The article of a page: its blocks of text, one per line.

    White space inside a block is one space, and character references are
    decoded. A null or empty page, or one with nothing but menus and the like,
    has an empty text.
    """
    if not page:
        return ""
    root, blocks = read_page(page)
    best, open_elements = root, [root]
    while open_elements:
        element = open_elements.pop()
        if not element.left_out:
            open_elements += element.children
            if element.tag in BLOCKS and element.score() > best.score() * (best is not root):
                best = element
    for element in best.around():  # a section of an article stands for all of it
        if element.tag in _ARTICLES:
            best = element
    chosen = blocks[best.span[0] : best.span[1]]
    if best.parent is not None and best.tag not in _ARTICLES:
        around = best.parent
        mostly_links = {
            i for e in around.children
            if e is not best and e.score() < 0.2 * best.score() and e.link_chars >= 0.3 * e.text_chars
            for i in range(*e.span)
        }
        chosen = [
            blocks[i] for i in range(*around.span)
            if i not in mostly_links
            and (blocks[i].element is not around or blocks[i].links < 0.3 * len(blocks[i].text))
        ]
    return "\n".join(block.text for block in chosen if block.text)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    ``text`` is ``main_text`` of the whole ``html`` and ``n_chars`` its code
    points. Repeated rows give repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    pages = pages.select("page_id", "url", "html")
    key = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(run, f"page_id {key}, url string, text string, n_chars long")
