"""The main text of web pages, by scoring the tree of elements.

Every paragraph passes points for its length and its commas to the elements
around it, fewer the more of it is links.  The element with the most points
holds the article.  Text beside it belongs to the article unless it is mostly
links; outside an article or main element, only what scores well does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that end a line of text, and those among them that can hold an article.
CONTAINERS = frozenset("html body main article section div td center".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption pre blockquote figure figcaption address details summary hr header footer nav aside form fieldset".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never part of an article.
APART = frozenset("head title script style noscript template nav footer aside button select textarea iframe object svg canvas audio video dialog menu".split())
# Names in an element's class, id or role that tell the same, as a form does,
# unless the element is wrapped around the article.  Those of the second list
# also stand for ordinary words, so within an article they need links to count.
APART_NAMES = frozenset(
    "ad ads advert advertisement adverts comment comments complementary contentinfo cookie cookies consent disqus modal newsletter popup promo promotion replies respond signup sponsor sponsored subscribe".split()
)
DOUBTFUL_NAMES = frozenset("banner breadcrumb breadcrumbs footer masthead menu nav navbar navigation notice related share sharing sidebar skip social toolbar widget".split())
# What such names are combined with; `related-work` or `ad-hoc` are no such names.
NAME_PARTS = frozenset("area articles bar block bottom box button buttons container content form inner item items left link links list main page post posts reader right section site slot thread to top unit user wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NEIGHBOUR_SHARE = 0.2
NEIGHBOUR_POINTS = 10
MOST_LINKED = 0.5


class Element:
    __slots__ = ("tag", "parent", "parts", "apart", "named", "points", "size", "linked")

    def __init__(self, tag: str, parent: Element | None, apart: bool, named: str = ""):
        self.tag, self.parent, self.apart, self.named = tag, parent, apart, named
        self.parts: list[Element | str] = []
        self.points, self.size, self.linked = 0.0, 0, 0


def telling_name(tag: str, attrs: list[tuple[str, str | None]]) -> str:
    """`apart` or `doubtful` if a class, id or role says that an element isn't
    part of an article, else nothing.  Headings often carry their text as id."""
    found = ""
    for name in () if tag in HEADINGS else (x for k, v in attrs if k in ("class", "id", "role") and v for x in v.lower().split()):
        parts = set(re.split("[_-]+", name)) - {""}
        if parts <= APART_NAMES | DOUBTFUL_NAMES | NAME_PARTS:
            if parts & APART_NAMES:
                return "apart"
            found = "doubtful" if parts & DOUBTFUL_NAMES else found
    return found


class Tree(HTMLParser):
    """Elements of a page; text and elements that stand apart are left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None, False)
        self.doubtful: list[Element] = []  # apart by name or as a form
        self.opened: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_paragraph()
        if tag == "li":
            self.leave("li", ("ul", "ol"))
        if tag in VOID:
            self.open.parts.append(Element(tag, self.open, False))
            return
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        apart = self.open.apart or tag in APART or hidden or (tag == "header" and not self.opened["article"] + self.opened["main"])
        new = Element(tag, self.open, apart, telling_name(tag, attrs))
        if not apart and (tag == "form" or (new.named and tag not in ("html", "body", "article", "main"))):
            self.doubtful.append(new)
        self.open.parts.append(new)
        self.open = new
        self.opened[tag] += 1

    def end_paragraph(self) -> None:
        self.leave("p", CONTAINERS)

    def finish(self) -> None:
        super().close()

    def leave(self, tag: str, within: tuple[str, ...] | frozenset[str] = ()) -> None:
        """Close the innermost open `tag`, and all in it, unless one of `within` is nearer."""
        at: Element | None = self.open if self.opened[tag] else None
        while at and at.tag != tag:
            if at.tag in within:
                return
            at = at.parent
        while at and at.parent:
            self.opened[self.open.tag] -= 1
            self.open, last = self.open.parent, self.open
            if last is at:
                return

    def handle_endtag(self, tag: str) -> None:
        self.leave(tag, () if tag in CONTAINERS or tag in APART or tag == "form" else CONTAINERS | APART | {"form"})

    def handle_data(self, data: str) -> None:
        if not self.open.apart:
            self.open.parts.append(data)


def lines_of(top: Element) -> Iterator[tuple[Element, str, int]]:
    """The lines of text in an element: the block each stands in, the text with
    single spaces, and how many of its characters are links."""
    text: list[str] = []
    linked = 0
    steps: list[tuple[Element, int, bool]] = [(top, 0, False)]
    blocks = [top]
    while steps:
        at, k, link = steps.pop()
        if k == len(at.parts):
            ended = at.tag in BLOCKS
        else:
            steps.append((at, k + 1, link))
            part = at.parts[k]
            if isinstance(part, str):
                text.append(part)
                linked += len(part.strip()) * link
                continue
            if part.apart:
                continue
            steps.append((part, 0, link or part.tag == "a"))
            ended = part.tag in BLOCKS
            if part.tag == "br":
                text.append(" ")
        if ended:
            if line := " ".join("".join(text).split()):
                yield blocks[-1], line, linked
            text, linked = [], 0
            if k == len(at.parts):
                blocks.pop() if len(blocks) > 1 else None
            else:
                blocks.append(part)
    if line := " ".join("".join(text).split()):
        yield top, line, linked


def line_points(line: str, linked: int) -> float:
    return (1 + line.count(",") + min(len(line) / 100, 3)) * (1 - min(linked / len(line), 1))


def measure(root: Element, share: float) -> list[Element]:
    """Sum up the points, characters and linked characters of all elements.
    Each container passes `share` of its points on.  Returns the elements, each
    after the one around it."""
    order = [root]
    for x in order:
        x.points, x.size, x.linked = 0.0, 0, 0
        order.extend(part for part in x.parts if isinstance(part, Element) and not part.apart)
    for block, line, linked in lines_of(root):
        block.points += line_points(line, linked)
        block.size += len(line)
        block.linked += linked
    for x in reversed(order[1:]):
        x.parent.points += x.points * (share if x.tag in CONTAINERS else 1)
        x.parent.size += x.size
        x.parent.linked += x.linked
    return order


def drop_doubtful(tree: Tree) -> None:
    """Set elements apart by their name or as forms, but for those around the
    page's article: its chief article or main element, if no more text stands
    free of such elements, or without one, most of the page's points.  In the
    chief article a doubtful name counts only for what is mostly links."""
    order = measure(tree.root, 1)
    doubtful = {id(x) for x in tree.doubtful}
    articles = [x for x in order if x.tag in ("article", "main") and not x.named and x.size]
    # Points outside all doubtful elements: those of the outermost ones are taken off.
    under, free = set(), tree.root.points
    for x in order:
        if id(x.parent) in under or id(x) in doubtful:
            free -= 0 if id(x.parent) in under else x.points
            under.add(id(x))
    around, within = set(), set()
    chief = at = max(articles, key=lambda x: x.points, default=None)
    if chief and chief.points >= free:
        while at:
            around.add(id(at))
            at = at.parent
        for x in order:
            if x is chief or id(x.parent) in within:
                within.add(id(x))
    for x in tree.doubtful:
        if id(x) in within and x.named == "doubtful" and x.tag != "form":
            x.apart = x.linked > MOST_LINKED * x.size
        else:
            x.apart = id(x) not in around and (bool(articles) or x.points <= tree.root.points / 2)


def main_text(html: str | None) -> str:
    """The article of a page, a line for each block, without menus, headers,
    footers, notices, adverts, forms and comments.  Empty if it has none."""
    if not html:
        return ""
    tree = Tree()
    tree.feed(html)
    tree.finish()
    if tree.doubtful:
        drop_doubtful(tree)
    order = measure(tree.root, 0.5)
    scored = [x for x in order if x.tag in CONTAINERS and x.size]
    worth = lambda x: x.points * (1 - min(x.linked / max(x.size, 1), 1))
    best = max(scored, key=worth, default=None)
    if not best or not worth(best):
        # An article may be all links.
        best = max((x for x in scored if x.tag in ("article", "main") and not x.named), key=lambda x: x.size, default=None)
        if not best:
            return ""
    # The outermost article or main element around the best, if there is one.
    own, at = None, best
    while at:
        own = at if at.tag in ("article", "main") else own
        at = at.parent
    top, around = best, set()
    while top is not own and top.parent:
        alone = top.parent.size == top.size
        for x in top.parent.parts:
            if isinstance(x, Element) and x is not top and x.linked > MOST_LINKED * x.size:
                x.apart = True
        top = top.parent
        around.add(id(top))
        if not own and not alone:
            break
    kept = [top]
    if own and own.parent:
        least = max(NEIGHBOUR_POINTS, worth(best) * NEIGHBOUR_SHARE)
        other = lambda x: x.tag == own.tag and not x.named and x.linked <= MOST_LINKED * x.size
        kept = [x for x in own.parent.parts if isinstance(x, Element) and not x.apart and (x is own or x.tag == "h1" or (x.tag in CONTAINERS and worth(x) >= least) or other(x))]
    return "\n".join(line for x in kept for block, line, linked in lines_of(x) if id(block) not in around or linked <= MOST_LINKED * len(line))


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.  A null page
    has an empty text; repeated rows stay, and an empty table gives an empty one."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), F.col(html).alias("html"))
    return rows.mapInArrow(of, "page_id long, url string, text string, n_chars long")
