"""Main text of web pages, found by scoring the tree of their elements.

Each paragraph earns points for its length and its commas, and passes them to its parent in full
and to the ancestors above in ever smaller parts. A container's points are discounted by the
share of its text that stands in links. The best container is kept with everything beside it
that isn't page furniture, up to the element that holds all parts of the article.
"""

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text of the page, up to their end tag whatever stands between.
RAW = frozenset("script style noscript template textarea title iframe svg object".split())
#: Those of them that a closing slash in the start tag ends.
SLASH_ENDS = frozenset("svg iframe object".split())
#: Elements that don't belong to an article, unless they hold it.
OUTSIDE = frozenset("nav header footer aside form button select dialog menu head".split())
#: Class names, ids and roles that mark notices, adverts, navigation and comments.
OUTSIDE_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that such a name can have besides, as in "site-header" or "comment-list".
NAME_PARTS = frozenset("area bar block bottom box button buttons container form left links list main page post posts primary right secondary section site top wrapper".split())
#: Names that mark readers' comments, which can be longer than the article.
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
#: Characters of text without links from which a block counts as prose.
PROSE = 80
#: Share of its text in links from which a block beside the article counts as navigation.
LINKS = 0.5
#: Elements that end the block of text before them.
BLOCKS = frozenset("""address article blockquote body br caption center dd details div dl dt fieldset figcaption figure h1 h2 h3
    h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()) | OUTSIDE
#: Start tags that end an open element of these names.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")} | {
    name: ("p",) for name in BLOCKS - {"br", "body", "html", "td", "th", "tr", "li", "dt", "dd", "tbody", "thead", "tfoot", "caption"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p pre td blockquote li dd".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class Element:
    """An element with its texts and elements in page order, and the score of the text in it."""
    __slots__ = ("name", "parent", "children", "outside", "comments", "plain", "prose", "points", "size", "linked")

    def __init__(self, name: str, parent: "Element | None", outside: bool = False, comments: bool = False):
        self.name, self.parent, self.outside, self.comments = name, parent, outside, comments
        self.plain = self.prose = 0
        self.children: list[Element | str] = []
        self.points, self.size, self.linked = 0.0, 0, 0


def _marks(attributes: str) -> set[str]:
    """Words of the class names, ids and roles that mark an element as outside; a name counts only as a whole."""
    marks = set()
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            words = set(_WORD.findall(name))
            if words <= OUTSIDE_NAMES | NAME_PARTS:
                marks |= words & OUTSIDE_NAMES
    return marks


def parse(html: str) -> Element:
    """Build the tree of a page; unclosed, misnested and cut-off elements end with their parent."""
    root = node = Element("html", None)
    at = 0
    while True:
        tag = _MARKUP.search(html, at)
        text = html[at:tag.start() if tag else len(html)]
        if text:
            node.children.append(text)
        if not tag:
            return root
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            open_ = node
            while open_ is not root and open_.name != name:
                # An inline end tag doesn't close the block around it.
                open_ = root if name not in BLOCKS and open_.name in BLOCKS else open_.parent
            if open_ is not root:
                node = open_.parent
            continue
        if name in SLASH_ENDS and tag[3].endswith("/"):
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in ("html", "body"):
            continue
        closed, above = ENDS.get(name, ()), node
        while closed and above is not root:
            if above.name in closed:
                node = above.parent
                break
            if above.name in BLOCKS:
                break
            above = above.parent
        marks = _marks(tag[3]) if tag[3] else set()
        child = Element(name, node, name in OUTSIDE or bool(marks), bool(marks & COMMENT_NAMES))
        node.children.append(child)
        if name not in VOID and not tag[3].endswith("/"):
            node = child


def _release(root: Element) -> None:
    """Take back the mark of elements around the page's longest article, and of forms and named elements with most of its prose."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        node.comments = node.name != "main" and (node.comments or bool(node.parent and node.parent.comments))
        order.append(node)
        stack += [x for x in reversed(node.children) if isinstance(x, Element)]
    for node in reversed(order):
        node.plain += sum(len(x.strip()) for x in node.children if isinstance(x, str))
        if node.name in BLOCKS:
            node.prose += node.plain if node.plain >= PROSE else 0
        elif node.parent and node.name != "a":
            node.parent.plain += node.plain
        if node.parent and not node.comments:
            node.parent.prose += node.prose
    articles = [x for x in order if x.name in ("article", "main") and not x.comments]
    around = max(articles, key=lambda x: x.prose, default=None)
    while around:
        around.outside = False
        around = around.parent
    for node in order:
        if node.outside and not node.comments and (node.name == "form" or node.name not in OUTSIDE) and 2 * node.prose > root.prose:
            node.outside = False


def _measure(root: Element) -> list[Element]:
    """Size and linked size of every element, and the elements in page order, without those outside."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [x for x in reversed(node.children) if isinstance(x, Element) and not x.outside]
    for node in reversed(order):
        node.size += sum(len(x.strip()) for x in node.children if isinstance(x, str))
        if node.name == "a":
            node.linked = node.size
        if node.parent:
            node.parent.size += node.size
            node.parent.linked += node.linked
    return order


def _score(order: list[Element]) -> None:
    for node in order:
        if node.name not in PARAGRAPHS and node.name not in BLOCKS:
            continue
        own = [x for x in node.children if isinstance(x, str)] + [
            y for x in node.children if isinstance(x, Element) and x.name not in BLOCKS for y in x.children if isinstance(y, str)]
        size = sum(map(len, own))
        if not size or not any(x.strip() for x in own):
            continue
        points = 1 + size / 100 + sum(x.count(",") for x in own)
        # Text that stands in the container itself counts for it as a paragraph would.
        above, part = (node.parent if node.name in PARAGRAPHS and node.parent else node), 1.0
        while above:
            above.points += points * part
            above, part = above.parent, part / 3


def _density(node: Element) -> float:
    return node.linked / node.size if node.size else 0.0


def _kept(best: Element) -> Element:
    """The element with all of the article: the best container's parent, or the highest one with prose beside it.

    On the way up, containers that are mostly links are marked as outside.
    """
    top, node = best.parent or best, best
    while node.parent:
        beside = [x for x in node.parent.children if isinstance(x, Element) and x is not node and not x.outside]
        for x in beside:
            x.outside = x.name in BLOCKS and _density(x) >= LINKS
        if any(x.prose and not x.outside for x in beside):
            top = node.parent
        node = node.parent
    return top


def _blocks(nodes: list[Element]) -> list[str]:
    blocks, now = [], []
    stack: list[Element | str | None] = list(reversed(nodes))
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            now.append(node)
        elif node is None or node.name in BLOCKS:
            blocks.append("".join(now))
            now = []
        if isinstance(node, Element) and not node.outside:
            stack += ([None] if node.name in BLOCKS else []) + node.children[::-1]
    return [x for x in (_SPACE.sub(" ", unescape(x)).strip() for x in [*blocks, "".join(now)]) if x]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by spaces; empty if there is no text."""
    root = parse(html or "")
    _release(root)
    order = _measure(root)
    _score(order)
    best = max(order, key=lambda x: x.points * (1 - _density(x)))
    # An article element around the best container holds all of it.
    above = best
    while above:
        if above.name in ("article", "main"):
            best = above
            if above.name == "article":
                break
        above = above.parent
    return " ".join(_blocks([best if best.name in ("article", "main") else _kept(best)]))


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array((main_text(x.as_py()) for x in pages), pa.string())


def page_text(html: Column | str) -> Column:
    """Main text of a page's HTML, without navigation, headers, footers, adverts, forms, notices and reader comments.

    Character references are decoded, and white space inside a block becomes one space. NULL,
    empty and text-free pages give the empty string. Nothing is cut off.
    """
    return _main_texts(html)
