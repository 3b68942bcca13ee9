"""Extract the main text of web pages by composite text density."""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.batches import score_texts

#: Attributes; quoted values may hold any character.
ATTRIBUTES = r"""(?>=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+"""
#: Markup, comments and declarations; the content of raw-text elements goes with their start tag.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9-]*)((?:[\s/]{ATTRIBUTES})?)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on inside a line; all others start and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold the article's own text.
ASIDE = frozenset("nav header footer aside form button select head dialog menu object audio video canvas".split())
#: Elements that may also wrap a whole page; classes, ids and roles of the others can name its layout.
WRAPPERS = frozenset(["form"])
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie cookies footer header masthead"
    " menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words that leave a name's meaning as it is: site-header is a header, but with-sidebar is no sidebar.
PLACE_WORDS = frozenset(
    "area bar block bottom box buttons container global inner left links list main page posts primary right secondary side site slot sub top unit wrap wrapper".split()
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile("[a-z]{2,}")
#: The share of a page's text that only its layout holds.
LAYOUT_SHARE = 0.8
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A start tag of the key ends an open element of these names.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SPACE = re.compile(r"\s+")


def names_aside(attributes: str) -> bool:
    """Whether a class, id or role as a whole names something beside the article."""
    for values in NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            words = set(WORD.findall(name))
            if words & ASIDE_WORDS and words <= ASIDE_WORDS | PLACE_WORDS:
                return True
    return False


@dataclass
class Node:
    name: str
    parent: Node | None
    aside: bool = False
    named_aside: bool = False
    in_article: bool = False
    parts: list[Node | str] = field(default_factory=list)
    chars: int = 0
    tags: int = 1
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def parse(page: str) -> tuple[Node, list[Node]]:
    """The page's element tree, forgiving unclosed and stray tags, and its nodes in page order."""
    root = here = Node("html", None)
    nodes, at = [root], 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            here.parts.append(page[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        name = token[3].lower()
        if token[2]:
            above = here
            while above.parent and above.name != name:
                above = above.parent
            here = above.parent if above.parent else here
            continue
        ended = {"p"} if name not in INLINE else set()
        ended |= CLOSES.get(name, set())
        above = here
        while ended and above.parent:
            if above.name in ended:
                here = above.parent
                break
            if above.name not in INLINE:
                break
            above = above.parent
        named = name in WRAPPERS or name not in ("html", "body", "article", "main") and names_aside(token[4])
        # An article's own header has its title and lead.
        beside = name in ASIDE - WRAPPERS and not (name == "header" and here.in_article)
        node = Node(name, here, here.aside or beside, named, here.in_article or name == "article")
        here.parts.append(node)
        nodes.append(node)
        if name not in VOID and not token[4].endswith("/"):
            here = node
    here.parts.append(page[at:])
    mark_named(nodes)
    return root, nodes


def mark_named(nodes: list[Node]) -> None:
    """Set aside the elements whose names say so, with all they hold.

    A name can also describe the layout of the page it wraps.  So what holds
    the page's <main> or first <article> stays, and on a page without these
    what holds nearly all text outside links.
    """
    if not any(node.named_aside for node in nodes):
        return
    free = [node for node in nodes if not node.aside]
    inside = next((x for name in ("main", "article") for x in free if x.name == name), None)
    if inside:
        while inside := inside.parent:
            inside.named_aside = False
    else:
        plain: dict[int, int] = {}
        for node in reversed(free):
            own = sum(len(part.strip()) if isinstance(part, str) else plain.get(id(part), 0) for part in node.parts)
            plain[id(node)] = 0 if node.name == "a" else own
        for node in free:
            if plain[id(node)] > LAYOUT_SHARE * plain[id(nodes[0])]:
                node.named_aside = False
    for node in nodes:
        node.aside = node.aside or node.named_aside or bool(node.parent and node.parent.aside)


def measure(nodes: list[Node]) -> None:
    """Link-adjusted characters per tag of every node, and the sum of its children's."""
    for node in reversed(nodes):
        if node.aside:
            continue
        below = [part for part in node.parts if isinstance(part, Node) and not part.aside]
        node.chars = sum(len(part.strip()) for part in node.parts if isinstance(part, str)) + sum(x.chars for x in below)
        node.tags = 1 + sum(x.tags for x in below)
        linked = node.name == "a"
        node.link_chars = node.chars if linked else sum(x.link_chars for x in below)
        node.link_tags = node.tags if linked else sum(x.link_tags for x in below)
    body = max((x for x in nodes if x.name in ("body", "html")), key=lambda x: x.chars)
    link_share = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.chars and not node.aside:
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + link_share * node.chars + math.e)
            ratio = node.chars / max(1, node.link_chars) * node.tags / max(1, node.link_tags)
            node.density = node.chars / node.tags * math.log(max(ratio, 1.0) + 1e-9) / base
    for node in nodes:
        node.density_sum = sum(x.density for x in node.parts if isinstance(x, Node))


def main_node(root: Node, nodes: list[Node]) -> Node:
    """The subtree that holds the article with all its parts.

    The element with the largest density sum may be one part of several.  So
    the parts beside it are taken in, level by level, up to <main> or the body.
    An <article> is whole as it is; only other articles are taken in beside it.
    """
    path = [max((x for x in nodes if not x.aside), key=lambda x: x.density_sum, default=root)]
    while path[-1].parent and path[-1].name not in ("main", "body"):
        path.append(path[-1].parent)
    first = max((i for i, x in enumerate(path) if x.name == "article"), default=0)
    least = min((x.chars - x.link_chars) / x.tags for x in path) / 2
    for here, above in zip(path[first:], path[first + 1 :]):
        above.parts = parts_beside(here, above.parts, least, path[first].name == "article")
    return path[-1]


def parts_beside(here: Node, parts: list[Node | str], least: float, articles: bool) -> list[Node | str]:
    """Of *parts*, *here* and what belongs to the same text.

    That is text with *least* characters a tag outside links, or a tenth of
    what *here* has, and all between, but for blocks of links.  Headings
    before it and the rest of a running line belong to it too.
    """

    def linked(part: Node | str) -> bool:
        return isinstance(part, Node) and part.name not in INLINE and 2 * part.link_chars > part.chars

    def belongs(part: Node | str) -> bool:
        if part is here:
            return True
        if isinstance(part, str):
            plain, tags = len(part.strip()), 1
        else:
            plain, tags = 0 if part.aside else part.chars - part.link_chars, part.tags
        if articles and (isinstance(part, str) or part.name != "article"):
            return False
        return plain > 0 and not linked(part) and (plain / tags >= least or 10 * plain >= here.chars - here.link_chars)

    def running(part: Node | str) -> bool:
        return isinstance(part, str) and bool(part.strip()) or isinstance(part, Node) and part.name in INLINE

    def leads(part: Node | str) -> bool:
        return isinstance(part, Node) and part.name in HEADINGS or isinstance(part, str) and not part.strip()

    def closes(part: Node | str) -> bool:
        """Whether a paragraph in a block of its own ends the text, below the body, where a page's own notes stand."""
        if isinstance(part, str):
            return not part.strip()
        inner = here.parent is not None and here.parent.name not in ("body", "html")
        return inner and not part.aside and not part.link_chars and any(isinstance(x, Node) and x.name == "p" for x in part.parts)

    if articles:
        return [part for part in parts if belongs(part)]
    taken = [i for i, part in enumerate(parts) if belongs(part)]
    start, end = taken[0], taken[-1] + 1
    while start and (running(parts[start]) and running(parts[start - 1]) or leads(parts[start - 1])):
        start -= 1
    while end < len(parts) and (running(parts[end - 1]) and running(parts[end]) or closes(parts[end])):
        end += 1
    return [part for part in parts[start:end] if part is here or not linked(part)]


def blocks(node: Node) -> list[str]:
    """The text of each block below *node*, white space folded, in page order."""
    found, line = [], []

    def end() -> None:
        text = SPACE.sub(" ", html.unescape("".join(line))).strip()
        if text:
            found.append(text)
        line.clear()

    # An explicit stack, since pages may nest deeper than Python calls may.
    todo: list[Node | str | None] = [node]
    while todo:
        part = todo.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        elif not part.aside:
            if part.name == "br":
                line.append(" ")
            elif part.name not in INLINE:
                end()
                todo.append(None)
            todo.extend(reversed(part.parts))
    end()
    return found


def main_text(page: str) -> str:
    root, nodes = parse(page)
    measure(nodes)
    return "\n\n".join(blocks(main_node(root, nodes)))


def _build():
    def score(pages: list[str]) -> dict[str, list]:
        texts = [main_text(page) for page in pages]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return score


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """*pages* with the article of each page as ``text`` and its length as ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments are left out, by element or by class, id or role.
    Blocks are joined by an empty line; white space inside one is folded.

    Null and empty pages, and pages without an article, give an empty text.
    A page without any markup is its own text.
    """
    found = pages.withColumn("_found", score_texts(F.col(page), "text string, n_chars long", _build))
    return found.withColumns({"text": F.col("_found.text"), "n_chars": F.col("_found.n_chars")}).drop("_found")
