"""Lenient HTML parser that builds a tree of block elements with text nodes as leaves. Accepts any string."""

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache

TEXT = "#text"
# Nesting depth is capped, as in browsers. Deeper elements become siblings and keep their text.
MAX_DEPTH = 100

# HTML tag categories.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_CHILDLESS_TAGS = frozenset(
    "area base body col embed head hr html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav select svg video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Words in class, id and role attributes that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share sidebar sidenav signup "
    "social sponsor sponsored subscribe topbar topnav widget".split()
)
# Prefixes of modifier classes, which describe an element rather than identify it: "has-sidebar", "category-social".
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD = re.compile("[a-z]+")


@dataclass(slots=True, eq=False)
class Node:
    """An element or text node. ``name`` is derived from its first class or its id, with digits removed."""

    tag: str
    name: str = ""
    is_furniture: bool = False
    text: str = ""
    # Character counts for this subtree: all text, and link text only.
    chars: int = 0
    link_chars: int = 0
    children: list["Node"] = field(default_factory=list)
    # Which of the article, main and h1 tags occur in this subtree, including the node itself.
    landmarks: frozenset[str] = frozenset()


def parse_html(page: str) -> Node:
    """Parse a page into a tree, dropping scripts, styles, empty elements and elements marked up as boilerplate."""
    builder = _TreeBuilder()
    leading_text, *parts = _MARKUP.split(page)
    builder.add_text(leading_text)
    for is_end_tag, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return _prune_boilerplate(builder.finish(), in_article=False) or Node("body")


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Node("body")]
        self._texts: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        self._texts.append(text := html.unescape(text))
        self._link_chars += self._in_link * len(text)

    def start(self, tag: str, attributes: str) -> None:
        name, is_boilerplate = _classify_element(attributes)
        self._in_link |= tag == "a"
        if tag == "br":
            self._texts.append(" ")
        # Inline boilerplate gets a node so it can be pruned. Tags nested in it do too, so their end tags match up.
        elif (
            tag not in INLINE_TAGS
            or is_boilerplate
            or self._open[-1].tag in INLINE_TAGS
        ):
            self._end_text()
            while tag not in INLINE_TAGS and self._open[-1].tag in (
                "p",
                *_IMPLICIT_CLOSE_RULES.get(tag, ()),
            ):
                self._open.pop()
            if tag not in _CHILDLESS_TAGS and not attributes.endswith("/"):
                del self._open[MAX_DEPTH:]
                self._open[-1].children.append(
                    node := Node(tag, name, is_boilerplate or tag in _BOILERPLATE_TAGS)
                )
                self._open.append(node)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag not in INLINE_TAGS:
            self._end_text()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                self._end_text()
                del self._open[depth:]
                return

    def finish(self) -> Node:
        self._end_text()
        return self._open[0]

    def _end_text(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            link_chars = min(self._link_chars, len(text))
            self._open[-1].children.append(
                Node(TEXT, text=text, chars=len(text), link_chars=link_chars)
            )
            # Reset so that an unclosed <a> does not make the rest of the page count as link text.
            self._in_link = False
        self._texts, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _classify_element(attributes: str) -> tuple[str, bool]:
    """Return an element's name and whether its attributes mark it as hidden or boilerplate."""
    values = {
        name: "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    words = [
        _WORD.findall(name) for name in names if not name.startswith(_MODIFIER_PREFIXES)
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return "-".join(words[0]) if words else "", is_hidden or not all(
        map(_BOILERPLATE_WORDS.isdisjoint, words)
    )


def _prune_boilerplate(node: Node, in_article: bool) -> Node | None:
    if node.tag == TEXT:
        return node
    children_in_article = in_article or node.tag in ("article", "main")
    node.children = [
        pruned
        for child in node.children
        if (pruned := _prune_boilerplate(child, children_in_article))
    ]
    node.landmarks = frozenset(
        [node.tag] if node.tag in ("article", "main", "h1") else ()
    )
    for child in node.children:
        node.landmarks |= child.landmarks
        node.chars += child.chars
        node.link_chars += child.link_chars

    is_boilerplate = (
        node.is_furniture
        or "header" in (node.tag, node.name.removeprefix("site-"))
        and not in_article
    )
    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    has_article = "h1" in node.landmarks and (
        node.tag == "form" or "article" in node.landmarks
    )
    wraps_page = (
        "main" in node.landmarks
        or has_article
        and node.tag not in ("aside", "footer", "nav")
    )
    return node if node.children and (wraps_page or not is_boilerplate) else None
