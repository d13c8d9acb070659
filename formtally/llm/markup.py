"""Parse HTML, including malformed markup, into a tree of block elements and text blocks."""

import html
import re
from dataclasses import dataclass, field

import xxhash

from formtally.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# HTML elements that contain other blocks, contain text, or only separate text. All others are treated as inline.
CONTAINER_ELEMENTS = frozenset(
    """article aside center details dialog div fieldset footer form header main menu nav section
    table tbody td tfoot th thead tr""".split()
)
TEXT_ELEMENTS = frozenset(
    """address blockquote button caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup
    legend li ol p pre select summary ul""".split()
)
BREAK_ELEMENTS = frozenset("body br head hr html".split())

# The open elements that each start tag implicitly closes, since their end tags are optional.
_TAGS_CLOSED_BY_CELL = {"p", "td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": _TAGS_CLOSED_BY_CELL,
    "th": _TAGS_CLOSED_BY_CELL,
}
_IMPLIED_END_TAGS["tr"] = _TAGS_CLOSED_BY_CELL | {"tr"}

# Elements, and words in a class, id or role, that indicate boilerplate rather than main content.
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe""".split()
)

# A class that starts with one of these words describes a layout, as in "has-sidebar".
_LAYOUT_WORDS = ("has", "no", "with", "without")

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(iframe|noscript|script|style|svg|template|textarea|title)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}"
    r"(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text block if ``tag`` is None.

    ``token`` is a structural fingerprint: a hash of the tag and class path to the node, plus the text of a text block.
    ``prose`` counts the characters in the node's subtree, excluding links and boilerplate (flagged by ``furniture``).
    """

    token: int
    tag: str | None
    parent: "Node | None"
    furniture: bool = False
    text: str = ""
    prose: int = 0
    children: list["Node"] = field(default_factory=list)


def parse(markup: str) -> list[Node]:
    """Return a page's nodes in document order, root first. Scripts, styles, comments and inline tags are omitted."""
    nodes = [Node(0, "page", None)]
    open_elements = nodes[:]
    open_tag_counts = dict.fromkeys(CONTAINER_ELEMENTS | TEXT_ELEMENTS, 0)
    text_buffer, n_link_chars, in_link = [], 0, False
    parts = _MARKUP_PATTERN.split(markup) + [None, "/", "html", ""]
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if text:
            text_buffer.append(html.unescape(text))
            n_link_chars += in_link * len(text_buffer[-1])
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        if tag not in open_tag_counts and tag not in BREAK_ELEMENTS:
            continue
        if block_text := " ".join("".join(text_buffer).split()):
            nodes.append(_add_child(open_elements[-1], None, block_text))
            nodes[-1].text, nodes[-1].prose = block_text, max(
                len(block_text) - n_link_chars, 0
            )
        text_buffer, n_link_chars = [], 0
        if closing and open_tag_counts.get(tag):
            while (closed_tag := open_elements.pop().tag) != tag:
                open_tag_counts[closed_tag] -= 1
            open_tag_counts[tag] -= 1
        elif not closing and tag in open_tag_counts:
            while open_elements[-1].tag in _IMPLIED_END_TAGS.get(tag, {"p"}):
                open_tag_counts[open_elements.pop().tag] -= 1
            signature, is_boilerplate = _classify_element(tag, attributes)
            nodes.append(_add_child(open_elements[-1], tag, signature))
            nodes[-1].furniture |= is_boilerplate and not (
                tag == "header" and open_tag_counts["article"]
            )
            open_elements.append(nodes[-1])
            open_tag_counts[tag] += 1
    for node in reversed(nodes[1:]):
        node.prose *= not node.furniture
        node.parent.prose += node.prose
    return nodes


def _add_child(parent: Node, tag: str | None, signature: str) -> Node:
    node = Node(
        xxhash.xxh3_64_intdigest(signature.encode(), parent.token) >> 1,
        tag,
        parent,
        parent.furniture,
    )
    parent.children.append(node)
    return node


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's signature and whether it is boilerplate.

    The signature is the tag plus its class, id and role names, stripped of digits because those vary between pages.
    """
    if not attributes:
        return f"<{tag} >", tag in BOILERPLATE_ELEMENTS
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    names = [
        re.findall("[a-z]+", name)
        for key in ("class", "id", "role")
        for name in values.get(key, "").split()
    ]
    words = [
        word for name in names if name and name[0] not in _LAYOUT_WORDS for word in name
    ]
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    has_boilerplate_name = tag not in (
        "article",
        "main",
    ) and not BOILERPLATE_WORDS.isdisjoint(words)
    return (
        f"<{tag} {' '.join(words)}>",
        tag in BOILERPLATE_ELEMENTS or is_hidden or has_boilerplate_name,
    )
