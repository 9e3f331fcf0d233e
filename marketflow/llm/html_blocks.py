"""Split HTML into blocks of visible text with a lenient single-pass parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is treated as hidden.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset("button iframe noscript object select svg template".split())
# These tags are optional, and their classes (e.g. "has-sidebar") do not identify a page section.
_IMPLIED_TAGS = frozenset("body head html".split())
# Attribute suffixes that mark a self-closing tag. Any other slash is part of an unquoted value.
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")
# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt")}
_IMPLICITLY_CLOSED_TAGS |= {
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in tags, classes, ids and roles that identify each kind of boilerplate.
BOILERPLATE_KEYWORDS_BY_KIND = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs pagination pager toolbar topnav",
    "header": "header masthead topbar logo branding hdr",
    "footer": "footer foot colophon copyright legal contentinfo ftr",
    "sidebar": "aside sidebar side widget related recommended popular trending rail complementary",
    "notice": "cookie cookies consent notice gdpr popup modal alert disclaimer dialog overlay",
    "advert": "ad ads adv advert adverts advertisement sponsor sponsored promo banner",
    "form": "form newsletter subscribe signup login search",
    "share": "share sharing social tags",
    "comments": "comments comment replies reply discussion responses respond disqus feedback",
}
_BOILERPLATE_KEYWORDS = frozenset(
    " ".join(BOILERPLATE_KEYWORDS_BY_KIND.values()).split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Matches numeric character references that could exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,}")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Block:
    """A leaf block: the text between two block-level tags."""

    text: str
    # Tag names and class, id and role tokens of all elements enclosing the text.
    path: frozenset[str]
    # Tag and depth of the nearest block element, and the index of its parent block element.
    tag: str
    depth: int
    parent: int
    linked_share: float

    def in_furniture(self) -> bool:
        """Return whether the markup identifies this block as boilerplate, e.g. a menu or advert."""
        return not self.path.isdisjoint(_BOILERPLATE_KEYWORDS)


class _Element(NamedTuple):
    tag: str
    path: frozenset[str]
    unseen: bool
    # (tag, depth, parent index, index) of the nearest block element, which may be this element.
    block: tuple[str, int, int, int]


def blocks_of(html: str) -> list[Block]:
    """Parse HTML into ordered blocks, decoding character references and collapsing whitespace.

    A single ``<br>`` counts as whitespace; two in a row end the block. Malformed markup never raises.
    """
    blocks: list[Block] = []
    text_nodes: list[tuple[str, _Element]] = []
    stack = [_Element("", frozenset(), False, ("", 0, 0, 0))]
    open_tags = Counter()

    def close_tag(tag: str) -> None:
        target_count = open_tags[tag] - 1
        while open_tags[tag] > target_count >= 0:
            open_tags[stack.pop().tag] -= 1

    parts = _MARKUP_PATTERN.split(_OVERLONG_CHAR_REF_PATTERN.sub("&#0", html)) + [
        None,
        "/",
        "html",
        "",
    ]
    tokens = zip(parts[::5], parts[2::5], parts[3::5], parts[4::5])
    after_break = False
    for index, (text, closing, tag, attributes) in enumerate(tokens, 1):
        if text and not stack[-1].unseen:
            text_nodes.append((text, stack[-1]))
            after_break = after_break and text.isspace()
        if not tag:
            continue
        tag = tag.lower()
        if text_nodes and (tag in _BLOCK_TAGS or (tag == "br" and after_break)):
            blocks += _build_block(text_nodes)
            text_nodes = []
        if tag == "br":
            text_nodes.append((" ", stack[-1]))
            after_break = True
        elif closing:
            close_tag(tag)
        else:
            while tag in _BLOCK_TAGS and stack[-1].block[0] in (
                "p",
                *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
            ):
                close_tag(stack[-1].block[0])
            if (
                tag not in _VOID_TAGS
                and tag not in _IMPLIED_TAGS
                and attributes[-2:] not in _SELF_CLOSING_SUFFIXES
            ):
                stack.append(_make_child_element(stack[-1], tag, attributes, index))
                open_tags[tag] += 1
    return blocks


def _make_child_element(
    parent: _Element, tag: str, attributes: str, index: int
) -> _Element:
    path_tokens = [tag]
    is_hidden = parent.unseen or tag in _HIDDEN_TAGS
    if attributes:
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
            name = name.lower()
            if name in ("class", "id", "role", "itemprop"):
                path_tokens += map(str.lower, _NAME_PART_PATTERN.findall(value))
            elif name == "hidden" or (
                name == "style" and "display:none" in value.replace(" ", "")
            ):
                is_hidden = True
    _, depth, _, parent_index = parent.block
    block = (
        (tag, depth + 1, parent_index, index) if tag in _BLOCK_TAGS else parent.block
    )
    path = (
        parent.path
        if parent.path.issuperset(path_tokens)
        else parent.path.union(path_tokens)
    )
    return _Element(tag, path, is_hidden, block)


def _build_block(text_nodes: list[tuple[str, _Element]]) -> list[Block]:
    """Merge text nodes into a single-block list, or return an empty list if they are blank."""
    text = " ".join("".join([unescape(fragment) for fragment, _ in text_nodes]).split())
    if not text:
        return []
    non_blank = [
        (len(fragment), element.path)
        for fragment, element in text_nodes
        if not fragment.isspace()
    ]
    path = frozenset.intersection(*[path for _, path in non_blank])
    link_chars = sum([size for size, path in non_blank if "a" in path])
    return [
        Block(text, path, *text_nodes[0][1].block[:3], min(link_chars / len(text), 1.0))
    ]
