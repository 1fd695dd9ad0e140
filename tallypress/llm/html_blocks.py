"""Parse possibly malformed HTML into leaf text blocks, each with bit flags describing its path from the root.

Each path is split where it diverges from the path to the page's *lead*, the element with the highest text density.
This distinguishes an article nested in a container named after the sidebar from a sidebar nested in the article.

Parsing runs in linear time and without recursion, so it handles pages of any length or nesting depth.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Block-level elements. All others are inline and generally neither split text nor add whitespace to it.
BLOCK_TAGS = """
    article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption tr td th blockquote pre figure
    figcaption details summary center address nav menu header footer aside form fieldset button label select dialog
""".split()

# Keywords in a class, id or role attribute that indicate an element's purpose.
HINT_WORDS = {
    "content": "article main content post entry story prose",
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    "masthead": "header masthead banner topbar logo",
    "colophon": "footer contentinfo copyright colophon",
    "sidebar": "sidebar side aside complementary widget related recommended popular trending",
    "notice": "cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login search",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "discussion": "comment comments commentlist reply replies respond responses discussion",
    "sharing": "share sharing social",
    "hidden": "hidden",
}

# Hint words that could also name an article section, and generic layout words that don't weaken an adjacent hint.
AMBIGUOUS_HINT_WORDS = "discussion responses related recommended popular notice alert search social sharing promotion".split()
_LAYOUT_WORDS = "area bar block bottom box buttons container form links list page posts section site slot top wrapper"

# One bit flag per tag and hint. "doubtful" marks a hint that may only be a topic name; "replies" marks a comment
# section identified by its heading.
FLAGS = {
    name: 1 << bit
    for bit, name in enumerate([*BLOCK_TAGS, *HINT_WORDS, "doubtful", "replies"])
}

_BOILERPLATE_TAGS = (
    "nav menu header footer aside form button label select dialog".split()
)
BOILERPLATE_MASK = sum(
    FLAGS[name]
    for name in [*_BOILERPLATE_TAGS, *HINT_WORDS, "replies"]
    if name != "content"
)
HEADING_MASK = sum(FLAGS[f"h{level}"] for level in range(1, 7))

_HINT_FLAGS = {
    word: FLAGS[hint] for hint, words in HINT_WORDS.items() for word in words.split()
}
_BLOCK_TAGS = frozenset(BLOCK_TAGS)
_KNOWN_NAME_WORDS = frozenset([*_HINT_FLAGS, *_LAYOUT_WORDS.split()])
_CONTENT_MASK = FLAGS["article"] | FLAGS["main"] | FLAGS["content"]

# Per-character weights used to select the lead, relative to a weight of 1 in an unflagged element.
_IN_ARTICLE = 16
_IN_CONTENT = 2
_IN_FURNITURE = 0.05
_BESIDE_HEADLINE = 4

# An inline element with one of these flags becomes its own block, so it can be separated from its paragraph.
_ADVERT_OR_HIDDEN_MASK = FLAGS["advert"] | FLAGS["hidden"]
_INLINE_CONTAINER_TAGS = frozenset(["span", "ins", "small"])

# Elements whose content is never rendered as text, mapped to the pattern of their end tag.
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in "script style title template noscript noframes textarea datalist iframe svg video audio canvas".split()
}
# Open elements that a start tag implicitly closes, in addition to an open paragraph.
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

_TAG = r"""(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
_COMMENT = r"!--(?:-?>|.*?(?:-->|\Z))"
_DECLARATION = r"[!?/][^>]*+>?"
_MARKUP = re.compile(f"<(?:{_TAG}|{_COMMENT}|{_DECLARATION})", re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Modifier classes in which a hint word is a false positive, such as has-sidebar, overflow-hidden and hidden-print.
_MODIFIER = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category|overflow)[-_]|hidden-(?:xs|sm|print))\S*"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")
_REPLIES_HEADING = re.compile(
    r"(?:\d+ |reader(?:s'?)? |user |(?:leave|add|post) a )?"
    r"(?:comments?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?|commenti)(?: ?\(\d+\))?:?",
    re.IGNORECASE,
)


class Block(NamedTuple):
    """A text block and its position in the DOM tree.

    ``trunk`` holds the flags of the ancestors it shares with the lead, ``branch`` those of its remaining ancestors,
    ``own`` those of its innermost element, and ``lead`` those of the lead itself. ``climb`` is the number of levels
    from the lead up to their lowest common ancestor. ``side`` is -1 before the lead, 0 inside it and 1 after it.
    """

    text: str
    link_share: float
    trunk: int
    branch: int
    own: int
    lead: int
    side: int
    climb: int
    depth: int
    container: int


class _Element(NamedTuple):
    """A DOM element, numbered in document order: the root is 0, and a parent always precedes its children."""

    tag: str
    path: int
    own: int
    number: int
    parent: int
    depth: int


class _Leaf(NamedTuple):
    text: str
    link_share: float
    element: _Element


def _parse_name_hints(value: str, is_id: bool) -> int:
    """Return the hint flags for a class, id or role value.

    Ids are often generated from headings, so an unrecognised word in an id marks a boilerplate hint as doubtful.
    """
    words = [word.lower() for word in _NAME_PART.findall(_MODIFIER.sub("", value))]
    flags = sum({_HINT_FLAGS.get(word, 0) for word in words})
    is_topic = all(
        word in AMBIGUOUS_HINT_WORDS
        or word not in _KNOWN_NAME_WORDS
        or word == "section"
        for word in words
    )
    if flags & BOILERPLATE_MASK and (
        is_topic or (is_id and not _KNOWN_NAME_WORDS.issuperset(words))
    ):
        flags |= FLAGS["doubtful"]
    return flags


def _parse_attribute_hints(attributes: str) -> int:
    flags, has_definite_hint = 0, False
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        value = "".join(value_groups)
        attr_flags = 0
        if name in ("class", "id", "role"):
            attr_flags = _parse_name_hints(value, name == "id")
        elif name == "hidden" or (
            name == "style" and "display:none" in value.lower().replace(" ", "")
        ):
            attr_flags = FLAGS["hidden"]
        flags |= attr_flags
        has_definite_hint |= (
            bool(attr_flags & BOILERPLATE_MASK) and not attr_flags & FLAGS["doubtful"]
        )
    return flags & ~FLAGS["doubtful"] if has_definite_hint else flags


class _BlockParser:
    """Tracks the stack of open block elements and buffers the text since the last block boundary."""

    def __init__(self) -> None:
        self.leaves: list[_Leaf] = []
        self.elements = [_Element("", 0, 0, 0, 0, 0)]
        self.in_link = False
        self._stack = self.elements.copy()
        self._open = Counter()
        self._parts, self._link_chars = [], 0
        self._announced: dict[int, int] = {}

    def add(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
        self._parts.append(text)
        if self.in_link:
            self._link_chars += len(text.strip())

    def cut(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            if element.own & HEADING_MASK & ~FLAGS["h1"]:
                self._announced[element.parent] = replies_flag = FLAGS[
                    "replies"
                ] * bool(_REPLIES_HEADING.fullmatch(text))
                element = element._replace(own=element.own | replies_flag)
            self.leaves.append(
                _Leaf(text, min(1.0, self._link_chars / len(text)), element)
            )
        self._parts, self._link_chars = [], 0

    def enter(self, tag: str, attributes: str) -> None:
        self.cut()
        while tag in _BLOCK_TAGS and (
            self._open["p"] or self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        parent = self._stack[-1]
        flags = FLAGS.get(tag, FLAGS["div"]) | (
            _parse_attribute_hints(attributes) if attributes else 0
        )
        if not flags & HEADING_MASK:
            flags |= self._announced.get(parent.number, 0)
        self._open[tag] += 1
        self.elements.append(
            _Element(
                tag,
                parent.path | flags,
                flags,
                len(self.elements),
                parent.number,
                len(self._stack),
            )
        )
        self._stack.append(self.elements[-1])

    def stands_apart(self, tag: str, attributes: str) -> bool:
        """Return whether an inline tag should be treated as a block.

        This applies to adverts and hidden elements, and to same-named tags nested in them so that end tags pair up.
        """
        return bool(
            self._open[tag]
            or _parse_attribute_hints(attributes) & _ADVERT_OR_HIDDEN_MASK
        )

    def leave(self, tag: str) -> None:
        self.cut()
        self.in_link &= tag not in _BLOCK_TAGS
        while self._open[tag] and self._pop() != tag:
            pass

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._open[tag] -= 1
        return tag


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    position = int(html.startswith("\ufeff"))
    unclosed_tags = set()
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.add(html[position : markup.start()])
        position = markup.end()
        closing, name, attributes = markup.groups("")
        tag = name.lower()
        if tag in _BLOCK_TAGS or (
            tag in _INLINE_CONTAINER_TAGS and parser.stands_apart(tag, attributes)
        ):
            parser.leave(tag) if closing else parser.enter(tag, attributes)
        elif tag == "a":
            parser.in_link = not closing and "href" in attributes.lower()
        elif tag == "br":
            parser.add(" ")
        elif tag in ("hr", "body"):
            parser.cut()
        elif tag in _NON_RENDERED_END_PATTERNS and not (
            closing or attributes.endswith("/") or tag in unclosed_tags
        ):
            if end_tag := _NON_RENDERED_END_PATTERNS[tag].search(html, position):
                position = end_tag.end()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    parser.add(html[position:])
    parser.cut()
    return _build_blocks(parser.leaves, parser.elements)


def _compute_element_weights(elements: list[_Element]) -> list[float]:
    """Return each element's per-character weight. Wrappers around the main content don't count as boilerplate."""
    subtree_flags = [element.own for element in elements]
    for element in reversed(elements):
        subtree_flags[element.parent] |= subtree_flags[element.number]
    in_boilerplate = [False] * len(elements)
    weights = []
    for element, flags in zip(elements, subtree_flags):
        is_wrapper = flags & FLAGS["main"] or (
            flags & FLAGS["h1"] and flags & _CONTENT_MASK
        )
        in_boilerplate[element.number] = in_boilerplate[element.parent] or bool(
            element.own & BOILERPLATE_MASK and not is_wrapper
        )
        weight = (
            _IN_ARTICLE
            if element.path & FLAGS["article"]
            else _IN_CONTENT if element.path & _CONTENT_MASK else 1
        )
        weights.append(
            weight * (_IN_FURNITURE if in_boilerplate[element.number] else 1)
        )
    return weights


def _find_lead_path(leaves: list[_Leaf], elements: list[_Element]) -> list[_Element]:
    """Return the path from the root to the element with the highest text score, stopping at the first article."""
    weights = _compute_element_weights(elements)
    scores = Counter()
    headline_containers = set()
    for text, link_share, element in leaves:
        is_container = element.own & _CONTENT_MASK and not element.own & (
            HEADING_MASK | FLAGS["p"]
        )
        container = element if is_container else elements[element.parent]
        score = weights[element.number] * len(text) * (1 - link_share)
        scores[container.number] += score
        scores[container.parent] += score / 2 * (container.number > 0)
        if element.own & FLAGS["h1"]:
            headline_containers.add(
                container.parent
                if container.own & BOILERPLATE_MASK
                and not container.own & _CONTENT_MASK
                else container.number
            )
    path = [
        elements[
            max(
                scores,
                key=lambda number: scores[number]
                * _BESIDE_HEADLINE ** (number in headline_containers),
                default=0,
            )
        ]
    ]
    while path[-1].number:
        path.append(elements[path[-1].parent])
    path.reverse()
    return path[
        : next(
            (element.depth + 1 for element in path if element.tag == "article"), None
        )
    ]


def _build_blocks(leaves: list[_Leaf], elements: list[_Element]) -> list[Block]:
    lead_path = _find_lead_path(leaves, elements)
    branch_points = {element.number: (element, 0) for element in lead_path}
    for element in elements:
        if element.number not in branch_points:
            common_ancestor, branch_flags = branch_points[element.parent]
            branch_points[element.number] = common_ancestor, branch_flags | element.own

    blocks, lead, lead_seen = [], lead_path[-1], False
    for text, link_share, element in leaves:
        common_ancestor, branch_flags = branch_points[element.number]
        lead_seen |= common_ancestor is lead
        side = 0 if common_ancestor is lead else 1 if lead_seen else -1
        levels_up = lead.depth - common_ancestor.depth
        flags = (
            common_ancestor.path,
            branch_flags | element.own & FLAGS["replies"],
            element.own,
            lead.own,
        )
        blocks.append(
            Block(
                text, link_share, *flags, side, levels_up, element.depth, element.parent
            )
        )
    return blocks
