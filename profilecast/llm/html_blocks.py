"""Split an HTML page into leaf text blocks and extract features for each block."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

ARTICLE = "article"
_OTHER_ARTICLE = "other article"
_CONTENT = "content"
_FURNITURE = "furniture"
_UNMARKED = "unmarked"

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set("canvas iframe noscript object svg template".split())
_CONTENT_TAGS = {"article", "main"}
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select".split()
)
_PARAGRAPH_CLOSING_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords commonly used in class, id and role attributes to mark main content and boilerplate.
CONTENT_NAMES = tuple("article content entry main post story".split())
BOILERPLATE_NAMES = tuple(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply responses
    search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)

# As in a browser, an unterminated construct extends to the end of the page. Every token therefore
# matches on the first attempt in linear time, which the standard library parser does not guarantee.
_ATTRIBUTES = r"""(?:[^>=]+|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_TOKEN = re.compile(
    rf"""(?P<text>(?:[^<]+|<(?![a-z!?/]))++)
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}(?<!/)>
        .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*))?""")
# Used to truncate numeric character references: eight digits already exceed the Unicode range, and
# Python rejects integer strings with thousands of digits.
_LONG_REFERENCE = re.compile(r"(&#)0*([0-9]{1,8})[0-9]*")

_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Classes such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


class Element(NamedTuple):
    """An open HTML element, including state inherited from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    block_no: int = 0
    parent_no: int = 0
    article_no: int = 0
    ancestor_tags: frozenset[str] = frozenset()
    # Nesting depth within content and boilerplate elements respectively, counting this element.
    in_content: int = 0
    in_furniture: int = 0
    is_link: bool = False
    is_unseen: bool = False


class LeafBlock(NamedTuple):
    """The text between two block boundaries, with whitespace collapsed."""

    text: str
    link_chars: int
    element: Element


def extract_leaf_blocks(html: str) -> list[LeafBlock]:
    """Return the visible text blocks in document order. Tolerates any malformed markup."""
    state = _PageState()
    for token in _TOKEN.finditer(html.removeprefix("\N{BYTE ORDER MARK}")):
        text, tag, attributes = token.group("text", "tag", "attributes")
        if text:
            state.add_text(unescape(_LONG_REFERENCE.sub(r"\1\2", text)))
        elif tag and tag.startswith("/"):
            state.close(tag[1:].lower())
        elif tag:
            state.open(tag.lower(), attributes)
            if attributes[-2:] in ("/", " /", '"/', "'/"):
                state.close(tag.lower())
    state.end_leaf()
    return state.leaves


def extract_leaf_features(leaves: list[LeafBlock]) -> list[list[str]]:
    """Return the active feature names for each leaf block of a page."""
    non_link_chars = Counter()
    for leaf in leaves:
        non_link_chars[leaf.element.parent_no] += len(leaf.text) - leaf.link_chars
    max_non_link_chars = max(non_link_chars.values(), default=0) or 1
    roles = infer_markup_roles(leaves)
    page_role = next((role for role in (ARTICLE, _CONTENT) if role in roles), _UNMARKED)

    def build_features(i: int, leaf: LeafBlock) -> list[str]:
        text_features = [
            f"length:{min(len(leaf.text).bit_length(), 10)}",
            f"links:{round(4 * leaf.link_chars / len(leaf.text))}",
            f"siblings:{round(4 * non_link_chars[leaf.element.parent_no] / max_non_link_chars)}",
            f"sentence:{leaf.text[-1] in '.!?。'}",
            f"copyright:{'©' in leaf.text}",
        ]
        # Text features matter more when markup gives no signal, so that case gets separate weights.
        is_marked = page_role != _UNMARKED or roles[i] != _UNMARKED
        return [
            *(f"in:{tag}" for tag in sorted(leaf.element.ancestor_tags)),
            *(f"{name}/{is_marked}" for name in text_features),
            f"tag:{leaf.element.block_tag}",
            f"role:{roles[i]}",
            f"role:{roles[i]}/{page_role}",
            f"edge:{i == 0}/{i == len(leaves) - 1}",
        ]

    return [build_features(i, leaf) for i, leaf in enumerate(leaves)]


def infer_markup_roles(leaves: list[LeafBlock]) -> list[str]:
    """Infer each leaf block's role from the tags and attributes of its enclosing elements.

    A boilerplate element that encloses all content and its heading, such as a page-wide form, is
    treated as a wrapper and ignored. Article elements also mark teasers and comments, so the main
    article is the longest one with an ``h1``, falling back to the longest overall.
    """
    content = [leaf.element for leaf in leaves if leaf.element.in_content]
    wrapper_depth = min((element.in_furniture for element in content), default=0)
    if not any(
        x.block_tag == "h1" and x.in_furniture == wrapper_depth for x in content
    ):
        wrapper_depth = 0
    lengths, has_h1 = Counter(), Counter()
    for leaf in leaves:
        if leaf.element.in_content and leaf.element.in_furniture == wrapper_depth:
            lengths[leaf.element.article_no] += len(leaf.text)
            has_h1[leaf.element.article_no] |= leaf.element.block_tag == "h1"
    # Content outside any article (article_no 0) only qualifies if it has an h1 and is the longest.
    candidates = [
        x for x in lengths if x or (has_h1[0] and lengths[0] == max(lengths.values()))
    ]
    main_article = max(candidates, key=lambda x: (has_h1[x], lengths[x]), default=0)

    def get_role(element: Element) -> str:
        if element.in_content and element.in_furniture == wrapper_depth:
            return {main_article: ARTICLE, 0: _CONTENT}.get(
                element.article_no, _OTHER_ARTICLE
            )
        return _FURNITURE if element.in_furniture else _UNMARKED

    return [get_role(leaf.element) for leaf in leaves]


def _infer_element_role(tag: str, raw_attrs: str) -> str | None:
    if tag in ("html", "body"):
        return None
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    attr_text = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    keywords = {
        word.lower()
        for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", attr_text))
    }
    style = attributes.get("style", "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    if (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or keywords.intersection(BOILERPLATE_NAMES)
    ):
        return _FURNITURE
    if tag in _CONTENT_TAGS or (
        tag in _PARAGRAPH_CLOSING_TAGS and keywords.intersection(CONTENT_NAMES)
    ):
        return _CONTENT
    return None


class _PageState:
    """Parser state: the stack of open elements and the completed leaf blocks."""

    def __init__(self):
        self.leaves: list[LeafBlock] = []
        self._stack = [Element()]
        self._open = Counter()
        self._blocks = 0
        self._pieces: list[str] = []
        self._link_chars = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _PARAGRAPH_CLOSING_TAGS and not self._stack[-1].is_unseen:
            while (block := self._stack[-1].block_tag) in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                self.close(block)
        if tag in _VOID_TAGS:
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        parent = self._stack[-1]
        overrides = {
            "tag": tag,
            "is_link": parent.is_link or tag == "a",
            "is_unseen": parent.is_unseen or tag in _HIDDEN_TAGS,
        }
        role = _infer_element_role(tag, attributes)
        if (role or tag in _PARAGRAPH_CLOSING_TAGS) and not overrides["is_unseen"]:
            self.end_leaf()
            self._blocks += 1
            block_tag = (
                tag
                if tag in _PARAGRAPH_CLOSING_TAGS or tag in _BOILERPLATE_TAGS
                else "span"
            )
            overrides |= {
                "block_tag": block_tag,
                "block_no": self._blocks,
                "parent_no": parent.block_no,
                "article_no": self._blocks if tag == "article" else parent.article_no,
                "ancestor_tags": parent.ancestor_tags | {block_tag},
                "in_content": parent.in_content + (role == _CONTENT),
                "in_furniture": parent.in_furniture + (role == _FURNITURE),
            }
        self._stack.append(parent._replace(**overrides))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if not self._open[tag]:
            self.add_text(" " if tag in ("p", "br") else "")
            return
        while True:
            if self._stack[-1].block_no != self._stack[-2].block_no:
                self.end_leaf()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def add_text(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data) * self._stack[-1].is_link

    def end_leaf(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.leaves.append(
                LeafBlock(text, min(self._link_chars, len(text)), self._stack[-1])
            )
        self._pieces, self._link_chars = [], 0
