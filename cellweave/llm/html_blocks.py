"""Single-pass HTML parser that splits a page into text blocks and tolerates malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as page text.
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements whose content is parsed as markup but is not body text.
IGNORED_TAGS = frozenset(
    "audio button canvas datalist map object select svg template video".split()
)
# Elements and landmark roles that mark boilerplate around an article, and class or id keywords that suggest it.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
# A class containing one of these words describes a state or a topic, as in "has-sidebar" or "tag-social".
MODIFIER_WORDS = frozenset("category has is no tag with without".split())
# Words that only describe layout, as in "comment-list" or "adSlot".
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box buttons container inner item label left links list panel posts right section "
    "slot text thread top wrap wrapper".split()
)
# Classes inside these elements are used for syntax highlighting.
CODE_TAGS = frozenset("code pre".split())
# Maps an open element to the start tags that implicitly close it when they appear directly inside it.
IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "p": BLOCK_TAGS,
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True, slots=True)
class Element:
    """An open element and the state it inherits from its ancestors.

    Elements are numbered from 1. ``article_no``, ``furniture`` and ``suspect`` identify the innermost article,
    boilerplate element and possible boilerplate element (based only on its class or id) respectively, or 0 if none.
    ``in_article`` is also true inside the page's main content.
    """

    tag: str = ""
    block_tag: str = ""
    block_no: int = 0
    parent_no: int = 0
    in_link: bool = False
    in_article: bool = False
    article_no: int = 0
    furniture: int = 0
    suspect: int = 0
    in_code: bool = False
    mute: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """The text between two block boundaries, and the element in which it starts.

    ``shared_depth`` is the number of ancestors it shares with the previous block.
    """

    text: str
    link_density: float
    element: Element
    shared_depth: int


def parse_text_blocks(page: str) -> list[Block]:
    """Return the page's non-empty blocks in order, with character references decoded and whitespace collapsed.

    A single ``<br>`` is treated as a space, and two in a row end the block.
    """
    blocks = []
    parts = []
    open_elements = _OpenElementStack()
    after_break = False

    def flush_block() -> None:
        if text := " ".join("".join(part for part, _ in parts).split()):
            n_link_chars = sum(
                len(" ".join(part.split()))
                for part, element in parts
                if element.in_link
            )
            element = next(element for part, element in parts if part.strip())
            blocks.append(
                Block(
                    text, n_link_chars / len(text), element, open_elements.least_depth()
                )
            )
        parts.clear()

    for text, tag, attributes in _tokenize_html(page):
        if text and not open_elements.current.mute:
            parts.append((_decode_entities(text), open_elements.current))
            after_break &= text.isspace()
        if tag in BLOCK_TAGS or (tag == "br" and after_break):
            flush_block()
        if tag == "br":
            parts.append((" ", open_elements.current))
            after_break = True
        elif attributes is None:
            open_elements.close(tag)
        elif tag not in VOID_TAGS and not (
            tag in IGNORED_TAGS and attributes.endswith("/")
        ):
            open_elements.open(tag, attributes)
    flush_block()
    return blocks


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield each text segment, the tag after it (empty if none), and its attributes (None unless it is a start tag)."""
    position = 0
    while markup := _MARKUP_PATTERN.search(page, position):
        text = page[position : markup.start()]
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        if tag in RAW_TAGS and not markup["slash"]:
            if tag in ("script", "style") or not markup["attributes"].endswith("/"):
                position = _RAW_END_TAG_PATTERNS[tag].search(page, position).end()
            yield text, "", None
        else:
            yield text, tag, None if markup["slash"] else markup["attributes"]
    yield page[position:], "", None


def _decode_entities(text: str) -> str:
    # Truncate numeric references to eight digits (already outside Unicode) to avoid Python's int conversion limit.
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


class _OpenElementStack:
    def __init__(self):
        self._stack = [Element()]
        self._open = Counter()
        self._number = 0
        self._least_depth = 0

    @property
    def current(self) -> Element:
        return self._stack[-1]

    def least_depth(self) -> int:
        """Return the minimum nesting depth since the last call."""
        min_depth, self._least_depth = self._least_depth, len(self._stack) - 1
        return min_depth

    def close(self, tag: str) -> None:
        """Close the innermost ``tag`` and its open descendants. Unmatched end tags are ignored."""
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            self._least_depth = min(self._least_depth, len(self._stack) - 1)
            if closed_tag == tag:
                break

    def open(self, tag: str, attribute_text: str) -> None:
        while tag in IMPLICITLY_CLOSED_BY.get(self.current.block_tag, ()):
            self.close(self.current.block_tag)
        if tag == "a":
            self.close("a")
        parent, is_block = self.current, tag in BLOCK_TAGS
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        role = attributes.get("role", "").lower()
        in_code = parent.in_code or tag in CODE_TAGS
        words, head_words = _extract_class_and_id_words(
            {} if in_code or tag in ("html", "body") else attributes
        )
        is_main = (
            tag == "main"
            or role == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        is_article = tag == "article" or role == "article"
        # A header inside an article contains its title, so it is not boilerplate.
        is_page_header = (
            tag == "header" or "header" in head_words
        ) and not parent.in_article
        is_landmark = (
            is_page_header or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
        )
        has_boilerplate_name = not is_main and not BOILERPLATE_WORDS.isdisjoint(
            head_words
        )
        has_boilerplate_hint = is_block and not BOILERPLATE_WORDS.isdisjoint(words)
        boilerplate_no = (
            self._number + 1
            if is_landmark or has_boilerplate_name
            else parent.furniture
        )
        self._number += 1
        self._open[tag] += 1
        self._stack.append(
            Element(
                tag=tag,
                block_tag=tag if is_block else parent.block_tag,
                block_no=self._number if is_block else parent.block_no,
                parent_no=parent.block_no if is_block else parent.parent_no,
                in_link=parent.in_link or (tag == "a" and "href" in attributes),
                in_article=parent.in_article or is_article or is_main,
                article_no=self._number if is_article else parent.article_no,
                furniture=0 if is_main else boilerplate_no,
                suspect=(
                    0
                    if is_main or is_article
                    else self._number if has_boilerplate_hint else parent.suspect
                ),
                in_code=in_code,
                mute=parent.mute
                or tag in IGNORED_TAGS
                or _is_hidden(attributes)
                or (has_boilerplate_name and not is_block),
            )
        )


def _extract_class_and_id_words(
    attributes: dict[str, str],
) -> tuple[set[str], set[str]]:
    """Return the words in an element's classes and id, and the head words that identify its purpose.

    The head word is a name's last non-layout word: "comment" in "user-comment-list", "work" in "related-work".
    Names that start with "content", such as "content-sidebar-wrap", have no head word.
    """
    words, head_words = set(), set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = [
            word
            for word in map(str.lower, _NAME_WORD_PATTERN.findall(name))
            if word not in LAYOUT_WORDS
        ]
        if parts and MODIFIER_WORDS.isdisjoint(parts):
            words.update(parts)
            head_words.update([] if parts[0] == "content" else parts[-1:])
    return words, head_words


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
