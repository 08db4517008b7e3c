"""Parse an HTML page into text lines and classify each line based on its markup."""

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass
from html import unescape

# Line roles: boilerplate (FURNITURE), undecided until pages are diffed (OPEN), article text (PROSE).
FURNITURE, OPEN, PROSE = range(3)

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | set(
    "p li dt dd td th pre blockquote caption figcaption".split()
)
_ARTICLE_PART_TAGS = (_PROSE_TAGS - {"td"}) | {"section", "header", "hgroup"}
_BOILERPLATE_TAGS = set("nav aside footer form menu dialog search".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "html body main article section header hgroup div center ul ol dl table thead tbody tfoot tr"
        " figure address details summary fieldset legend br hr".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "title script style noscript template svg canvas iframe object audio video button select"
    " textarea".split()
)
# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Matches a comment, tag or declaration. Each may extend to the end of the input, which keeps
# parsing linear on malformed HTML, where the standard library's parser takes quadratic time.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !-- (?:-?>|.*?(?:-->|\Z))
           | (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
# These elements contain raw text up to their end tag, even if it looks like markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}|\Z") for tag in "script style title textarea".split()
}

# Keywords commonly found in class, id and role attributes.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar"
    " navigation menu breadcrumb breadcrumbs pagination pager masthead topbar footer contentinfo"
    " sidebar aside complementary widget related share sharing social comment comments replies"
    " cookie cookies consent gdpr notice alert dialog modal popup newsletter subscribe".split()
)
_ARTICLE_KEYWORDS = set("article post entry story content main".split())
_KEYWORD_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|[A-Z]?[a-z]+|[A-Z]+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A container with a headline and this many characters qualifies as an article regardless of page size.
_MIN_ARTICLE_CHARS = 500


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    block: "_Element | None" = None
    unseen: bool = False
    in_link: bool = False
    in_article: bool = False
    is_article: bool = False
    is_furniture: bool = False


class _ParsedPage:
    """A page's block elements in document order, and its text lines with their enclosing blocks."""

    def __init__(self, html: str):
        self.current = _Element("", None)
        self.current.block = self.current
        self.blocks = [self.current]
        self.lines = []
        self.title = ""
        self._open = Counter()
        self._parts = []
        self._linked = 0
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            closing, tag, attributes = markup.groups("")
            tag, pos = tag.lower(), markup.end()
            if tag and not closing:
                self._enter(tag, attributes)
            if closing or (attributes.endswith("/") and tag in _NON_CONTENT_TAGS):
                self._leave(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
                self.title = self.title or (
                    html[markup.end() : pos] if tag == "title" else ""
                )
        self._add_text(html[pos:])
        self._end_line()

    def _enter(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and (self.current.tag in _PROSE_TAGS or not self.current.unseen):
            self._end_line()
            while tag != "br" and self.current.block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self._leave(self.current.block.tag)
        if tag in _VOID_TAGS:
            return
        parent = self.current
        attrs = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        keywords = (
            _extract_element_keywords(tag, attrs)
            if attrs and tag not in ("html", "body")
            else set()
        )
        is_header = (tag == "header" or "header" in keywords) and not parent.in_article
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_header
            or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
        )
        is_article = tag in ("article", "main") or not keywords.isdisjoint(
            _ARTICLE_KEYWORDS
        )
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
        skip_text = (
            parent.unseen
            or is_hidden
            or tag in _NON_CONTENT_TAGS
            or (is_boilerplate and not is_block)
        )
        in_link = parent.in_link or "href" in attrs
        in_article = parent.in_article or is_article
        self.current = _Element(
            tag,
            parent,
            parent.block,
            skip_text,
            in_link,
            in_article,
            is_article,
            is_boilerplate,
        )
        self._open[tag] += 1
        if is_block:
            self.current.block = self.current
            self.blocks.append(self.current)

    def _leave(self, tag: str) -> None:
        while self._open[tag]:
            element = self.current
            if element.block is element and not element.unseen:
                self._end_line()
            self._open[element.tag] -= 1
            self.current = element.parent
            if element.tag == tag:
                break

    def _add_text(self, data: str) -> None:
        if not self.current.unseen:
            self._parts.append(
                unescape(
                    _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", data)
                )
            )
            self._linked += len(self._parts[-1].strip()) if self.current.in_link else 0

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(
                (text, self.current.block, 3 * self._linked > 2 * len(text))
            )
        self._parts, self._linked = [], 0


def read_lines(
    html: str, excluded_indices: Set[int] = frozenset()
) -> tuple[str, list[tuple[str, int]]]:
    """Return the page title and each visible line's text and role, skipping ``excluded_indices``."""
    page = _ParsedPage(html.removeprefix("\N{BYTE ORDER MARK}"))
    blocks = page.blocks
    lines = [line for i, line in enumerate(page.lines) if i not in excluded_indices]

    # An element containing a headline and most of the text is a layout wrapper, even if marked as boilerplate.
    char_counts, headline_counts = _compute_subtree_totals(blocks, lines)
    wrappers = {
        block
        for block in +headline_counts
        if _holds_majority_of_text(block, char_counts, blocks)
    }
    boilerplate = _with_descendants(
        blocks, {block for block in blocks if block.is_furniture} - wrappers
    )
    content_lines = [
        line for line in lines if line[1] not in boilerplate and not _is_menu(*line[1:])
    ]
    regions = _find_article_regions(blocks, content_lines)
    article_blocks = _with_descendants(blocks, regions)
    has_article_markup = all(block.is_article for block in regions)
    has_headline = any(
        block.tag == "h1" and block in article_blocks for _, block, _ in content_lines
    )

    def classify_line(block: _Element, is_link_dense: bool) -> int:
        if block in boilerplate or _is_menu(block, is_link_dense):
            return FURNITURE
        if block not in article_blocks:
            return OPEN if block.tag == "h1" and not has_headline else FURNITURE
        return PROSE if has_article_markup and block.tag in _PROSE_TAGS else OPEN

    return page.title, [
        (text, classify_line(block, is_link_dense))
        for text, block, is_link_dense in lines
    ]


def _extract_element_keywords(tag: str, attributes: dict[str, str]) -> set[str]:
    """Extract keywords from class, role and id. Heading ids are skipped because they repeat the text."""
    attr_names = ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    attr_text = " ".join(attributes.get(name, "") for name in attr_names)
    return {word.lower() for word in _KEYWORD_PATTERN.findall(attr_text)}


def _is_menu(block: _Element, is_link_dense: bool) -> bool:
    return is_link_dense and not (
        block.in_article and (block.tag == "p" or block.tag in _HEADING_TAGS)
    )


def _find_article_regions(blocks: list[_Element], content_lines: list) -> set[_Element]:
    """Return the elements containing the article, falling back to the page root."""
    char_counts, headline_counts = _compute_subtree_totals(blocks, content_lines)
    articles = {
        block for block in blocks if block.tag == "article" and char_counts[block]
    }
    if with_headline := {block for block in articles if headline_counts[block]}:
        return with_headline
    if 2 * sum(char_counts[block] for block in articles) > char_counts[blocks[0]]:
        return articles

    containers = [block for block in blocks if block.tag not in _ARTICLE_PART_TAGS]
    majority_blocks = [
        block
        for block in containers
        if _holds_majority_of_text(block, char_counts, blocks)
    ]
    candidates = [
        b for b in containers if b.tag == "main" or char_counts[b] >= _MIN_ARTICLE_CHARS
    ]
    with_headline = {
        block for block in (*majority_blocks, *candidates) if headline_counts[block]
    }
    if innermost := with_headline - _with_ancestors(blocks, with_headline):
        largest = max(
            (block for block in blocks if block in innermost), key=char_counts.get
        )
        enclosing = _with_ancestors(blocks, {largest}) | {largest}
        return {
            next(
                (b for b in reversed(containers) if b in enclosing and b.is_article),
                largest,
            )
        }
    return {next((block for block in majority_blocks if block.is_article), blocks[0])}


def _holds_majority_of_text(
    block: _Element, char_counts: Counter, blocks: list[_Element]
) -> bool:
    return 2 * char_counts[block] > char_counts[blocks[0]]


def _compute_subtree_totals(
    blocks: list[_Element], lines: list
) -> tuple[Counter, Counter]:
    """Count the characters and headlines in each block, including its descendants."""
    char_counts = Counter()
    headline_counts = Counter()
    for text, block, _ in lines:
        char_counts[block] += len(text)
        headline_counts[block] += block.tag == "h1"
    for block in blocks[:0:-1]:
        if block in char_counts:
            char_counts[block.parent.block] += char_counts[block]
            headline_counts[block.parent.block] += headline_counts[block]
    return char_counts, headline_counts


def _with_descendants(blocks: list[_Element], roots: set[_Element]) -> set[_Element]:
    subtree_blocks = set(roots)
    for block in blocks[1:]:
        if block.parent.block in subtree_blocks:
            subtree_blocks.add(block)
    return subtree_blocks


def _with_ancestors(
    blocks: list[_Element], start_blocks: set[_Element]
) -> set[_Element]:
    ancestors = set()
    for block in blocks[:0:-1]:
        if block in start_blocks or block in ancestors:
            ancestors.add(block.parent.block)
    return ancestors
