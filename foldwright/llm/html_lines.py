"""Extract the visible text of an HTML page as one line per block, with flags derived from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# Bit flags for a line's context. FURNITURE is boilerplate. PROSE is a paragraph, heading or similar with non-link text.
FURNITURE, PROSE, MAIN, ARTICLE, _HIDDEN, _LINK = (1 << bit for bit in range(6))

# Categories of HTML elements and ARIA roles.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_LAYOUT_TAGS = frozenset(
    "address article body center details div dl fieldset figure header hgroup hr html legend main ol section summary "
    "table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _LAYOUT_TAGS
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {"p": _BLOCK_TAGS, "li": {"li"}, "tr": {"tr"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
)
# Class names and ids commonly used for boilerplate, with an optional location prefix such as "site" or "top".
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|bottom|left|right|global|user|reader|post|article)[-_]?)?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav|navbar|navigation|newsletter"
    r"|notice|pagination|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
_HEADER_NAME_PATTERN = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|global)[-_]?)?(?:header|masthead)(?:$|\s)",
    re.IGNORECASE,
)
# Python rejects integer strings with thousands of digits. Eight digits are enough to detect an out-of-range code point.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_text_lines(html: str) -> tuple[list[str], list[int]]:
    """Return a page's non-empty lines in order, with entities decoded and whitespace collapsed, and their flags.

    Malformed markup is parsed on a best-effort basis. If the page has an ``<article>``, or failing that a ``<main>``,
    all lines outside it are also flagged as boilerplate (``FURNITURE``).
    """
    parser = _LineParser()
    parser.feed(
        _OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")).replace(
            "<!-->", "<!---->"
        )
    )
    # If the page is truncated inside a tag or comment, close() would emit that fragment as text.
    if not re.match("<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_line()
    content = parser.declared & ARTICLE or parser.declared & MAIN
    return parser.lines, [
        flags | FURNITURE if content and not flags & content else flags
        for flags in parser.marks
    ]


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[str] = []
        self.marks: list[int] = []
        self.declared = 0
        # Stack of open elements, as (tag, flags for its content, innermost block tag).
        self._open = [("", 0, "")]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._line_mark = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_line()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][2], ()):
            self.handle_endtag(self._open[-1][2])
        if tag in _VOID_TAGS:
            return
        _, parent_flags, block_tag = self._open[-1]
        flags = _element_flags(
            tag, {name: value or "" for name, value in attrs}, parent_flags
        )
        if not flags & (FURNITURE | _HIDDEN):
            self.declared |= flags
        self._open.append((tag, flags, tag if tag in _BLOCK_TAGS else block_tag))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_line()
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        flags = self._open[-1][1]
        if flags & _HIDDEN:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._line_mark |= (
                flags & ~PROSE if flags & _LINK and not flags & ARTICLE else flags
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![`` up to the next ``>``, as browsers do. Some versions of the base class raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if self._pieces and (line := " ".join("".join(self._pieces).split())):
            self.lines.append(line)
            self.marks.append(self._line_mark)
        self._pieces, self._line_mark = [], 0


def _element_flags(tag: str, attributes: dict[str, str], parent_flags: int) -> int:
    """Compute the flags for an element's content from its tag, its attributes and its parent's flags."""
    role = attributes.get("role", "").lower()
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    ):
        return parent_flags | _HIDDEN
    if tag in ("html", "body"):
        return parent_flags
    if "main" in (tag, role):
        # Clear the boilerplate flag: some sites wrap the whole page in a form or in a block named after its sidebar.
        return parent_flags & ~FURNITURE | MAIN
    names = (
        f"{attributes.get('class', '')} {attributes.get('id', '')}"
        if attributes
        else ""
    )
    # Inside an article, a header holds the title and a nested article is a reader comment.
    is_non_content = (
        tag == "article"
        if parent_flags & ARTICLE
        else tag == "header" or _HEADER_NAME_PATTERN.search(names)
    )
    if (
        is_non_content
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or _BOILERPLATE_NAME_PATTERN.search(names)
    ):
        # Inline boilerplate is dropped from its line.
        return parent_flags | (FURNITURE if tag in _BLOCK_TAGS else _HIDDEN)
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return parent_flags | ARTICLE
    return parent_flags | (PROSE if tag in _PROSE_TAGS else _LINK if tag == "a" else 0)
