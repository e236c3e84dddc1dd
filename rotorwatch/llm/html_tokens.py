"""Tokenize an HTML page into a balanced stream of block elements and text blocks.

Each token is a single-line string whose first character is its type. Inline markup and hidden
content are stripped, omitted optional end tags are inserted, and unmatched end tags are dropped.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

# OPEN is followed by a label such as `div.story`; TEXT and LINK_TEXT are followed by their text.
OPEN, CLOSE, TEXT, LINK_TEXT = "<", ">", "T", "L"
# Label suffix for elements whose markup identifies them as boilerplate.
BOILERPLATE_MARKER = "!"
# Deeper elements still break the text into blocks, but add no nesting.
MAX_DEPTH = 80

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BLOCK_TAGS = (
    HEADINGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address article blockquote caption center dd details div dl dt fieldset figcaption figure "
        "header hgroup legend li main ol p pre section summary table td th tr ul".split()
    )
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_TAGS_WITHOUT_CONTENT = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
# Keywords in a class, id or role that indicate adverts, boilerplate and main content, respectively.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts promo sponsor "
    "sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer disqus foot footer gdpr login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup recommended related replies reply "
    "search share sharing sidebar signup social subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article entry post story".split())
# The keywords above plus generic layout words, none of which describe the page's topic.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box container content form left links list main page panel "
    "posts reader right section site slot stories thread top user wrap wrapper".split()
).union(_BOILERPLATE_WORDS, _CONTENT_WORDS)
# Names with these prefixes describe the page or its topic, not the element.
_MODIFIER_PREFIX_PATTERN = re.compile(r"(?:has|with|no|is|tag|category)[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references with thousands of digits exceed Python's integer parsing limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def tokenize(html: str) -> list[str]:
    """Tokenize an HTML string, tolerating malformed markup."""
    tokenizer = _HtmlTokenizer()
    tokenizer.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    return tokenizer.finish()


class _HtmlTokenizer(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._tokens: list[str] = []
        # For each open element: its tag, whether it has a token, and whether it hides its content.
        self._stack: list[tuple[str, bool, bool]] = []
        self._open = Counter()
        self._hiding = 0
        # Stack depth of the outermost open content element.
        self._content_depth: int | None = None
        # Tag and type of the currently open link or inline boilerplate element.
        self._inline_tag: str | None = None
        self._inline_kind = TEXT
        self._pieces: list[str] = []
        self._inline_chars = Counter()

    def finish(self) -> list[str]:
        self.close()
        while self._stack:
            self._pop()
        self._end_block()
        return self._tokens

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _TAGS_WITHOUT_CONTENT:
            return
        if tag in ("br", "hr"):
            self._end_block()
            return
        attr_map = {name: value or "" for name, value in attrs}
        element_id = (
            None if self._is_anchor(tag, attr_map.get("id")) else attr_map.get("id")
        )
        name, words = _parse_element_names(
            attr_map.get("class"),
            element_id,
            attr_map.get("role"),
            _get_semantic_label(tag, attr_map),
        )
        is_boilerplate = not _BOILERPLATE_WORDS.isdisjoint(words)
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while self._stack and (
                self._stack[-1][0] == "p" or self._stack[-1][0] in tags_to_close
            ):
                self._pop()
        if (
            tag in _HIDDEN_TAGS
            or "hidden" in attr_map
            or _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        ):
            self._push(tag, None, hides=True)
        elif tag in _BLOCK_TAGS or (is_boilerplate and "-" in tag):
            self._end_block()
            effective_tag = (
                attr_map["role"] if attr_map.get("role") in ("main", "article") else tag
            )
            is_content = effective_tag in (
                "main",
                "article",
            ) or not _CONTENT_WORDS.isdisjoint(words)
            if is_content and self._content_depth is None:
                self._content_depth = len(self._stack)
            is_header = "header" in (tag, name.removeprefix("site-"))
            is_site_header = is_header and self._content_depth is None
            marker = (
                BOILERPLATE_MARKER
                if is_boilerplate or is_site_header or tag in _BOILERPLATE_TAGS
                else ""
            )
            self._push(tag, f"{effective_tag}.{name}{marker}", hides=False)
        elif (self._hiding and self._open[tag]) or not _ADVERT_WORDS.isdisjoint(words):
            self._push(tag, None, hides=True)
        elif is_boilerplate and not self._open["pre"]:
            self._inline_tag, self._inline_kind = tag, BOILERPLATE_MARKER
        elif tag == "a" and "href" in attr_map and not self._inline_tag:
            self._inline_tag, self._inline_kind = tag, LINK_TEXT

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag == self._inline_tag:
            self._inline_tag = None
        elif tag in ("p", "br"):
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._pieces.append(data)
            if self._inline_tag:
                self._inline_chars[self._inline_kind] += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...]>` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def _is_anchor(self, tag: str, element_id: str | None) -> bool:
        """Return whether an id is a topic anchor, such as `binary-search`, not a layout name."""
        can_be_anchor = tag in HEADINGS or (
            tag == "section" and self._content_depth is not None
        )
        return (
            can_be_anchor and not _parse_element_names(element_id)[1] <= _LAYOUT_WORDS
        )

    def _push(self, tag: str, label: str | None, hides: bool) -> None:
        has_token = bool(label) and not self._hiding and len(self._stack) < MAX_DEPTH
        if has_token:
            self._tokens.append(OPEN + label)
        self._stack.append((tag, has_token, hides))
        self._open[tag] += 1
        self._hiding += hides

    def _pop(self) -> str:
        tag, has_token, hides = self._stack.pop()
        if not self._hiding:
            self._end_block()
            self._inline_tag = None
        if self._content_depth == len(self._stack):
            self._content_depth = None
        if has_token:
            self._tokens.append(CLOSE)
        self._open[tag] -= 1
        self._hiding -= hides
        return tag

    def _end_block(self) -> None:
        if self._pieces and not self._hiding:
            text = " ".join("".join(self._pieces).split())
            if text and 2 * self._inline_chars[BOILERPLATE_MARKER] <= len(text):
                token_type = (
                    LINK_TEXT if 2 * self._inline_chars[LINK_TEXT] > len(text) else TEXT
                )
                self._tokens.append(token_type + text)
            self._pieces.clear()
            self._inline_chars.clear()


def _get_semantic_label(tag: str, attributes: dict[str, str]) -> str | None:
    """Return a custom element's tag, or a one-word `aria-label` (longer ones may be headlines)."""
    label = attributes.get("aria-label", "")
    return tag if "-" in tag else label if label.isalpha() else None


@lru_cache(maxsize=4096)
def _parse_element_names(*attributes: str | None) -> tuple[str, frozenset[str]]:
    """Return an element's first name, normalized, and the set of words in all of its names.

    Digits are stripped because they vary between pages.
    """
    names = " ".join(filter(None, attributes)).split()
    words = [
        [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        for name in names
        if not _MODIFIER_PREFIX_PATTERN.match(name)
        and not re.search(r"[0-9][A-Za-z]", name)
    ]
    return "-".join(words[0]) if words else "", frozenset().union(*words)
