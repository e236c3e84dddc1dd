"""Extract each page's main content by selecting the wrapper slots that hold its article.

The wrapper provides cross-page signals: which texts recur and so belong to the template, which
slots hold links, and where the site puts long, page-specific text. Even a one-word article is found
because it occupies the same position as the site's other articles. Markup hints such as `<nav>` or
`class="advert"` exclude slots that vary between pages but are not article content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from rotorwatch.llm.html_tokens import BOILERPLATE_MARKER, HEADINGS
from rotorwatch.llm.wrappers import PAGE, SLOT, Block, Term

# A text is recurring if it appears in its slot on at least this many pages and this share of the
# slot's pages. It is template text if it also appears on that share of all pages. Pages with the
# same article count once.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.8
# Articles may share paragraphs, so text in a repeated slot is recurring only if it appears on all
# of the slot's pages, and on at least this many.
REPEATED_TEMPLATE_PAGES = 8
# Score multipliers for ranking siblings, applied when a node contains an `<article>` or `<main>`,
# contains the headline, or is a list of records such as comments or teasers.
MARKED_FACTOR = 10.0
HEADLINE_FACTOR = 3.0
RECORDS_FACTOR = 0.25
# Lets an empty article element outscore a few unrelated words.
CONTENT_MARKUP_BONUS = 30

_BODY_TAGS = frozenset({SLOT, "p", "pre", "blockquote", "ul", "ol", "dl", "figure"})
_PROSE_TAGS = HEADINGS | _BODY_TAGS
# Within an article, these are treated as a unit, even if a cell or item contains only a link.
_COMPOUND_TAGS = frozenset("blockquote dd dl figure li ol p table td tr ul".split())
_CAPTION_TAGS = HEADINGS | {"th", "dt", "caption"}
# Titles that identify a container as an advert or a comment section.
_ADVERT_TITLE_PATTERN = re.compile(
    r"(?i)advert(?:isement)?|sponsored(?: content| links)?|anzeige|publicidad|publicité"
)
_COMMENTS_TITLE_PATTERN = re.compile(
    r"(?i)(?:\d+ |readers?'? |leave an? )?"
    r"(?:comments?|repl(?:y|ies)|kommentare?|comentarios?|commentaires?)(?: \(\d+\))?:?"
)


def extract_articles(wrapper: Term, n_pages: int) -> list[str]:
    """Return the article text of each page the wrapper was inferred from, one block per line."""
    root = _build_scored_tree(wrapper, _compute_article_stats(wrapper, n_pages))
    articles = []
    for page in range(n_pages):
        blocks = _extract_article_blocks(root, page)
        # If a site has only duplicates of one article, the whole article looks like template text.
        if not all(block.text in slot.recurring for block, slot in blocks):
            blocks = [
                (block, slot)
                for block, slot in blocks
                if block.text not in slot.template
            ]
        articles.append("\n".join(block.text for block, _ in blocks))
    return articles


class _ArticleStats(NamedTuple):
    """Each page's article id, and the minimum article counts for recurring and template text."""

    articles: Sequence[int]
    least_recurring: float
    least_template: float


def _compute_article_stats(wrapper: Term, n_pages: int) -> _ArticleStats:
    """Detect duplicate articles in a first pass, where text is recurring only if on most pages.

    If a site has enough distinct headlines, they are the deduplication key, which also catches
    near-duplicates. Otherwise the key is the main headings plus the extracted article text.
    """
    min_pages = TEMPLATE_SHARE * n_pages
    root = _build_scored_tree(
        wrapper, _ArticleStats(range(n_pages), min_pages, min_pages)
    )

    def get_headings(page: int, *tags: str) -> tuple[str, ...]:
        return tuple(
            block.text for block, slot in root.blocks(page) if slot.parent_tag in tags
        )

    def get_content_key(page: int) -> tuple[str, ...]:
        return get_headings(page, "h1", "h2") + tuple(
            b.text for b, _ in _extract_article_blocks(root, page)
        )

    headlines = [get_headings(page, "h1") for page in range(n_pages)]
    use_headlines = len(set(filter(None, headlines))) >= TEMPLATE_PAGES
    keys = [
        headline if headline and use_headlines else get_content_key(page)
        for page, headline in enumerate(headlines)
    ]
    id_by_key = {key: article_id for article_id, key in enumerate(keys)}
    return _ArticleStats(
        [id_by_key[key] for key in keys], 0, TEMPLATE_SHARE * sum(map(bool, id_by_key))
    )


def _build_scored_tree(wrapper: Term, stats: _ArticleStats) -> _ContentNode:
    root = _ContentNode(wrapper, stats, PAGE, within_repeat=False)
    root.weigh(root)
    return root


def _extract_article_blocks(
    root: _ContentNode, page: int
) -> list[tuple[Block, _ContentNode]]:
    blocks = sorted(pair for node in root.article(page) for pair in node.blocks(page))
    return _remove_boilerplate_links(blocks)


class _ContentNode:
    """A wrapper element or slot, with statistics aggregated across all pages."""

    def __init__(
        self,
        term: Term,
        stats: _ArticleStats,
        parent_tag: str,
        within_repeat: bool,
        grouped: bool = False,
    ):
        self.term = term
        self.tag = term.tag()
        self.parent_tag = parent_tag
        self.repeated = term.repeated or grouped
        within_repeat |= self.repeated
        self.children = [
            _ContentNode(child, stats, self.tag, within_repeat, in_group)
            for child, in_group in _iter_child_terms(term)
        ]
        self.pages = set(term.blocks).union(*(child.pages for child in self.children))
        self.recurring = (
            _find_recurring_texts(term, stats, within_repeat)
            if self.tag == SLOT
            else {}
        )
        sitewide_texts = {
            text for text, n in self.recurring.items() if n >= stats.least_template
        }
        self.template = set() if parent_tag in _CAPTION_TAGS else sitewide_texts
        blocks = [
            block for page_blocks in term.blocks.values() for block in page_blocks
        ]
        texts = (block.text for block in blocks if not block.is_link)
        self.chars = sum(len(text) for text in texts if text not in self.recurring)
        link_flags = [block.is_link for block in blocks] + [
            child.is_links for child in self.children
        ]
        self.is_links = (
            self.tag not in HEADINGS and bool(link_flags) and all(link_flags)
        )
        self.all_chars = self.chars + sum(child.all_chars for child in self.children)
        self.all_tags = {self.tag}.union(*(child.all_tags for child in self.children))
        self.is_furniture = (
            term.label.endswith(BOILERPLATE_MARKER) or self._is_titled_as_furniture()
        )
        self.holds_furniture = any(
            c.is_furniture or c.holds_furniture for c in self.children
        )
        content_tag_sets = (
            child.plain_tags for child in self.children if not child.is_furniture
        )
        self.plain_tags = {self.tag}.union(*content_tag_sets)
        # Whether there is page-specific text outside headings, boilerplate and nested articles.
        self.has_body = bool(self.chars) or any(
            child.has_body
            for child in self.children
            if not (
                child.is_furniture or child.tag in HEADINGS or child.tag == "article"
            )
        )
        self.is_marked = self.has_headline = self.has_paragraphs = self.has_flow = False
        self.is_emptied = self.stands_alone = False

    def weigh(self, root: _ContentNode, in_article: bool = False) -> None:
        """Prune boilerplate from this subtree and total the remaining page-specific text length.

        An element that holds the headline and most of the text is kept as the article's container,
        even if marked as boilerplate. An article nested in another's body is treated as a comment
        or teaser.
        """
        in_article |= self.tag == "article" and self.has_body
        n_children = len(self.children)
        self.children = [
            child
            for child in self.children
            if not (child.is_furniture or (in_article and child.tag == "article"))
            or child._frames(root)
        ]
        is_compound = self.tag in HEADINGS or (
            in_article and self.tag in _COMPOUND_TAGS
        )
        should_filter_links = self.tag == PAGE or not (self.is_links or is_compound)
        for child in self.children:
            child.stands_alone = child.is_links and (
                should_filter_links or self.stands_alone
            )
            child.weigh(root, in_article)
        if should_filter_links:
            self.children = _remove_menus(self.children)
        only_headings = all(child.tag in HEADINGS - {"h1"} for child in self.children)
        self.is_emptied = only_headings and len(self.children) < n_children
        self._add_up()

    def article(self, page: int) -> list[_ContentNode]:
        """Return the nodes in this subtree that form a page's article, starting at its headline."""
        nodes = [child for child in self.children if page in child.pages]
        if not nodes or self.tag == "article":
            return nodes
        body = _select_body_node(nodes)
        has_prose = any(
            n.chars and n.tag in _PROSE_TAGS - {"h1"} for n in nodes if n is not body
        )
        is_running_text = (
            body.tag in _PROSE_TAGS
            or body.repeated
            or (has_prose and not body.has_headline)
        )
        if is_running_text and not body.is_marked:
            return [self]
        body_indices = [i for i, node in enumerate(nodes) if node._belongs_with(body)]
        first, last = body_indices[0], body_indices[-1]
        body_nodes = body.article(page) if first == last else nodes[first : last + 1]
        if any(node.has_headline for node in nodes[first : last + 1]):
            return body_nodes
        if body.is_marked:
            return [
                headline for node in nodes[:first] for headline in node._headlines(page)
            ][-1:] + body_nodes
        headline_indices = [i for i in range(first) if nodes[i].has_headline]
        return nodes[max(headline_indices, default=first) : first] + body_nodes

    def blocks(self, page: int) -> Iterator[tuple[Block, _ContentNode]]:
        """Yield a page's (block, slot) pairs from this subtree."""
        for block in self.term.blocks.get(page, ()):
            yield block, self
        for child in self.children:
            if page in child.pages:
                yield from child.blocks(page)

    def _add_up(self) -> None:
        children = self.children
        self.chars += sum(child.chars for child in children)
        if self.repeated and len(children) > 1 and self.tag != "section":
            self.chars *= RECORDS_FACTOR
        elif self.chars:
            self.has_paragraphs = self.tag == "p" or any(
                c.has_paragraphs for c in children
            )
            self.has_flow = (self.tag == "p" and self.repeated) or any(
                c.has_flow for c in children
            )
        self.is_marked = self.tag in ("article", "main") or any(
            c.is_marked for c in children
        )
        is_headline = self.tag == "h1" and any(not c.recurring for c in children)
        self.has_headline = is_headline or any(child.has_headline for child in children)

    def _belongs_with(self, body: _ContentNode) -> bool:
        """Return whether this node is `body`, or a continuation of it with the same label."""
        is_named = self.term.label != f"{self.tag}."
        can_continue_body = self.tag == "section" or (
            is_named and not body.has_headline
        )
        matches_body = self.term.label == body.term.label and self.has_paragraphs
        return self is body or (
            can_continue_body and matches_body and not body.is_marked
        )

    def _frames(self, root: _ContentNode) -> bool:
        """Return whether this node is a container for the main article.

        Any heading counts as the headline if the node encloses the page's boilerplate and prose.
        """
        is_whole_page = self.holds_furniture and not root.plain_tags & {
            "article",
            "main",
            "p",
        }
        has_headline = not self.all_tags.isdisjoint(
            HEADINGS if is_whole_page else {"h1"}
        )
        has_article = (
            has_headline
            and "p" in self.all_tags
            and 2 * self.all_chars > root.all_chars
        )
        return has_article or "main" in self.all_tags

    def _is_titled_as_furniture(self) -> bool:
        """Return whether this container starts with an advert or comments title on every page.

        If consecutive paragraphs follow the title, it is treated as an article section instead.
        """
        is_container = self.tag in ("div", "section") and not self.all_tags & {
            "h1",
            "main",
        }
        if not (is_container and self.children):
            return False
        title, *rest = self.children
        if title.tag in HEADINGS and len(title.children) == 1:
            (title,) = title.children
        title_texts = [
            block.text for blocks in title.term.blocks.values() for block in blocks
        ]
        paragraphs = [node for node in rest if node.tag in ("p", "pre")]
        if not title_texts or any(node.repeated for node in paragraphs):
            return False
        if all(map(_ADVERT_TITLE_PATTERN.fullmatch, title_texts)):
            return len(rest) < 3 and "article" not in self.all_tags
        return not paragraphs and all(
            map(_COMMENTS_TITLE_PATTERN.fullmatch, title_texts)
        )

    def _merit(self) -> float:
        score = self.chars / len(self.pages)
        if self.is_marked:
            score = (score + CONTENT_MARKUP_BONUS) * MARKED_FACTOR
        is_article = self.has_headline and not self.all_tags.isdisjoint(
            _PROSE_TAGS - {SLOT, "h1"}
        )
        return score * HEADLINE_FACTOR if is_article else score

    def _headlines(self, page: int) -> Iterator[_ContentNode]:
        if self.has_headline and page in self.pages:
            if self.tag == "h1":
                yield self
            else:
                for child in self.children:
                    yield from child._headlines(page)


def _remove_menus(nodes: list[_ContentNode]) -> list[_ContentNode]:
    """Drop link-only nodes, and headings after the prose whose content has been pruned.

    A paragraph, list or table of links next to prose is deferred to `_remove_boilerplate_links`.
    """
    prose_indices = [
        i for i, node in enumerate(nodes) if node.chars and node.tag in _BODY_TAGS
    ]

    def should_keep(i: int, node: _ContentNode) -> bool:
        if node.is_links:
            return bool(prose_indices) and (
                node.tag in _BODY_TAGS or node.tag == "table"
            )
        return not (node.is_emptied and prose_indices and prose_indices[-1] < i)

    return [node for i, node in enumerate(nodes) if should_keep(i, node)]


def _remove_boilerplate_links(
    blocks: list[tuple[Block, _ContentNode]],
) -> list[tuple[Block, _ContentNode]]:
    """Drop standalone links unless they are between prose blocks or in a paragraph after them."""
    prose_positions = [
        b.position
        for b, slot in blocks
        if not (slot.is_links or slot.parent_tag in HEADINGS)
    ]

    def is_article_link(block: Block, slot: _ContentNode) -> bool:
        follows_prose = bool(prose_positions) and prose_positions[0] < block.position
        return follows_prose and (
            slot.parent_tag == "p" or block.position < prose_positions[-1]
        )

    return [
        (block, slot)
        for block, slot in blocks
        if not slot.stands_alone or is_article_link(block, slot)
    ]


def _select_body_node(nodes: list[_ContentNode]) -> _ContentNode:
    """Return the top-scoring node, or a longer body after it if it is only a headline and lead."""
    best = max(nodes, key=_ContentNode._merit)
    if best.has_flow or best.is_marked or not best.has_headline:
        return best
    next_siblings = nodes[nodes.index(best) + 1 :]
    return next(
        (node for node in next_siblings if node.has_flow and node.chars > best.chars),
        best,
    )


def _iter_child_terms(term: Term) -> Iterator[tuple[Term, bool]]:
    """Yield (child, in_group) for a term's direct elements and slots, flattening repeated groups."""
    for child in term.children:
        if child.is_group():
            yield from ((member, True) for member, _ in _iter_child_terms(child))
        else:
            yield child, False


def _find_recurring_texts(
    slot: Term, stats: _ArticleStats, is_repeated: bool
) -> dict[str, int]:
    """Map each recurring text in a slot to the number of articles that have it in that slot."""
    article_texts = {
        (stats.articles[page], b.text)
        for page, blocks in slot.blocks.items()
        for b in blocks
    }
    counts = Counter(text for _, text in article_texts)
    n_articles = len({article_id for article_id, _ in article_texts})
    if not is_repeated:
        min_count = max(
            TEMPLATE_PAGES, TEMPLATE_SHARE * n_articles, stats.least_recurring
        )
        return {text: count for text, count in counts.items() if count >= min_count}
    min_count = max(REPEATED_TEMPLATE_PAGES, n_articles, stats.least_recurring)
    recurring = {text: count for text, count in counts.items() if count >= min_count}
    # If most but not all paragraph text recurs, the pages are near-duplicates of one article.
    recurring_chars = sum(len(text) * min_count for text in recurring)
    total_chars = sum(len(text) * count for text, count in counts.items())
    return {} if total_chars / 2 < recurring_chars < total_chars else recurring
