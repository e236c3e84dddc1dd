"""Infer a site's template as a union-free regular expression (wrapper induction).

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). The first page is the initial wrapper,
and each subsequent page is aligned with it. Differing texts become a slot, consecutive repeats
become a repeated group, and terms found on only one side become optional. Slots store the texts
aligned with them, so inferring a wrapper also applies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from typing import NamedTuple

from rotorwatch.llm.html_tokens import CLOSE, LINK_TEXT, OPEN

SLOT = "#text"
PAGE = "#page"
GROUP = "("
# Maximum number of elements in a repeating unit, such as a term and its definition in a glossary.
MAX_PERIOD = 4


class Block(NamedTuple):
    """A block of text and its position in the page's token stream."""

    position: int
    text: str
    is_link: bool


@dataclass(eq=False, slots=True)
class Term:
    """A text slot, an element or a group of elements.

    `blocks` has an entry for each page containing this slot or element. Element entries are empty.
    """

    label: str
    children: list[Term] = field(default_factory=list)
    blocks: dict[int, list[Block]] = field(default_factory=dict)
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        """Format the expression, with `?`, `+` and `*` for optional, repeated or both."""
        inner = "".join(map(str, self.children))
        if self.label == SLOT:
            inner = SLOT
        elif self.label != PAGE and not self.is_group():
            inner = f"<{self.label.rstrip('.!')}>{inner}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner

    def tag(self) -> str:
        """Return the label without the element's name suffix."""
        return self.label.partition(".")[0]

    def is_group(self) -> bool:
        """Return whether the term only groups children that repeat together."""
        return self.label.startswith(GROUP)

    def absorb(self, other: Term) -> Term:
        """Merge a term with the same label into this one, generalising it to match both."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        for page, blocks in other.blocks.items():
            self.blocks.setdefault(page, []).extend(blocks)
        if self.children or other.children:
            self.children = _unify(self.children, other.children)
        return self


def infer_wrapper(pages: Iterable[Sequence[str]]) -> Term:
    """Infer a wrapper that matches all the token streams. Pages are numbered in input order."""
    parsed = (_parse_page(tokens, page) for page, tokens in enumerate(pages))
    wrapper = next(parsed, Term(PAGE))
    for term in parsed:
        wrapper.absorb(term)
    return wrapper


def _parse_page(tokens: Sequence[str], page: int) -> Term:
    """Parse a single page's tokens into a wrapper."""
    stack = [Term(PAGE)]
    for position, token in enumerate(tokens):
        if token == CLOSE:
            element = stack.pop()
            element.children = _collapse_repeats(element.children)
            stack[-1].children.append(element)
        elif token[0] == OPEN:
            stack.append(Term(token[1:], blocks={page: []}))
        else:
            block = Block(position, token[1:], token[0] == LINK_TEXT)
            stack[-1].children.append(Term(SLOT, blocks={page: [block]}))
    return Term(PAGE, _collapse_repeats(stack[0].children))


def _label(term: Term) -> str:
    return term.label


def _shape_key(term: Term) -> str:
    """Return a key that distinguishes elements with the same label by their first child."""
    return f"{term.label} {term.children[0].label}" if term.children else term.label


def _group(terms: list[Term]) -> Term:
    return (
        terms[0]
        if len(terms) == 1
        else Term(GROUP + " ".join(map(_label, terms)), terms)
    )


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repeats into repeated terms, shortest period first."""
    for period in range(1, MAX_PERIOD + 1):
        if len(terms) < 2 * period:
            break
        shapes = list(map(_shape_key, terms))
        collapsed = []
        start = 0
        while start < len(terms):
            run = shapes[start : start + period]
            end = start + period
            if shapes[end : end + period] != run:
                collapsed.append(terms[start])
                start += 1
                continue
            group = _group(terms[start:end])
            while shapes[end : end + period] == run:
                group.absorb(_group(terms[end : end + period]))
                end += period
            group.repeated = True
            collapsed.append(group)
            start = end
        terms = collapsed
    return terms


def _unify(left: list[Term], right: list[Term]) -> list[Term]:
    """Merge two term sequences into one that matches both."""
    if list(map(_label, left)) == list(map(_label, right)):
        return list(map(Term.absorb, left, right))
    return _align(
        _group_matching_runs(left, right),
        _group_matching_runs(right, left),
        (_shape_key, _label),
    )


def _group_matching_runs(terms: list[Term], others: list[Term]) -> list[Term]:
    """Group any run that occurs once in `terms` but is a repeated group in `others`."""
    for run in sorted(
        {tuple(map(_label, term.children)) for term in others if term.is_group()}
    ):
        grouped, start = [], 0
        while start < len(terms):
            size = (
                len(run)
                if tuple(map(_label, terms[start : start + len(run)])) == run
                else 1
            )
            grouped.append(_group(terms[start : start + size]))
            start += size
        terms = grouped
    return terms


def _align(
    left: list[Term], right: list[Term], keys: Sequence[Callable[[Term], str]]
) -> list[Term]:
    """Align terms by the first key and gaps by the next; mark unmatched terms as optional."""
    if not (left and right and keys):
        for term in left + right:
            term.optional = True
        return left + right
    matcher = SequenceMatcher(None, list(map(keys[0], left)), list(map(keys[0], right)))
    aligned: list[Term] = []
    for opcode, left_start, left_stop, right_start, right_stop in matcher.get_opcodes():
        pair = left[left_start:left_stop], right[right_start:right_stop]
        aligned += (
            map(Term.absorb, *pair) if opcode == "equal" else _align(*pair, keys[1:])
        )
    return aligned
