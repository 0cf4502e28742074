"""Wrapper induction: infer a site's page template as a union-free regular expression over HTML tokens.

The wrapper is initialised from the first page, and each later page is aligned with it (Crescenzi, Mecca and Merialdo,
VLDB 2001). Text mismatches become text slots. On a tag mismatch, a consecutively repeated subsequence becomes a
repeated group, and any terms still unmatched become optional.
"""

from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from typing import NamedTuple

from pitchlog.llm.html_tokens import CLOSE, LINK_TEXT, OPEN
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

TEXT_SLOT = "#text"
MAX_REPEAT_UNIT_LENGTH = 4


class Block(NamedTuple):
    page: int
    place: int
    text: str
    is_link: bool


class Term:
    """A wrapper tree node: an element with child ``parts``, a slot with matched text ``blocks``, or a repeated group.

    A group's label is the tuple of its parts' labels.
    """

    def __init__(
        self,
        label: str | tuple,
        parts: Iterable["Term"] = (),
        blocks: Iterable[Block] = (),
    ):
        self.label = label
        self.parts = list(parts)
        self.blocks = list(blocks)
        self.optional = False

    @property
    def repeated(self) -> bool:
        return isinstance(self.label, tuple)

    def walk(self) -> Iterator["Term"]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.parts)

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        if self.repeated:
            return f"({inner}){'*' if self.optional else '+'}"
        if self.label == TEXT_SLOT:
            texts = {block.text for block in self.blocks}
            inner = texts.pop() if len(texts) == 1 else TEXT_SLOT
        elif self.label:
            inner = f"<{self.label}>{inner}</>"
        return f"({inner})?" if self.optional else inner


def _parse_tokens(page: int, tokens: Sequence[str]) -> Term:
    stack = [Term("")]
    for position, token in enumerate(tokens):
        if token == CLOSE:
            stack.pop()
        elif token[0] == OPEN:
            stack[-1].parts.append(element := Term(token[1:]))
            stack.append(element)
        else:
            stack[-1].parts.append(
                Term(
                    TEXT_SLOT,
                    blocks=[Block(page, position, token[1:], token[0] == LINK_TEXT)],
                )
            )
    return stack[0]


def _labels(terms: Sequence[Term]) -> tuple:
    return tuple(term.label for term in terms)


def _count_occurrences(labels: tuple, unit: tuple) -> int:
    return sum(
        labels[start : start + len(unit)] == unit for start in range(len(labels))
    )


def _find_repeat_unit(own: tuple, other: tuple) -> tuple | None:
    """Find the shortest run of labels whose repetition explains a mismatch between two sequences."""
    combined = (*own, None, *other)
    for group in sorted(
        dict.fromkeys(label for label in combined if isinstance(label, tuple)), key=len
    ):
        if _count_occurrences(combined, group) or _count_occurrences(
            combined, (group, group)
        ):
            return group
    for size in range(1, MAX_REPEAT_UNIT_LENGTH + 1):
        windows = [
            combined[start : start + size] for start in range(len(combined) - size + 1)
        ]
        for unit in dict.fromkeys(
            unit
            for unit, next_unit in zip(windows, windows[size:])
            if unit == next_unit
        ):
            if _count_occurrences(own, unit) != _count_occurrences(other, unit):
                return unit
    return None


def _collapse_repeats(terms: list[Term], unit: tuple) -> list[Term]:
    """Replace each run of consecutive ``unit`` occurrences with one repeated group."""
    collapsed, start, labels = [], 0, _labels(terms)
    while start < len(terms):
        is_match = labels[start : start + len(unit)] == unit
        term = (
            Term(unit, terms[start : start + len(unit)]) if is_match else terms[start]
        )
        start += len(unit) if is_match else 1
        if collapsed and collapsed[-1].label == term.label == unit:
            _merge_terms(collapsed[-1], term)
        else:
            collapsed.append(term)
    return collapsed


def _align_terms(own: list[Term], other: list[Term]) -> list[Term]:
    while _labels(own) != _labels(other):
        if not (unit := _find_repeat_unit(_labels(own), _labels(other))):
            return _align_with_optionals(own, other)
        own = _collapse_repeats(own, unit)
        other = _collapse_repeats(other, unit)
    return list(map(_merge_terms, own, other))


def _align_with_optionals(own: list[Term], other: list[Term]) -> list[Term]:
    aligned = []
    for opcode, *bounds in SequenceMatcher(
        None, _labels(own), _labels(other)
    ).get_opcodes():
        own_span = own[slice(*bounds[:2])]
        other_span = other[slice(*bounds[2:])]
        if opcode == "equal":
            aligned += map(_merge_terms, own_span, other_span)
            continue
        for term in own_span + other_span:
            term.optional = True
            aligned.append(term)
    return aligned


def _merge_terms(own: Term, other: Term) -> Term:
    """Generalise ``own`` in place so that it also matches ``other``, which must have the same label."""
    own.blocks += other.blocks
    own.optional |= other.optional
    if own.parts or other.parts:
        own.parts = _align_terms(own.parts, other.parts)
    return own


def infer_wrapper(pages: Iterable[Sequence[str]]) -> Term:
    """Infer a wrapper that matches one or more token streams. Its slots hold the text blocks from all pages."""
    return reduce(
        _merge_terms, (_parse_tokens(page, tokens) for page, tokens in enumerate(pages))
    )
