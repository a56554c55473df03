"""Wrapper induction: infer a union-free regular expression that matches all pages of a site.

A wrapper is a sequence of tags and text nodes that allows optional and repeated parts but no
alternation (Crescenzi, Mecca and Merialdo, "RoadRunner", 2001). It is initialised from one page
and aligned with each subsequent page. Mismatches generalise it:

* a text mismatch turns a constant into a variable slot,
* a part present on only one side becomes optional,
* a part that only matches an earlier position becomes a repeated group.

A page is itself a wrapper, so the same operation merges wrappers from different tasks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

from lossbook.llm.markup import CLOSE, BOILERPLATE_MARKER, OPEN, PROSE_TAGS, tokens

# Alignment costs. Matching two terms costs their distance, from 0 to slightly over 1.
INSERTION_COST = 0.9
NEW_REPEAT_COST = 0.4
KNOWN_REPEAT_COST = 0.3
# Containers within this distance may be repetitions of one another.
SIMILARITY_THRESHOLD = 0.5
# Up to this many layout containers with the same label stay distinct; more are treated as a list.
MAX_REPEAT_CANDIDATES = 6


class Term:
    """A wrapper tree node: either an element with child terms or a text node.

    ``repeated`` allows consecutive occurrences of a term. A run of terms ``joined`` to their
    predecessor forms a repeated group. ``count``, ``pages`` and ``chars`` track the term's
    occurrence count, page count and total text length. ``constants`` holds fingerprints of the
    texts seen on every page that contains the term.
    """

    __slots__ = (
        "label",
        "text",
        "terms",
        "optional",
        "repeated",
        "joined",
        "count",
        "pages",
        "chars",
        "constants",
    )

    def __init__(self, label: str, text: str = "") -> None:
        self.label, self.text = label, text
        self.terms: list[Term] = []
        self.optional = self.repeated = self.joined = False
        self.count = self.pages = 1
        self.chars = len(text)
        self.constants = {fingerprint_text(text)} if text else set()

    @property
    def tag(self) -> str:
        return self.label.removesuffix(BOILERPLATE_MARKER).partition(".")[0]

    @property
    def is_text(self) -> bool:
        return self.label[0] == "#"

    @property
    def is_prose(self) -> bool:
        return self.is_text or self.tag in PROSE_TAGS

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.terms)

    def to_lists(self) -> list:
        """Serialise the wrapper to nested lists of plain values in a deterministic order."""
        flags = [self.optional, self.repeated, self.joined]
        stats = [self.count, self.pages, self.chars]
        children = [term.to_lists() for term in self.terms]
        return [self.label, flags, stats, sorted(self.constants), children]

    @classmethod
    def from_lists(cls, serialised: list) -> Term:
        """Deserialise a wrapper from the output of ``to_lists``."""
        label, flags, stats, constants, children = serialised
        term = cls(label)
        term.optional, term.repeated, term.joined = flags
        term.count, term.pages, term.chars = stats
        term.constants = set(map(tuple, constants))
        term.terms = list(map(cls.from_lists, children))
        return term

    def pattern(self) -> str:
        """Render the child terms as a regular expression, with ``#fixed`` for constant text."""
        groups: list[list[str]] = []
        for term in self.terms:
            if term.is_text:
                is_constant = 1 < term.pages == term.count and term.constants
                fragment = "#fixed" if is_constant else term.label
            else:
                fragment = f"<{term.label}>{term.pattern()}</{term.tag}>"
            if quantifier := ("", "?", "+", "*")[term.optional + 2 * term.repeated]:
                fragment = f"({fragment}){quantifier}"
            if not term.joined:
                groups.append([])
            groups[-1].append(fragment)
        return "".join(
            f"({''.join(group)})+" if group[1:] else group[0] for group in groups
        )


def fingerprint_text(text: str) -> tuple[int, int]:
    """Return the text's length and CRC-32 checksum as a compact fingerprint."""
    return len(text), zlib.crc32(text.encode())


def parse_page(html: str) -> Term:
    """Parse an HTML page into a tree of terms, preserving their text."""
    stack = [Term("page")]
    for token_type, label, text in tokens(html):
        if token_type == CLOSE:
            closed_term = stack.pop()
            stack[-1].chars += closed_term.chars
            continue
        term = Term(label, text)
        stack[-1].terms.append(term)
        stack[-1].chars += term.chars
        if token_type == OPEN:
            stack.append(term)
    return stack[0]


def convert_to_wrapper(page: Term) -> Term:
    """Convert a parsed page into a single-page wrapper in place."""
    page.text = ""
    for term in page.terms:
        convert_to_wrapper(term)
    _merge_repeats(page)
    return page


def generalise(wrapper: Term, other: Term, same_page: bool = False) -> None:
    """Generalise ``wrapper`` in place to also match ``other``, which must not be reused afterwards.

    Set ``same_page`` when both were observed on the same pages, as with repetitions.
    """
    if same_page:
        wrapper.pages = max(wrapper.pages, other.pages)
        wrapper.constants |= other.constants
    else:
        wrapper.pages += other.pages
        wrapper.constants &= other.constants
    wrapper.count += other.count
    wrapper.chars += other.chars
    if wrapper.terms or other.terms:
        _resolve_mismatches(wrapper, other.terms, same_page)


def align(
    terms: list[Term], input_terms: list[Term], may_insert: bool = True
) -> list[int | None]:
    """Return the index in ``terms`` of each input term under the minimum-cost alignment.

    ``None`` marks an insertion. If ``may_insert`` is false, only unknown labels are inserted.
    """
    indices_by_label: dict[str, list[int]] = {}
    for index, term in enumerate(terms):
        indices_by_label.setdefault(term.label, []).append(index)
    if len(indices_by_label) == len(terms):
        container_labels = (
            [term.label for term in input_terms if not term.is_prose]
            if may_insert
            else []
        )
        if len(set(container_labels)) == len(container_labels):
            return [
                indices_by_label.get(term.label, (None,))[0] for term in input_terms
            ]

    # Map each last-matched index to its lowest cost so far and its path, stored as a linked list.
    states: dict[int, tuple[float, tuple]] = {-1: (0.0, ())}
    for term in input_terms:
        candidates = indices_by_label.get(term.label, ())
        next_states = {}
        if may_insert or not candidates:
            next_states = {
                i: (cost + INSERTION_COST, (None, path))
                for i, (cost, path) in states.items()
            }
        for index in candidates:
            cost, prev_index = min(
                (states[i][0] + _transition_cost(terms, i, index), i) for i in states
            )
            cost += distance(terms[index], term)
            if index not in next_states or cost <= next_states[index][0]:
                next_states[index] = (cost, (index, states[prev_index][1]))
        max_cost = min(cost for cost, _ in next_states.values()) + NEW_REPEAT_COST
        states = {i: state for i, state in next_states.items() if state[0] <= max_cost}
    alignment, (_, path) = [], states[min(states, key=lambda i: (states[i][0], -i))]
    while path:
        index, path = path
        alignment.append(index)
    return alignment[::-1]


def distance(left: Term, right: Term) -> float:
    """Return the structural distance between same-label terms, plus a small text length penalty."""
    if left.is_prose:
        return 0.0
    left_paths = _structure_signature(left)
    right_paths = _structure_signature(right)
    shared_paths = left_paths.keys() & right_paths.keys()
    mismatches = sum(
        required
        for path, required in (left_paths | right_paths).items()
        if path not in shared_paths
    )
    min_chars, max_chars = sorted((left.chars / left.count, right.chars / right.count))
    return mismatches / max(mismatches + len(shared_paths), 1) + 0.2 * (
        max_chars - min_chars
    ) / max(max_chars, 1)


def _structure_signature(term: Term) -> dict[tuple[str, ...], bool]:
    """Map each label path, up to two levels deep, to whether it is required."""
    signature = {}
    for child in term.terms:
        signature[child.label,] = not child.optional
        for grandchild in child.terms:
            signature[child.label, grandchild.label] = not (
                child.optional or grandchild.optional
            )
    return signature


def _transition_cost(terms: list[Term], prev_index: int, index: int) -> float:
    if index > prev_index:
        return 0.0
    is_known = (
        terms[prev_index].repeated
        if index == prev_index
        else all(t.joined for t in terms[index + 1 : prev_index + 1])
    )
    return KNOWN_REPEAT_COST if is_known else NEW_REPEAT_COST


def _resolve_mismatches(
    wrapper: Term, input_terms: list[Term], same_page: bool
) -> None:
    alignment = align(wrapper.terms, input_terms)
    matches: dict[int, Term] = {}
    insertions: dict[int, list[Term]] = defaultdict(list)
    # Pairs of terms that must belong to the same repeated group.
    repeat_pairs: list[tuple[Term, Term]] = []
    prev_index, prev_term = -1, None
    for index, term in zip(alignment, input_terms):
        target = term if index is None else wrapper.terms[index]
        if term.joined or (index is not None and index <= prev_index):
            repeat_pairs.append((prev_term, target))
        prev_term = target
        if index is None:
            insertions[prev_index].append(term)
            continue
        prev_index = index
        target.repeated |= term.repeated
        target.optional |= term.optional
        if matches.setdefault(index, term) is not term:
            generalise(matches[index], term, same_page=True)

    for index, term in enumerate(wrapper.terms):
        if index in matches:
            generalise(term, matches[index], same_page)
        else:
            term.optional = True
    for prev_index in sorted(insertions, reverse=True):
        inside_group = (
            prev_index + 1 < len(wrapper.terms) and wrapper.terms[prev_index + 1].joined
        )
        for term in insertions[prev_index]:
            term.optional, term.joined = True, inside_group
        wrapper.terms[prev_index + 1 : prev_index + 1] = insertions[prev_index]
    for pair in repeat_pairs:
        _mark_repeated(wrapper.terms, *sorted(map(wrapper.terms.index, pair)))
    _merge_repeats(wrapper)


def _mark_repeated(terms: list[Term], first: int, last: int) -> None:
    """Mark an inclusive range of terms as repeated. Terms in a multi-term group become optional."""
    if first == last:
        terms[first].repeated |= not terms[first].joined
        return
    terms[first].optional = True
    for term in terms[first + 1 : last + 1]:
        term.optional = term.joined = True


def _merge_repeats(parent: Term) -> None:
    """Merge each child term that repeats an earlier sibling into that sibling."""
    if len({term.label for term in parent.terms}) == len(parent.terms):
        return
    merged_terms: list[Term] = []
    indices_by_label: dict[str, list[int]] = defaultdict(list)
    for term in parent.terms:
        index = _find_previous_repetition(
            merged_terms, indices_by_label[term.label], term
        )
        if index is None:
            indices_by_label[term.label].append(len(merged_terms))
            merged_terms.append(term)
        else:
            merged_terms[index].optional &= term.optional or merged_terms[index].joined
            generalise(merged_terms[index], term, same_page=True)
            _mark_repeated(merged_terms, index, len(merged_terms) - 1)
    parent.terms = merged_terms


def _find_previous_repetition(
    siblings: list[Term], candidate_indices: list[int], term: Term
) -> int | None:
    """Return the index of the earlier sibling that ``term`` repeats, or ``None``.

    Prose is assumed to repeat. Containers without a class may be layout elements, so they need an
    earlier mismatch (an optional or repeated flag) as evidence.
    """
    if not candidate_indices or term.is_prose:
        return candidate_indices[0] if candidate_indices else None
    if len(candidate_indices) >= MAX_REPEAT_CANDIDATES:
        return min(candidate_indices, key=lambda index: distance(siblings[index], term))
    prev_term = siblings[-1]
    may_repeat = "." in term.label or any(
        t.optional or t.repeated for t in (prev_term, term)
    )
    is_repeat = (
        may_repeat
        and prev_term.label == term.label
        and distance(prev_term, term) <= SIMILARITY_THRESHOLD
    )
    return candidate_indices[-1] if is_repeat else None
