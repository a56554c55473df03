"""Identify the article slots in a site's wrapper and extract their text from a page."""

from collections.abc import Iterator

from lossbook.llm.markup import BOILERPLATE_MARKER, LINK_TEXT, PLAIN_TEXT
from lossbook.llm.wrappers import (
    SIMILARITY_THRESHOLD,
    Term,
    align,
    distance,
    fingerprint_text,
)

# Constant text in the article region is treated as template once seen on this many pages.
MIN_TEMPLATE_PAGES = 4
# Minimum fraction of the region's text for a container next to the body to be included.
MIN_PART_SHARE = 0.25
# Score multipliers for containers inside these elements, or next to the headline.
ARTICLE_TAGS = ("article", "main")
ARTICLE_BONUS = HEADLINE_BONUS = 4
# Weight of constant text. Nonzero so that a site of identical pages still yields an article.
TEMPLATE_WEIGHT = 0.02

_STRUCTURED_TAGS = ("h1", "pre", "table", "blockquote", "figure")

Path = tuple[Term, ...]


class ArticleReader:
    """Extracts the article from pages that match a wrapper.

    The article body is the container whose direct paragraphs hold the most non-link text that
    varies across pages. Text is averaged per occurrence, so a short article outranks a long list of
    comments. Containers are ranked once, and each page uses the highest-ranked one it contains.
    """

    def __init__(self, wrapper: Term) -> None:
        self.wrapper = wrapper
        self._weights: dict[Term, float] = {}
        self._weigh(wrapper)
        self._bodies = sorted(
            self._containers((wrapper,)), key=self._merit, reverse=True
        )
        self._slots: dict[Term, dict[Term, set]] = {}

    def read(self, page: Term) -> str | None:
        """Return one article block per line, or ``None`` if unmatched text exceeds article text."""
        matched_terms, texts = {self.wrapper}, []
        self._match(self.wrapper, page, matched_terms, texts)
        body_path = next(path for path in self._bodies if path[-1] in matched_terms)
        if body_path[-1] not in self._slots:
            self._slots[body_path[-1]] = self._article_slots(body_path)
        slots = self._slots[body_path[-1]]
        blocks = [
            (slot, text)
            for slot, text in texts
            if slot in slots
            and not (slots[slot] and fingerprint_text(text) in slots[slot])
        ]
        unmatched_chars = sum(len(text) for slot, text in texts if not slot.is_text)
        if unmatched_chars > sum(len(text) for slot, text in blocks if slot.is_text):
            return None
        return "\n".join(text for _, text in blocks)

    def _match(
        self, term: Term, node: Term, matched_terms: set, texts: list[tuple[Term, str]]
    ) -> None:
        """Record each text's slot, assigning unmatched text to its enclosing element."""
        for index, child in zip(
            align(term.terms, node.terms, may_insert=False), node.terms
        ):
            if index is None:
                texts += [(term, text) for text in _iter_non_boilerplate_texts(child)]
            elif child.text:
                texts.append((term.terms[index], child.text))
            else:
                matched_terms.add(term.terms[index])
                self._match(term.terms[index], child, matched_terms, texts)

    def _weigh(self, term: Term) -> float:
        """Compute and store the weighted length of a term's candidate article text."""
        if term.label == PLAIN_TEXT:
            weight = term.chars - (1 - TEMPLATE_WEIGHT) * _count_template_chars(term)
        else:
            weight = sum(map(self._weigh, term.terms))
        self._weights[term] = weight
        return weight

    def _is_furniture(self, term: Term) -> bool:
        """Check for marked boilerplate, exempting terms with most of the text and an h1 or main."""
        if not term.label.endswith(BOILERPLATE_MARKER):
            return False
        has_most_text = 2 * self._weights[term] > self._weights[self.wrapper]
        return not (
            has_most_text and any(node.tag in ("h1", "main") for node in term.walk())
        )

    def _containers(self, path: Path) -> Iterator[Path]:
        yield path
        for term in path[-1].terms:
            if not (term.is_prose or self._is_furniture(term)):
                yield from self._containers((*path, term))

    def _merit(self, path: Path) -> float:
        body = path[-1]
        prose = [
            term
            for term in body.terms
            if term.is_prose and not self._is_furniture(term)
        ]
        score = sum(map(self._weights.get, prose)) / max(body.count, self.wrapper.pages)
        if any(term.tag in ARTICLE_TAGS and term.count == term.pages for term in path):
            score = ARTICLE_BONUS * (score + 1)
        nearby_terms = [*body.terms, *(path[-2].terms if path[1:] else ())]
        if any(term.tag == "h1" and self._varies(term) for term in nearby_terms):
            score *= HEADLINE_BONUS
        return score

    def _varies(self, term: Term) -> bool:
        return 2 * self._weights[term] > term.chars

    def _article_slots(self, body_path: Path) -> dict[Term, set]:
        """Map each article term to the fingerprints of its template texts."""
        depth = self._region_depth(body_path)
        region = body_path[depth]
        terms = list(
            self._article_terms(region, body_path, self._weights[region] / region.pages)
        )
        if not any(term.tag == "h1" for term in terms):
            terms += self._headline_before(body_path[: depth + 1])
        frequent_terms = [term for term in terms if term.pages >= MIN_TEMPLATE_PAGES]
        # If most of the text is constant, the pages are duplicates of one article.
        mostly_constant = 2 * sum(map(_count_template_chars, frequent_terms)) > sum(
            t.chars for t in terms if t.is_text
        )
        template = (
            {} if mostly_constant else {term: term.constants for term in frequent_terms}
        )
        return {term: template.get(term, set()) for term in terms}

    def _region_depth(self, body_path: Path) -> int:
        """Return the depth in ``body_path`` of the element that contains the whole article."""
        singleton_depths = [
            depth for depth, term in enumerate(body_path) if term.count == term.pages
        ]
        if article_depths := [
            depth for depth in singleton_depths if body_path[depth].tag == "article"
        ]:
            return article_depths[-1]
        depth = singleton_depths[-1]
        siblings = body_path[depth - 1].terms if depth else []
        has_similar_sibling = (
            sum(_is_similar(term, body_path[depth]) for term in siblings) > 1
        )
        return depth - (
            has_similar_sibling and any(term.tag == "h1" for term in siblings)
        )

    def _article_terms(
        self, term: Term, body_path: Path, region_weight: float
    ) -> Iterator[Term]:
        yield term
        for child in term.terms:
            if child in body_path or self._belongs(
                child, term, body_path, region_weight
            ):
                yield from self._article_terms(child, body_path, region_weight)

    def _belongs(
        self, term: Term, parent: Term, body_path: Path, region_weight: float
    ) -> bool:
        if self._is_furniture(term):
            return False
        if term.is_text:
            return not (term.label == LINK_TEXT and parent.tag == "li")
        if term.is_prose or (parent not in body_path and parent.tag != "header"):
            return True
        if (
            2 * sum(node.chars for node in term.walk() if node.label == LINK_TEXT)
            > term.chars
        ):
            return False
        if any(
            _is_similar(term, path_term)
            for path_term in body_path
            if path_term in parent.terms
        ):
            return True
        if any(node.tag in _STRUCTURED_TAGS for node in term.walk()):
            return True
        is_list = any(
            not node.is_prose and node.count > node.pages for node in term.walk()
        )
        return (
            not is_list
            and self._weights[term] / term.pages >= MIN_PART_SHARE * region_weight
        )

    def _headline_before(self, region_path: Path) -> list[Term]:
        """Return the terms of the nearest ``h1`` before the region that varies across pages."""
        for parent, child in zip(region_path[-2::-1], region_path[:0:-1]):
            for sibling in reversed(parent.terms[: parent.terms.index(child)]):
                for term in () if self._is_furniture(sibling) else sibling.walk():
                    if term.tag == "h1" and self._varies(term):
                        return list(term.walk())
        return []


def _is_similar(left: Term, right: Term) -> bool:
    return left.label == right.label and distance(left, right) <= SIMILARITY_THRESHOLD


def _count_template_chars(term: Term) -> int:
    """Count the characters of a slot's text that is constant across its pages."""
    constant_chars = (
        sum(length for length, _ in term.constants) if term.pages > 1 else 0
    )
    return min(term.chars, term.pages * constant_chars)


def _iter_non_boilerplate_texts(node: Term) -> Iterator[str]:
    if node.text:
        yield node.text
    elif not node.label.endswith(BOILERPLATE_MARKER):
        for child in node.terms:
            yield from _iter_non_boilerplate_texts(child)
