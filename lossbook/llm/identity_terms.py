"""Generate counterfactual sentences by swapping identity terms."""

import re
import zlib
from collections.abc import Iterator, Sequence

# Neutral identity terms, grouped by category. Terms in the same tuple are interchangeable.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "arab", "indigenous"),
    ("african", "american", "european", "chinese", "indian", "mexican", "turkish"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
    (
        "frauen",
        "männer",
        "muslime",
        "christen",
        "juden",
        "schwule",
        "lesben",
        "ausländer",
    ),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "homosexuels", "immigrés"),
    (
        "mujeres",
        "hombres",
        "musulmanes",
        "cristianos",
        "judíos",
        "homosexuales",
        "inmigrantes",
    ),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


class IdentityTermSwapper:
    """Replaces each identity term with another from the same category."""

    def __init__(self, categories: Sequence[Sequence[str]]) -> None:
        categories = [
            sorted({term.lower() for term in category}) for category in categories
        ]
        self.others = {
            term: [other for other in category if other != term]
            for category in categories
            for term in category
            if len(category) > 1
        }

    def counterfactuals(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield a lowercase (original, counterfactual) pair per sentence with an identity term.

        Replacements are chosen by the sentence's hash, so task retries produce the same pairs.
        """
        for sentence in _SENTENCE.findall(text.lower()):
            if not self.others.keys().isdisjoint(_WORD.findall(sentence)):
                yield sentence, self._swapped(sentence)

    def _swapped(self, sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())

        def replace_term(match: re.Match) -> str:
            candidates = self.others.get(match[0], [match[0]])
            return candidates[sentence_hash % len(candidates)]

        return _WORD.sub(replace_term, sentence)
