"""Text quality signals shared by the quality rules and the quality classifier."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lossbook.llm.text import TokenizedTexts, dictionary_encode, get_string_buffers

# Byte values counted by each signal. A non-ASCII UTF-8 character has exactly one byte >= 0xC0.
BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_stops": b".?",
    "n_commas": b",;",
    "n_exclamations": b"!",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_non_ascii": bytes(range(0xC0, 0x100)),
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - {*string.whitespace.encode()}
    ),
}
SIGNALS = (
    *BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_words",
    "n_distinct_words",
    "n_doubled_words",
    "n_top_word",
    "n_repeat_words",
)


def count_signals(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Compute every count in ``SIGNALS`` over each full text. All are 0 for a text without words.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_doubled_words`` counts words equal to the previous word. ``n_top_word`` is the count
    of the most frequent word. ``n_repeat_words`` counts words covered by any word trigram that
    occurs more than once in the text.
    """
    return _byte_counts(texts) | _line_counts(texts) | _word_counts(texts)


def _byte_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    data, offsets = get_string_buffers(texts)
    histograms = np.zeros((len(texts), 256), np.int64)
    for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
        histograms[row] = np.bincount(data[start:stop], minlength=256)
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in BYTE_CLASSES.items()
    }


def _line_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    _, code_to_text = _factorize_per_text(
        lines.flatten().filter(has_word), text_indices
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(code_to_text, minlength=len(texts)),
    }


def _word_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    text_indices = words.owners()
    codes, code_to_text = _factorize_per_text(words.values, text_indices)
    code_counts = np.bincount(codes)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, code_to_text, code_counts)
    in_repeated_trigram = _in_repeated_window(codes, code_counts, text_indices)
    return {
        "n_words": words.counts,
        "n_distinct_words": np.bincount(code_to_text, minlength=len(texts)),
        "n_doubled_words": np.bincount(
            text_indices[1:][np.diff(codes) == 0], minlength=len(texts)
        ),
        "n_top_word": top_word_counts,
        "n_repeat_words": np.bincount(
            text_indices[in_repeated_trigram], minlength=len(texts)
        ),
    }


def _factorize_per_text(
    values: pa.Array, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode (text, value) pairs as integers. Return the codes and each code's text index."""
    codes, dictionary = dictionary_encode(values)
    cardinality = max(len(dictionary), 1)
    codes, keys = dictionary_encode(text_indices * cardinality + codes)
    return codes, keys.to_numpy() // cardinality


def _in_repeated_window(
    codes: np.ndarray, code_counts: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    # A trigram can only repeat if each of its words does, which prunes most candidates.
    is_repeated = code_counts[codes] > 1
    starts = np.flatnonzero(
        is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
        & (text_indices[:-2] == text_indices[2:])
    )
    bigrams, _ = dictionary_encode(codes[starts] * len(code_counts) + codes[starts + 1])
    trigrams, _ = dictionary_encode(bigrams * len(code_counts) + codes[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return is_covered
