"""Vectorized tokenization and dictionary encoding of text batches with Arrow and NumPy."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    ``values`` holds all words in order, and ``counts`` holds the word count of each text.
    """

    def __init__(self, texts: pa.StringArray) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        self.lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.values = self.lists.flatten()
        self.counts = (
            pc.list_value_length(self.lists).fill_null(0).to_numpy().astype(np.int64)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return counts_to_parent_indices(self.counts)


def pieces(texts: pa.StringArray, max_bytes: int) -> Iterator[pa.StringArray]:
    """Split a batch at text boundaries into chunks of at most ``max_bytes`` bytes.

    Nulls become empty strings. An oversized text gets its own chunk. Yields at least one chunk.
    """
    texts = texts.fill_null("")
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while True:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield texts[start:stop].cast(pa.string())
        if (start := stop) >= len(texts):
            return


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return a zero-based integer code for each value, and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def lookup_indices(values: pa.Array, dictionary: pa.Array) -> np.ndarray:
    """Return the index of each value in ``dictionary``, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=dictionary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(counts)), counts)


def build_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def build_struct_array(fields: Mapping[str, pa.Array | np.ndarray]) -> pa.StructArray:
    """Build a struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def get_string_buffers(
    texts: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes and the offsets into it. Texts must be non-null."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
