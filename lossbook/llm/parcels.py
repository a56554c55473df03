"""Compress groups of short sequences or integers into one binary payload each for shuffling.

Shuffling them as individual rows would take several times the space and be much slower.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from lossbook.llm.text import build_list_array, counts_to_offsets

_SEQUENCE_SEPARATOR = "\r"


def pack_sequences(
    sequences: pa.StringArray, group_sizes: np.ndarray
) -> pa.BinaryArray:
    """Compress each consecutive group of sequences into one payload.

    Groups must not be empty, and sequences must not contain a carriage return.
    """
    joined = pc.binary_join(
        build_list_array(sequences, group_sizes), _SEQUENCE_SEPARATOR
    )
    return _compress(joined.cast(pa.binary()).to_pylist())


def unpack_sequences(payloads: pa.ChunkedArray) -> pa.StringArray:
    """Decompress the payloads and return all their sequences in order."""
    joined = pa.array(_decompress(payloads), pa.binary())
    return pc.split_pattern(joined, _SEQUENCE_SEPARATOR).flatten().view(pa.string())


def pack_numbers(numbers: np.ndarray, group_sizes: np.ndarray) -> pa.BinaryArray:
    """Compress each consecutive group of integers into one payload. Values must fit in int32."""
    numbers = numbers.astype("<i4")
    return _compress(
        numbers[start:stop]
        for start, stop in pairwise(counts_to_offsets(group_sizes).tolist())
    )


def unpack_numbers(payloads: pa.ChunkedArray) -> np.ndarray:
    """Decompress the payloads and return all their integers in order."""
    return np.frombuffer(b"".join(_decompress(payloads)), "<i4")


def _compress(buffers: Iterable[bytes | np.ndarray]) -> pa.BinaryArray:
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, buffers), pa.binary()
    )


def _decompress(payloads: pa.ChunkedArray) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, payloads.to_pylist())
