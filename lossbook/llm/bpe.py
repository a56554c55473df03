"""Encode and decode text using a byte-level BPE vocabulary with end-of-word suffixes.

The vocabulary is loaded from a ``tokenizers`` file, and token ids match that library's. The library
is only used to normalise and pre-tokenize words outside the simple Latin range, so that its Unicode
tables apply. Tokens always come from ``PrefixEncoder``. Each batch encodes only its distinct words,
and recent words are cached.
"""

import json
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2
from tokenizers import Regex, normalizers, pre_tokenizers

from lossbook.llm.prefix_bpe import PrefixEncoder
from lossbook.llm.text import (
    TokenizedTexts,
    dictionary_encode,
    counts_to_offsets,
    get_string_buffers,
    build_struct_array,
)
from lossbook.llm.workers import map_texts, prepare_workers

# Vocabulary files map these bytes to the same code point, and the rest to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The only supported preprocessing. It drops whitespace, so words can be encoded independently.
NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Each worker has a two-generation word cache, rotated when either of these limits is exceeded.
_CACHED_WORDS = 250_000
_CACHED_CHARS = 4_000_000
# Printable ASCII and Latin letters need no normalising, and all Unicode versions agree on them.
_SIMPLE_LATIN_PATTERN = re.compile(r"[!-~\xc0-\u017f]*")
_CHUNK_BYTES = 4 * 1024 * 1024


class Vocabulary:
    """A BPE vocabulary, loaded from a tokenizer file on the driver and broadcast to executors."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config, path)
        model = config["model"]
        extra_code_points = iter(range(256, 512))
        alphabet = [
            chr(byte if byte in PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        ]
        # Symbol 256 + b is byte b at the end of a word.
        base_tokens = alphabet + [
            char + model["end_of_word_suffix"] for char in alphabet
        ]
        token_to_index = {token: index for index, token in enumerate(base_tokens)}
        self._merges = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in token_to_index
                or right not in token_to_index
                or left + right in token_to_index
            ):
                raise ValueError(
                    f"{path}: the merge {merge} must make a new token of earlier ones"
                )
            self._merges.append((token_to_index[left], token_to_index[right]))
            token_to_index[left + right] = len(token_to_index)
        self._ids = [_pack_uint32(model["vocab"][token]) for token in token_to_index]
        self._special = {
            added["content"]: added["id"] for added in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._recent_chars = 0

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text. Special token strings map to their special ids."""
        words = TokenizedTexts(texts)
        indices, distinct_words = dictionary_encode(words.values)
        packed = self._packed_ids(
            distinct_words.to_numpy(zero_copy_only=False).tolist()
        )
        data, offsets = get_string_buffers(pa.array(packed, pa.binary()).take(indices))
        return pa.ListArray.from_arrays(
            offsets[counts_to_offsets(words.counts)] // 4, data.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Convert ids to space-separated token strings, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._names))
        tokens = self._names.take(pa.array(flat_ids, mask=is_unknown))
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens.drop_null()), " "
        )

    def _packed_ids(self, words: Sequence[str]) -> list[bytes]:
        """Return the ids of each ASCII-whitespace-delimited word, packed as 32-bit integers."""
        if len(self._recent) > _CACHED_WORDS or self._recent_chars > _CACHED_CHARS:
            self._older, self._recent, self._recent_chars = self._recent, {}, 0
        recent, older = self._recent, self._older
        packed = list(map(recent.get, words))
        pending, part_keys = {}, set()
        for index in [index for index, ids in enumerate(packed) if ids is None]:
            word = words[index]
            self._recent_chars += len(word)
            if word in older:
                packed[index] = recent[word] = older[word]
            else:
                pending[index] = self._part_keys(word)
                part_keys.update(pending[index])
        self._learn([key for key in part_keys if key not in recent])
        for index, keys in pending.items():
            packed[index] = recent[words[index]] = b"".join(map(recent.get, keys))
        return packed

    def _part_keys(self, word: str) -> list[str]:
        """Pre-tokenize a word and return the cache key of each part.

        Alphabetic parts and special tokens encode the same as standalone words, so they share
        those cache entries. Other parts are prefixed with a space to avoid key collisions.
        """
        keys = []
        for segment in self._between_special.split(word):
            if segment in self._special:
                keys.append(segment)
            else:
                keys += [
                    part if part.isalpha() else f" {part}"
                    for part in self._split(segment)
                ]
        return keys

    def _learn(self, keys: list[str]) -> None:
        cache_misses = []
        for key in keys:
            if key in self._special:
                self._recent[key] = _pack_uint32(self._special[key])
            elif key in self._older:
                self._recent[key] = self._older[key]
            else:
                cache_misses.append(key)
        cache_misses.sort()
        encoded = (key.removeprefix(" ").encode() for key in cache_misses)
        symbols = (
            data[:-1].decode("latin-1") + chr(256 + data[-1]) for data in encoded
        )
        for key, tokens in zip(cache_misses, self._encoder.encode_all(symbols)):
            self._recent[key] = b"".join(map(self._ids.__getitem__, tokens))

    def _split(self, text: str) -> list[str]:
        if _SIMPLE_LATIN_PATTERN.fullmatch(text):
            text = text.lower()
            return [text] if text.isalpha() else self._word_pattern.findall(text)
        normaliser, pre_tokenizer = self._unicode_steps
        return [
            part
            for part, _ in pre_tokenizer.pre_tokenize_str(
                normaliser.normalize_str(text)
            )
        ]

    @cached_property
    def _encoder(self) -> PrefixEncoder:
        return PrefixEncoder(512, self._merges)

    @cached_property
    def _word_pattern(self) -> regex.Pattern:
        return regex.compile(WORD_PATTERN)

    @cached_property
    def _between_special(self) -> re.Pattern:
        special_tokens = sorted(self._special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})")

    @cached_property
    def _unicode_steps(
        self,
    ) -> tuple[normalizers.Normalizer, pre_tokenizers.PreTokenizer]:
        normaliser = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        return normaliser, pre_tokenizers.Split(
            Regex(WORD_PATTERN), "removed", invert=True
        )


class Tokenizer:
    """Encodes and decodes columns without a shuffle. The vocabulary is broadcast once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(path))

    def encode(
        self, docs: DataFrame, text_col: str = "text", ids_col: str = "ids"
    ) -> DataFrame:
        """Add or replace ``ids_col`` with the token ids of each text.

        No special tokens are inserted, and there is no truncation or padding. Null or blank text
        gives an empty array. Rows are encoded independently, including duplicates.
        """
        vocabulary = self._vocabulary

        def encode_batch(texts: pa.StringArray) -> pa.Array:
            return vocabulary.value.encode(texts)

        ids = map_texts(
            docs.sparkSession, text_col, encode_batch, "array<int>", _CHUNK_BYTES
        )
        return docs.withColumn(ids_col, ids)

    def decode(
        self, df: DataFrame, ids_col: str = "ids", text_col: str = "decoded"
    ) -> DataFrame:
        """Add or replace ``text_col`` with the space-separated token strings.

        End-of-word suffixes and special tokens are preserved. A null or empty array gives an empty
        string.
        """
        vocabulary = self._vocabulary

        @arrow_udf("string")
        def decode_batch(ids: pa.Array) -> pa.Array:
            return vocabulary.value.decode(ids)

        return df.withColumn(text_col, decode_batch(ids_col))

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``ids`` and ``decoded`` as ``encode`` and ``decode`` do, with one worker per task."""
        vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.StringArray) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            return build_struct_array(
                {"ids": ids, "decoded": vocabulary.value.decode(ids)}
            )

        schema = "ids array<int>, decoded string"
        result = map_texts(
            docs.sparkSession, text_col, encode_and_decode, schema, _CHUNK_BYTES
        )
        columns = {name: col("ids")[name] for name in ("ids", "decoded")}
        return docs.withColumn("ids", result).withColumns(columns)


def ids_digest(ids_col: str) -> Column:
    """Return the SHA-256 of the space-separated decimal ids, for comparing encodings."""
    return sha2(array_join(col(ids_col).cast("array<string>"), " "), 256)


def _pack_uint32(value: int) -> bytes:
    return value.to_bytes(4, "little")


def _check_supported(config: dict, path: str) -> None:
    model = config["model"]
    split_step, *remaining_steps = (config["pre_tokenizer"] or {}).get(
        "pretokenizers"
    ) or [{}]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    conditions = (
        model["type"] == "BPE" and model.get("end_of_word_suffix"),
        not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        (config["normalizer"] or {}).get("normalizers") == NORMALISERS,
        split_step.get("pattern") == {"Regex": WORD_PATTERN} and split_step["invert"],
        [
            (step["type"], step.get("add_prefix_space"), step.get("use_regex"))
            for step in remaining_steps
        ]
        == [("ByteLevel", False, False)],
        config["decoder"] is None,
        not any(added[flag] for added in config["added_tokens"] for flag in flags),
        all(
            re.fullmatch(r"<\S+>", added["content"]) for added in config["added_tokens"]
        ),
    )
    if not all(conditions):
        raise ValueError(
            f"{path} is not a lower-casing byte-level BPE tokenizer with word ends"
        )
