"""Batch encoding of texts to token ids, using a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from paycanon.llm import arrays
from paycanon.llm.texts import Texts
from paycanon.sources import filesystem
from paycanon.workers import prepare_workers

_MAX_CACHE_ENTRIES = 1 << 20
_MAX_CACHED_LENGTH = 64

_LETTER, _VISIBLE, _MAYBE_SPACE = 1, 2, 4
# The UTF-8 encoding of every non-ASCII whitespace character starts with one of these bytes.
_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTE_KINDS = bytes(
    _LETTER * bytes([byte]).isalpha()
    + _VISIBLE * (32 < byte < 127)
    + _MAYBE_SPACE * (byte <= 32 or byte in _SPACE_LEAD_BYTES)
    for byte in range(256)
)

# Normalizers that handle each whitespace-delimited word independently, and pre-tokenizers that drop the whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer for use in Spark tasks. Its file is read once and broadcast, so executors need no local copy."""

    definition: Broadcast[str]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tokenizer:
        return cls(
            prepare_workers(spark).sparkContext.broadcast(
                filesystem.read_bytes(spark, path).decode()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Adds no special tokens and treats nulls as empty."""
        return _get_encoder(self.definition.value).encode(texts)


class _Encoder:
    """A caching encoder that returns the same ids as ``tokenizers``, several times faster for byte-level tokenizers.

    These tokenizers split text with a fixed regex and encode each pre-token independently. Texts can
    therefore be split wherever that regex is guaranteed to split, and only uncached segments are encoded.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._can_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        config = json.loads(definition)
        normalizers = (config.get("normalizer") or {}).get("normalizers")
        pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers")
        self._is_wordwise = (
            normalizers == _WORDWISE_NORMALIZERS
            and pre_tokenizers == _WORDWISE_SPLITTERS
        )
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # An added token containing whitespace could match across a split point once the text is normalised.
        self._is_wordwise &= not any(map(str.isspace, "".join(self._added)))
        self._known: dict[bytes, bytes] = {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.of(column)
        split_points = (
            self._cuts(texts, column)
            if self._can_cut or self._is_wordwise
            else np.unique(texts.bounds)
        )
        segments = Texts(texts.data, split_points).to_arrow().dictionary_encode()
        packed_ids = Texts.of(
            pa.array(
                self._ids_of(segments.dictionary.to_numpy(zero_copy_only=False)),
                pa.binary(),
            )
        )
        indices = segments.indices.to_numpy().astype(np.int64)
        counts = (np.diff(packed_ids.bounds) // 4)[indices]
        ids = packed_ids.data.view(np.uint32)[
            arrays.concat_ranges((packed_ids.bounds // 4)[indices], counts)
        ]
        return (
            ids,
            arrays.counts_to_offsets(counts)[
                np.searchsorted(split_points, texts.bounds)
            ],
        )

    def _cuts(self, texts: Texts, column: pa.Array) -> np.ndarray:
        is_boundary = (
            np.append(texts.data == ord(" "), False)
            if self._is_wordwise
            else self._byte_level_cuts(texts)
        )
        for token in self._added:
            for row in pc.indices_nonzero(
                pc.match_substring(column, token)
            ).to_pylist():
                is_boundary[texts.bounds[row] : texts.bounds[row + 1]] = False
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    @staticmethod
    def _byte_level_cuts(texts: Texts) -> np.ndarray:
        flags = np.frombuffer(texts.data.tobytes().translate(_BYTE_KINDS), np.uint8)
        prev_flags = flags[:-1]
        curr_flags = flags[1:]
        curr_bytes = texts.data[1:]
        is_boundary = np.zeros(len(flags) + 1, bool)
        # Digits and punctuation end a word, whitespace starts a pre-token, and a pre-token includes one leading space.
        is_boundary[1:-1] = (prev_flags & _LETTER > 0) & (curr_flags == _VISIBLE)
        is_boundary[1:-1] |= (prev_flags & _VISIBLE > 0) & (
            (curr_bytes == ord(" ")) | (curr_bytes == ord("\n"))
        )
        has_leading_space = np.zeros_like(is_boundary)
        has_leading_space[1:-1] = (texts.data[:-1] == ord(" ")) & (
            curr_flags != _MAYBE_SPACE
        )
        has_leading_space[texts.bounds] = False
        is_boundary[:-1] |= has_leading_space[1:]
        return is_boundary

    def _ids_of(self, segments: np.ndarray) -> list[bytes]:
        ids = list(map(self._known.get, segments))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for indices in batched(cache_misses, 1024):
            texts = [segments[index].decode() for index in indices]
            for index, encoding in zip(
                indices,
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False),
            ):
                ids[index] = array("I", encoding.ids).tobytes()
                if (
                    len(segments[index]) <= _MAX_CACHED_LENGTH
                    and len(self._known) < _MAX_CACHE_ENTRIES
                ):
                    self._known[segments[index]] = ids[index]
        return ids


@lru_cache(maxsize=2)
def _get_encoder(definition: str) -> _Encoder:
    # Spark runs one task per core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)
