"""Tokenize text with the ``tokenizers`` library, using a per-task cache of encoded words."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from leadloom import files
from leadloom.errors import ConfigError
from leadloom.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    split_batches_by_size,
    concat_ranges,
)
from leadloom.llm.sharing import broadcast_with_code

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BATCH_BYTES = 2 << 20
REMEMBERED_WORDS = 600_000
MAX_CACHED_IDS = 8_000_000
_WORDS_PER_CALL = 256


def load_encoder(spark: SparkSession, path: str | None = None) -> Broadcast[Encoder]:
    """Broadcast an encoder for the tokenizer at ``path``, by default the one in ``$TOKENIZER_DIR``.

    The file size is validated on read, and only the driver needs access to the file.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ConfigError("name a tokenizer file, or set TOKENIZER_DIR")
        path = (
            f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        )
    return broadcast_with_code(spark, Encoder(files.read_text_file(spark, path)))


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE tokenizer always starts a new token at a space followed by a visible
    character. Text is split into words at those boundaries, and only cache misses are passed to
    the library. Other tokenizer types encode each text in full.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    def documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield (batch slice, token ids, offsets), with ``end_id`` appended to each document."""
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            ids, offsets = self.encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
        # The Python worker outlives the task, so release this memory before it goes idle.
        self._forget()
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and each text's offset."""
        if self._opens_word is None:
            ids, lengths = self._encode_each(texts.to_pylist())
            return ids, lengths_to_offsets(lengths)
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._opens_word[data[spaces + 1]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        slots = self._slots_of(words.dictionary)[words.indices.to_numpy()]
        starts = self._bounds[slots]
        lengths = self._bounds[slots + 1] - starts
        ids = self._ids[concat_ranges(starts, lengths)]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(word_offsets, offsets)]

    def _forget(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._ids = np.empty(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        if len(self._slots) > REMEMBERED_WORDS or len(self._ids) > MAX_CACHED_IDS:
            self._forget()
        cache_keys = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(self._slots.get, cache_keys, repeat(-1)), np.int64, len(cache_keys)
        )
        data, offsets = get_bytes_and_offsets(words)
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_joinable = (data[offsets[:-1]] == ord(" ")) & self._opens_word[second_bytes]

        def add_to_cache(
            indices: np.ndarray, ids: np.ndarray, lengths: np.ndarray
        ) -> None:
            slots[indices] = len(self._slots) + np.arange(len(indices))
            self._slots.update(zip(cache_keys[indices], slots[indices].tolist()))
            self._bounds = np.append(self._bounds, len(self._ids) + np.cumsum(lengths))
            self._ids = np.append(self._ids, ids)

        joinable_misses = np.flatnonzero((slots < 0) & is_joinable)
        add_to_cache(joinable_misses, *self._encode_joined(words.take(joinable_misses)))
        remaining_misses = np.flatnonzero(slots < 0)
        add_to_cache(
            remaining_misses,
            *self._encode_each(
                [word.decode() for word in cache_keys[remaining_misses]]
            ),
        )
        return slots

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated batches, then split the ids using token byte lengths."""
        data, offsets = get_bytes_and_offsets(words)
        joined_words = to_binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_CALL], offsets[-1])
        )
        ids, _ = self._encode_each(joined_words.cast(pa.string()).to_pylist())
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for text in texts:
            token_ids = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
            ids += token_ids
            lengths.append(len(token_ids))
        return np.array(ids, "<u4"), np.array(lengths, np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    @cached_property
    def _opens_word(self) -> np.ndarray | None:
        """Mask of bytes for which a preceding space always starts a token, or None if unknown."""
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        required_settings = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            config["normalizer"]
            or not required_settings.items() <= pre_tokenizer.items()
            or model.get("type") != "BPE"
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
            or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
            or any(
                " " in token["content"] or not token["content"].isascii()
                for token in added_tokens
            )
        ):
            return None
        is_word_start = np.arange(256) > ord(" ")
        # Exclude the UTF-8 lead bytes of all non-ASCII whitespace.
        is_word_start[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        is_word_start[[ord(token["content"][0]) for token in added_tokens]] = False
        return is_word_start
