"""Fast batch encoding of text into token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
import string
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rallyline.llm import arrays

# Lookup table of bytes that may start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# These limits keep the word cache to about 200 MB per worker.
_MAX_CACHED_WORDS = 1_300_000
_MAX_CACHED_WORD_BYTES = 40
_WORDS_PER_CALL = 64


class Encoder:
    """Produces the same ids as running the tokenizer on each full text, without special tokens.

    Special-token strings in the input are treated as ordinary text. Plain byte-level tokenizers
    always start a pre-token at the space before a word and at punctuation after a letter, so each
    distinct word is encoded only once. All other tokenizers receive the full texts.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._known: dict[bytes, bytes] = {}
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self.splits_at_spaces = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and all(token["special"] for token in config.get("added_tokens", []))
        )

    @classmethod
    def read(cls, path: str) -> Encoder:
        """Load a local tokenizer file."""
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, offsets = arrays.byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.splits_at_spaces:
            # Bytes below "0" are whitespace, control characters and punctuation.
            delimiters = np.flatnonzero(data[1:-1] < ord("0")) + 1
            starts_word = (data[delimiters] == ord(" ")) & ~_MAY_START_SPACE[
                data[delimiters + 1]
            ]
            is_boundary[delimiters[starts_word | _IS_LETTER[data[delimiters - 1]]]] = (
                True
            )
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(arrays.to_binary_array(data, boundaries))
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self._known.get, unique_words), object, len(unique_words)
        )
        cache_misses = np.flatnonzero(~packed_ids.astype(bool))
        packed_ids[cache_misses] = self._learn(words.dictionary.take(cache_misses))
        ids, id_offsets = arrays.byte_view(
            pa.array(packed_ids, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache words, batching tokenizer calls for those with a leading space."""
        data, offsets = arrays.byte_view(words)
        sizes = np.diff(offsets)
        word_bytes = words.to_numpy(zero_copy_only=False)
        can_batch = (sizes > 1) & self.splits_at_spaces
        starts = offsets[:-1][can_batch]
        can_batch[can_batch.copy()] = (data[starts] == ord(" ")) & ~_MAY_START_SPACE[
            data[starts + 1]
        ]

        batches = (
            b"".join(batch) for batch in batched(word_bytes[can_batch], _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), np.uint32)
        token_offsets = arrays.lengths_to_offsets(self._token_sizes[ids])
        boundaries = np.searchsorted(
            token_offsets, arrays.lengths_to_offsets(sizes[can_batch])
        )
        packed_ids = np.empty(len(words), object)
        packed_ids[can_batch] = arrays.to_binary_array(ids, boundaries).to_numpy(
            zero_copy_only=False
        )
        for i in np.flatnonzero(~can_batch):
            packed_ids[i] = np.array(self._ids(word_bytes[i]), np.uint32).tobytes()

        if len(self._known) + len(words) > _MAX_CACHED_WORDS:
            self._known.clear()
        is_cacheable = sizes <= _MAX_CACHED_WORD_BYTES
        self._known.update(
            zip(word_bytes[is_cacheable], packed_ids[is_cacheable], strict=True)
        )
        return packed_ids

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """Token byte lengths, indexed by id. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __reduce__(self) -> tuple:
        return Encoder, (self.definition,)
