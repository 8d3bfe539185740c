"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tripmart.llm.batches import RaggedArray

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Per-worker cache limit, about 700,000 words. Common words are cached early; the rest are re-encoded on each miss.
REMEMBERED_BYTES = 32 * 2**20

WORDS_PER_CALL = 500

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def resolve_vocabulary_path(path: str | None = None) -> str:
    """Return ``path``, or the default vocabulary in ``$TOKENIZER_DIR``. The path must exist on every executor."""
    if path:
        return str(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a vocabulary file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level tokens never span the boundary from a visible character to whitespace, so texts are split at those
    boundaries and only uncached words are sent to the tokenizer. Other vocabularies encode whole texts.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs one task per core.
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(self._tokenizer)
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def id_of(self, token: str) -> int | None:
        return self._tokenizer.token_to_id(token)

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return each text's token ids followed by ``end_id``, as little-endian uint32 values."""
        text_bytes = RaggedArray.of_bytes(texts)
        split_offsets = text_bytes.bounds
        if self._by_word:
            split_offsets = np.sort(
                np.concatenate(
                    [split_offsets, _find_word_boundaries(text_bytes.values)]
                ),
                kind="stable",
            )
        words = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1,
            pa.py_buffer(split_offsets),
            pa.py_buffer(text_bytes.values),
        )
        words = words.dictionary_encode()
        encoded = RaggedArray.of_bytes(
            self._encoded(words.dictionary).take(words.indices)
        )
        offsets = encoded.bounds[np.searchsorted(split_offsets, text_bytes.bounds)] // 4
        return RaggedArray(
            np.insert(encoded.values.view("<u4"), offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    def _encoded(self, words: pa.Array) -> pa.Array:
        """Encode distinct words using the cache, returning one binary value of token ids per word."""
        positions = pc.index_in(self._known_words, words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        chunks = (
            new_words.slice(start, WORDS_PER_CALL)
            for start in range(0, len(miss_indices), WORDS_PER_CALL)
        )
        encoded_chunks = list(map(self._ask_tokenizer, chunks))
        encoded = pa.concat_arrays(
            [self._known_ids.filter(positions.is_valid()), *encoded_chunks]
        )
        if (
            self._by_word
            and self._known_words.nbytes + self._known_ids.nbytes < REMEMBERED_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, *encoded_chunks])
        return encoded.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _ask_tokenizer(self, words: pa.Array) -> pa.Array:
        """Encode words in a single call, which halves the cost, then split the ids by word using token byte lengths."""
        texts = words.to_numpy(zero_copy_only=False).tolist()
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            return pa.array(
                [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings],
                pa.large_binary(),
            )
        (encoding,) = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        offsets = 4 * np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            RaggedArray.of_bytes(words).bounds,
            "right",
        )
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(words),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length by token id. Byte-level tokens use one character per byte; added tokens are literal text."""
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(
            np.int64
        )


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the per-process encoder, so that tasks on the same worker share its word cache."""
    return Encoder(path)


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or any(map(str.isspace, token.content))
            for token in added_tokens
        )
    )


def _find_word_boundaries(text_bytes: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and line feeds that are guaranteed to follow a visible character."""
    candidates = np.flatnonzero((text_bytes == 0x20) | (text_bytes == 0x0A))
    candidates = candidates[candidates >= 2]
    previous_bytes = text_bytes[candidates - 1]
    follows_visible = previous_bytes > 0x20
    multibyte_indices = np.flatnonzero(previous_bytes >= 0x80)
    follows_visible[multibyte_indices] = ~np.isin(
        text_bytes[candidates[multibyte_indices] - 2], UNICODE_SPACE_BYTES
    )
    return candidates[follows_visible]
