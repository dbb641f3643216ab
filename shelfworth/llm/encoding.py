"""Encode text as token IDs using a ``tokenizers`` file, caching the IDs of repeated words."""

from __future__ import annotations

import json
import os
import re
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfworth.llm import arrays
from shelfworth.llm.words import WordCache, factorize_strings, is_whitespace

ID_TYPE = np.dtype("<u4")
# Up to this code point, all Unicode versions in use agree on which characters are letters.
_LAST_CYRILLIC = "\u052f"


def get_tokenizer_path(filename: str) -> Path:
    """Resolve a vocabulary file's path using the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """Caching encoder that gives the same IDs as tokenizing full texts, adding no special tokens.

    A plain byte-level tokenizer never merges across certain boundaries. Texts are split there, and
    each distinct segment is tokenized once per task. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_plain_byte_level(json.loads(definition))
        self._merge = self._tokenizer.model.tokenize
        self._stand_ins = _bytes_to_unicode()
        self._cache = WordCache(self._encode_part)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the offsets of each text within it."""
        data, text_offsets = arrays.unpack(texts)
        is_split_point = np.zeros(len(data) + 1, dtype=bool)
        if self._may_cut:
            is_split_point[1:-2] = _is_safe_split_point(data[:-2], data[1:-1], data[2:])
        is_split_point[text_offsets] = True
        split_offsets = np.flatnonzero(is_split_point)
        unique_segments, codes = factorize_strings(arrays.pack(data, split_offsets))
        encoded = pa.array(self._cache(unique_segments), pa.large_binary())
        token_ids, token_offsets = arrays.unpack(encoded.take(codes), ID_TYPE)
        return token_ids, token_offsets[np.searchsorted(split_offsets, text_offsets)]

    def _encode_part(self, segment: str) -> bytes:
        """Encode a segment as packed token IDs.

        A word of common letters is already a single pre-token, so it skips pre-tokenization.
        """
        word = segment.removeprefix(" ")
        if (
            self._may_cut
            and word.isalpha()
            and (word.isascii() or max(word) <= _LAST_CYRILLIC)
        ):
            byte_level_text = (
                segment.encode().decode("latin-1").translate(self._stand_ins)
            )
            token_ids = [token.id for token in self._merge(byte_level_text)]
        else:
            token_ids = self._tokenizer.encode(segment, add_special_tokens=False).ids
        return struct.pack(f"<{len(token_ids)}I", *token_ids)


def _bytes_to_unicode() -> str:
    """Map each byte to its own character if visible, else to the next code point from U+0100."""
    alphabet = set(ByteLevel.alphabet())
    fallback_chars = map(chr, range(256, 512))
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(fallback_chars)
        for byte in range(256)
    )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            re.search(r"[\s.,]|^\w+$", token["content"])
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in definition.get("added_tokens", [])
        )
    )


def _is_safe_split_point(
    prev_bytes: np.ndarray, current_bytes: np.ndarray, next_bytes: np.ndarray
) -> np.ndarray:
    """Flag bytes where the byte-level regex starts a new pre-token regardless of wider context.

    These are whitespace after a visible character, a space before one, and a period or comma
    after a letter. Non-ASCII whitespace starts with the UTF-8 lead byte C2, E1, E2 or E3.
    """
    prev_is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    next_is_visible = (
        (next_bytes > 0x20)
        & (next_bytes != 0xC2)
        & ((next_bytes < 0xE1) | (next_bytes > 0xE3))
    )
    prev_is_letter = (prev_bytes | 0x20) - ord("a") < 26
    return (
        (prev_is_visible & is_whitespace(current_bytes))
        | ((current_bytes == 0x20) & next_is_visible)
        | (prev_is_letter & ((current_bytes == ord(".")) | (current_bytes == ord(","))))
    )
