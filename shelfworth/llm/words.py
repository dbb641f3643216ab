"""Vectorized whitespace tokenization for batches of texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from shelfworth.llm.arrays import uint64_windows, pack, concat_ranges, mix64, unpack

# Regular expression equivalent of the tokenization in ``Words``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate memory overhead of a Python dict entry with a small key and value.
_ENTRY_BYTES = 140


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes that separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def factorize_strings(strings: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Dictionary-encode strings, returning the distinct values and each input's index into them."""
    encoded = strings.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` starts at byte offset ``text_bounds[t]``
    and has ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_bounds = unpack(texts)
        in_word = np.concatenate([[False], ~is_whitespace(self.data), [False]])
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word[1:] ^ continues_word)
        self.ends = np.flatnonzero(in_word[:-1] ^ continues_word)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return pack(self.data, offsets).take(2 * np.arange(len(self.starts)))

    def fingerprints(self, lanes: int = 2) -> np.ndarray:
        """Return each word's 128-bit hash as a column of two 64-bit lanes, or only the first lane.

        Words under 16 bytes are packed into 128 bits with their length and mixed bijectively.
        """
        lengths = (self.ends - self.starts).view(np.uint64)
        bit_lengths = 8 * np.minimum(lengths, 16)
        byte_windows = uint64_windows(self.data, beyond=8)
        high = byte_windows[self.starts] >> (64 - np.minimum(bit_lengths, 64))
        low = byte_windows[self.starts + 8] >> (128 - bit_lengths) << 8 | lengths

        long_word_idx = np.flatnonzero(lengths >= 16)
        slices = map(
            slice,
            self.starts[long_word_idx].tolist(),
            self.ends[long_word_idx].tolist(),
        )
        digests = b"".join(
            map(xxhash.xxh3_128_digest, map(self.data.data.__getitem__, slices))
        )
        high[long_word_idx], low[long_word_idx] = (
            np.frombuffer(digests, "<u8").reshape(-1, 2).T
        )
        for _ in range(3):
            low += mix64(high)
            high ^= mix64(low)
        return np.stack([high, low][:lanes])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word window in a text, and the count per text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), window_counts

    def covered(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Return a boolean mask of the words covered by the windows, which must be distinct."""
        deltas = np.zeros(len(self.starts) + 1, np.int32)
        deltas[window_starts] += 1
        deltas[window_starts + width] -= 1
        return np.cumsum(deltas[:-1]) > 0

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(word_values)])[self.bounds])


class WordCache(dict):
    """Memoizes an expensive per-word function within a task, using bounded memory."""

    def __init__(self, compute: Callable[[str], object], max_bytes: int = 96 << 20):
        super().__init__()
        self._compute = compute
        self._max_bytes = max_bytes
        self._bytes = 0

    def __call__(self, words: list[bytes]) -> list:
        """Look up or compute the value for each word. Invalid UTF-8 is decoded as U+FFFD."""
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        return list(map(self.__getitem__, words))

    def __missing__(self, word: bytes) -> object:
        self._bytes += _ENTRY_BYTES + 3 * len(word)
        self[word] = value = self._compute(word.decode("utf-8", "replace"))
        return value
