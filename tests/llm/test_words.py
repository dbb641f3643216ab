"""Test word splitting and fingerprints against a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfworth.llm import arrays
from shelfworth.llm.words import WordCache, Words
from tests.llm.corpora import words_of


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("aaaaab\0é \t\n\x0b\x1c\xa0", max_size=60), min_size=1, max_size=6)
)
def test_words_and_fingerprints_match_regex_reference(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [*map(words_of, texts)]
    assert words.counts.tolist() == [*map(len, expected)]
    encoded_words = [word.encode() for text in expected for word in text]
    assert words.strings().to_pylist() == encoded_words
    for lane in words.fingerprints():
        assert (
            len(set(zip(encoded_words, lane)))
            == len(set(encoded_words))
            == len(set(lane))
        )


def test_fingerprints_colliding_in_one_lane_are_grouped_separately():
    fingerprints = np.array([[1, 1, 1, 0], [5, 6, 5, 5]], np.uint64)
    order, bounds = arrays.group_fingerprints(fingerprints)
    assert [sorted(group) for group in np.split(order, bounds[1:-1])] == [
        [3],
        [0, 2],
        [1],
    ]


def test_cache_is_cleared_when_full():
    misses = []
    cache = WordCache(lambda word: misses.append(word) or len(word), max_bytes=300)
    assert [cache([b"a", b"bb"]), cache([b"bb", b"c"]), cache([b"bb"])] == [
        [1, 2],
        [2, 1],
        [2],
    ]
    assert misses == ["a", "bb", "c", "bb"]
