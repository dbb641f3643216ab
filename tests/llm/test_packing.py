"""Test that sequence packing round-trips token ids exactly."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfworth.llm.encoding import Encoder, get_tokenizer_path
from shelfworth.llm.packing import (
    PackingConfig,
    BestFitPacker,
    DocumentChunk,
    pack_documents,
    assemble_sequences,
)
from tests.llm.corpora import make_edge_case_rows, create_documents_df

FRAGMENTS = [*" \t\n\r.,'sa1éжí\x1c\x85\xa0 　あ", "'ll", "  ", "<|endoftext|>"]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def make_piece(length):
    return DocumentChunk(0, length, 0, length, bytes(4 * length))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splitting_texts_preserves_token_ids(name):
    definition = get_tokenizer_path(name).read_text("utf-8")
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXTS | st.text(max_size=20), min_size=1, max_size=6))
    def assert_matches_tokenizer(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected

    assert_matches_tokenizer()


def test_packs_every_token_exactly_once_without_gaps(spark):
    rows = make_edge_case_rows()
    path = get_tokenizer_path("byte_bpe_50k.json")
    config = PackingConfig(end_id=1, length=256, open_windows=3, max_padding=4)
    packed = pack_documents(
        create_documents_df(spark, rows, partitions=20, clashing=True), path, config
    )
    tokenizer = Tokenizer.from_file(str(path))
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )

    actual, sequences = Counter(), defaultdict(list)
    for row in sorted(packed.collect(), key=lambda row: row.offset):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.length, row.offset) == (len(ids), len(sequences[row.sequence_id]))
        actual.update(
            (row.doc_id, row.doc_tokens, *entry) for entry in enumerate(ids, row.start)
        )
        sequences[row.sequence_id] += ids
    assert actual == expected
    assert max(map(len, sequences.values())) <= 256
    assert sum(len(ids) < 252 for ids in sequences.values()) <= 2

    for row in assemble_sequences(packed, config, pad_id=7).collect():
        ids = sequences[row.sequence_id]
        padding = [] if len(ids).bit_count() == 1 else [7] * (256 - len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + padding


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(PackingConfig(end_id=0, length=10, max_padding=10), limit=2)
    emitted = [
        window for size in (6, 7, 2, 5) for window in packer.place(make_piece(size))
    ]
    assert [[p.length for p in window.pieces] for window in emitted] == [[7, 2]]
    assert [window.room for window in packer.open] == [4, 5]


@pytest.mark.parametrize(
    "sizes", [[1025] * 200, random.Random(0).choices(range(1, 2049), k=900)]
)
def test_open_windows_and_padding_stay_bounded(sizes):
    packer, windows = BestFitPacker(PackingConfig(end_id=0), limit=8), []
    for size in sizes:
        windows += packer.place(make_piece(size))
        assert len(packer.open) <= 8
    windows += packer.drain()
    assert sum(p.length for window in windows for p in window.pieces) == sum(sizes)
    assert sum(window.room > 32 for window in windows) <= 1
