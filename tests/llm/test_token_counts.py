"""Test token counts against the unigram model of the ``tokenizers`` library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfworth.llm.encoding import get_tokenizer_path
from shelfworth.llm.token_counts import PieceCounter, Vocabulary, count_tokens
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    create_documents_df,
)

# A narrow range of small integer scores produces many tied segmentations.
VOCABULARIES = st.dictionaries(
    st.text("ab▁é", min_size=1, max_size=4), st.integers(-4, -1).map(float)
)
TEXTS = st.lists(st.sampled_from([*"aaabb é▁\n語", "<unk>"]), max_size=20).map("".join)


def build_reference_tokenizer(vocabulary):
    pieces = list(vocabulary.scores)
    model = models.Unigram(
        list(vocabulary.scores.items()),
        pieces.index(vocabulary.unknown),
        vocabulary.byte_fallback,
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@settings(max_examples=500, deadline=None, database=None)
@given(VOCABULARIES, st.lists(TEXTS, min_size=1, max_size=8), st.booleans())
def test_ties_and_unknown_tokens_match_reference_tokenizer(
    pieces, texts, byte_fallback
):
    byte_pieces = {f"<0x{byte:02X}>": 0.0 for byte in range(256) if byte_fallback}
    vocabulary = Vocabulary(
        {"<unk>": 0.0} | pieces | byte_pieces, byte_fallback=byte_fallback
    )
    expected = [
        len(encoding.ids)
        for encoding in map(build_reference_tokenizer(vocabulary).encode, texts)
    ]
    assert PieceCounter(vocabulary).count_texts(pa.array(texts)).to_pylist() == expected


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"<unk>": 0.0, "▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    assert PieceCounter(Vocabulary(scores)).count_word("abc") == 3


def test_edge_cases_match_reference_tokenizer(spark, tmp_path):
    vocabulary = Vocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    tokenizer = build_reference_tokenizer(vocabulary)
    actual = count_tokens(
        create_documents_df(spark, make_edge_case_rows(), clashing=True), vocabulary
    ).collect()
    assert len(actual) == len(make_edge_case_rows())
    assert all(
        row.n_tokens == len(tokenizer.encode(row.text or "").ids) for row in actual
    )
    assert all(
        row[name] == row.source for row in actual for name in CONFLICTING_COLUMNS
    )

    tokenizer.save(str(tmp_path / "unigram.json"))
    assert Vocabulary.from_json(tmp_path / "unigram.json") == vocabulary


def test_rejects_non_unigram_models():
    with pytest.raises(ValueError, match="no unigram model"):
        Vocabulary.from_json(get_tokenizer_path("byte_bpe_50k.json"))
