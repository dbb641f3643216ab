"""Token counting for a unigram tokenizer, without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary matches in a word. The Viterbi pass tracks only
the best score and its piece count. The counts match those of the ``tokenizers`` library's
``Unigram`` model with its ``Metaspace`` pre-tokenizer, whose rules are:

* each space becomes "▁" and starts a new word, and the marker is prepended to a text if missing;
* scores are summed left to right as doubles, and a later path must score strictly higher, so
  ties go to the path with the longest last piece;
* an out-of-vocabulary character is unknown and gets the minimum score minus ten;
* consecutive unknowns are fused into one token or, with byte fallback, yield one token per byte.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from shelfworth.llm import arrays
from shelfworth.llm.tables import text_bytes
from shelfworth.llm.tasks import make_text_udf
from shelfworth.llm.words import WordCache, factorize_strings

WORD_START = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """The pieces and scores of a unigram tokenizer. ``unknown`` is the unknown token."""

    scores: dict[str, float]
    unknown: str = "<unk>"
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> Vocabulary:
        """Load the vocabulary of a SentencePiece model. Its normalization is not applied."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        return cls(
            scores, model.id_to_piece(model.unk_id()), any(map(model.is_byte, ids))
        )

    @classmethod
    def from_json(cls, path: str | Path) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Its normalizer and added tokens are not applied."""
        model = json.loads(Path(path).read_text("utf-8"))["model"]
        if model.get("type") != "Unigram":
            raise ValueError(f"{path} holds no unigram model")
        unk_token = model["vocab"][model["unk_id"]][0]
        return cls(dict(model["vocab"]), unk_token, model.get("byte_fallback", False))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``n_tokens`` column, without a shuffle.

    Null and empty texts have 0 tokens, and long texts are not truncated. Each row is counted
    independently, regardless of its id or other columns. Empty input produces empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    count_udf = make_text_udf(
        lambda: PieceCounter(Vocabulary(**broadcast_vocab.value)).count_texts, "bigint"
    )
    return docs.withColumn("n_tokens", count_udf(text_bytes()))


class PieceCounter:
    """Counts the pieces in the best segmentation, caching the result for each distinct word."""

    def __init__(self, vocabulary: Vocabulary):
        self._pieces = vocabulary.scores
        self._byte_fallback = vocabulary.byte_fallback
        self._characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown = (1, min(vocabulary.scores.values()) - _UNKNOWN_PENALTY, False)
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(
                piece, (len(piece), score, piece != vocabulary.unknown)
            )
        self._automaton.make_automaton()
        self._longest = max(map(len, vocabulary.scores))
        self._cache = WordCache(self.count_word)

    def count_texts(self, texts: pa.Array) -> pa.Array:
        data, text_bounds = arrays.unpack(pc.replace_substring(texts, WORD_START, " "))
        is_word_start = np.append(data == 0x20, True)
        is_word_start[text_bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        words, codes = factorize_strings(arrays.pack(data, word_bounds))
        counts = np.array(self._cache(words), np.int64)[codes]
        return pa.array(
            np.diff(
                arrays.lengths_to_offsets(counts)[
                    np.searchsorted(word_bounds, text_bounds)
                ]
            )
        )

    def count_word(self, word: str) -> int:
        """Count the pieces in one word, given with or without its leading space."""
        word = WORD_START + word.removeprefix(" ")
        # Entry i covers the prefix ending at character i; index -1 is the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        piece_counts = [0] * (len(word) + 1)
        unknown_runs: dict[int, tuple[float, int, int]] = {}
        for end, (length, score, is_known) in self._matches(word):
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                if is_known:
                    piece_counts[end] = piece_counts[end - length] + 1
                    continue
                # Extend the previous run of unknowns only if it is still the best path to its end.
                run_score, prefix_end, num_bytes = unknown_runs.get(
                    end - length, (None, 0, 0)
                )
                if run_score != best_scores[end - length]:
                    prefix_end, num_bytes = end - length, 0
                num_bytes += len(word[end - length + 1 : end + 1].encode())
                unknown_runs[end] = score, prefix_end, num_bytes
                piece_counts[end] = piece_counts[prefix_end] + self._fused_tokens(
                    word, prefix_end, end, num_bytes
                )
        return piece_counts[-2]

    def _matches(self, word: str):
        """Return matches ordered by end index, then longest first, with unknown characters last."""
        matches = self._automaton.iter(word)
        if self._characters.issuperset(word):
            return matches
        unknown_matches = [
            (i, self._unknown) for i, c in enumerate(word) if c not in self._characters
        ]
        return sorted([*matches, *unknown_matches], key=itemgetter(0))

    def _fused_tokens(
        self, word: str, prefix_end: int, end: int, num_bytes: int
    ) -> int:
        if (
            end - prefix_end <= self._longest
            and word[prefix_end + 1 : end + 1] in self._pieces
        ):
            return 1
        return num_bytes if self._byte_fallback else 1
