"""Count WordPiece tokens in linear time, without materializing the tokens.

WordPiece uses greedy longest-match-first tokenization, and a naive implementation backtracks after every failed
match. Here the vocabulary is a trie with failure links (Song et al., 2021). Each node stores how many tokens are
emitted when the next character has no matching edge, and the node at which matching resumes.
Each character is therefore read once, and counting a word takes only a few additions.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyframe.llm.batches import (
    MemoizedFunction,
    EncodedWords,
    map_chunks,
    lengths_to_offsets,
)
from tallyframe.llm.corpus import texts
from tallyframe.sources.storage import read_file

# Standard WordPiece pre-tokenization: split on whitespace, and isolate punctuation and Chinese characters.
_SINGLE_CHAR_TOKEN_CLASS = r"\p{P}\p{Han}!-/:-@\[-`{-~"
_PRE_TOKENIZE_PATTERN = regex.compile(
    rf"[^\s{_SINGLE_CHAR_TOKEN_CLASS}]+|[{_SINGLE_CHAR_TOKEN_CLASS}]"
)


@dataclass(frozen=True)
class WordPieceVocabulary:
    """A WordPiece vocabulary, split into word-initial pieces and continuation pieces."""

    beginnings: tuple[str, ...]
    continuations: tuple[str, ...]

    @classmethod
    def from_lines(cls, path: str) -> WordPieceVocabulary:
        """Load a vocabulary file with one piece per line, where a ``##`` prefix marks continuation pieces."""
        pieces = read_file(path).decode().split()
        continuations = tuple(piece[2:] for piece in pieces if piece.startswith("##"))
        return cls(
            tuple(piece for piece in pieces if not piece.startswith("##")),
            continuations,
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> WordPieceVocabulary:
        """Load a SentencePiece model. Single characters and pieces with the word boundary marker are word-initial."""
        model = SentencePieceProcessor(model_proto=read_file(path))
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        ]
        initial_pieces = (
            piece.removeprefix("▁")
            for piece in pieces
            if piece.startswith("▁") or len(piece) == 1
        )
        return cls(
            tuple(initial_pieces),
            tuple(piece for piece in pieces if not piece.startswith("▁")),
        )


def count_tokens(docs: DataFrame, vocabulary: WordPieceVocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row, without a shuffle.

    Words are first split on punctuation. A segment that cannot be tokenized counts as one unknown token; there is no
    maximum word length. Null or empty text has zero counts. Null ids and duplicate rows are preserved, and empty
    input produces no rows.
    """

    def count_chunk_tokens(chunk: pa.RecordBatch) -> dict:
        words = EncodedWords.of(chunk["text"])
        counts_per_word = _make_token_counter(vocabulary)(words.vocabulary)
        totals = {
            name: np.diff(
                lengths_to_offsets(counts_per_word.field(name).to_numpy()[words.codes])[
                    words.offsets
                ]
            )
            for name in ("n_tokens", "n_unknown")
        }
        return {"doc_id": chunk["doc_id"], "n_words": words.counts, **totals}

    return map_chunks(
        texts(docs),
        count_chunk_tokens,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
        4 << 20,
    )


class LongestMatchAutomaton:
    """Tries of word-initial and continuation pieces, with failure links and failure pop counts."""

    _BEGIN, _CONTINUE = 0, 1

    def __init__(self, vocabulary: WordPieceVocabulary):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(self._BEGIN, piece) for piece in vocabulary.beginnings
        }
        terminal_nodes |= {
            self._insert(self._CONTINUE, piece) for piece in vocabulary.continuations
        }
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)

        # Failure links point to shallower nodes, so breadth-first order computes each link before it is needed.
        queue = deque([self._BEGIN, self._CONTINUE])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = self._CONTINUE, 1
                else:
                    link = self._follow(
                        self._failure[parent], self._popped[parent], character
                    )
                    self._failure[node], self._popped[node] = link

    def count(self, word: str) -> int | None:
        """Return the number of tokens in a non-empty word, or None if it cannot be tokenized."""
        node, n_tokens = self._follow(self._BEGIN, 0, word)
        while node is not None and node != self._CONTINUE:
            node, n_tokens = self._failure[node], n_tokens + self._popped[node]
        return None if node is None else n_tokens

    def _follow(
        self, node: int | None, n_tokens: int, characters: str
    ) -> tuple[int | None, int]:
        edges = self._edges
        for character in characters:
            while node is not None and character not in edges[node]:
                node, n_tokens = self._failure[node], n_tokens + self._popped[node]
            if node is None:
                break
            node = edges[node][character]
        return node, n_tokens

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node


@lru_cache(maxsize=1)
def _make_token_counter(vocabulary: WordPieceVocabulary) -> MemoizedFunction:
    automaton = LongestMatchAutomaton(vocabulary)

    def count_word_tokens(word: bytes) -> tuple[int, int]:
        counts = [
            automaton.count(segment)
            for segment in _PRE_TOKENIZE_PATTERN.findall(word.decode())
        ]
        return sum(n_tokens or 1 for n_tokens in counts), counts.count(None)

    return MemoizedFunction(
        count_word_tokens, pa.struct({"n_tokens": pa.int32(), "n_unknown": pa.int32()})
    )
