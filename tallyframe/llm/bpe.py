"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

The merge ranks of adjacent pairs in a piece (pre-token) are stored as the leaves of a segment tree. The root holds
the next pair to merge, the leftmost one with the lowest rank, and each merge updates three leaves. Encoding an n-byte
piece therefore takes O(n log n) time, even for a megabyte of text without whitespace. Each worker encodes a distinct
piece once and caches the result.
"""

from __future__ import annotations

import json
import math
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm.batches import (
    MemoizedFunction,
    flatten_binary_array,
    lists,
    map_chunks,
    map_partitions,
    split_by_budget,
    flatten_list_array,
)
from tallyframe.llm.corpus import texts
from tallyframe.llm.pieces import pretokenize
from tallyframe.sources.storage import read_file

# Large enough that most pieces in a chunk are duplicates.
CHUNK_BYTES = 4 << 20

# Vocabulary files map printable bytes to themselves and all other bytes, in order, to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = tuple(
    byte for byte in range(256) if byte not in _PRINTABLE_BYTES
)
_BYTE_TO_CODEPOINT = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 256 + n for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    position: str | None = None,
) -> DataFrame:
    """Tokenize documents without a shuffle, returning ``doc_id`` and ``ids`` for each input row.

    If ``with_decoded`` is set, a ``decoded`` column holds the ids decoded back to text. No special tokens are added,
    but those that appear literally in a text are encoded to their ids. Null or empty text produces no ids, and long
    text is never truncated. Null ``doc_id`` values and duplicate rows are preserved, and empty input returns no rows.
    Other columns are ignored, except the one named by ``position``, which is passed through as ``position``.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        tokenizer = ByteBpe.cached(tokenizer_json)
        ids = tokenizer.encode(chunk["text"])
        input_columns = {name: chunk[name] for name in chunk.schema.names}
        return input_columns | {
            "ids": ids,
            "decoded": tokenizer.decode(ids) if with_decoded else None,
        }

    schema_ddl = (
        "doc_id long, ids array<int>"
        + ", decoded string" * with_decoded
        + ", position long" * bool(position)
    )
    return map_chunks(texts(docs, position), encode_chunk, schema_ddl, CHUNK_BYTES)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Special tokens are kept as literal text, null and unknown ids are skipped, a null list decodes to an empty string,
    and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def decode_partition(batches):
        for batch in batches:
            for start, stop in split_by_budget(
                batch["ids"].value_lengths().to_numpy(), CHUNK_BYTES // 4
            ):
                chunk = batch.slice(start, stop - start)
                yield {
                    "doc_id": chunk["doc_id"],
                    "text": ByteBpe.cached(tokenizer_json).decode(chunk["ids"]),
                }

    ids_df = encoded_df.select(
        "doc_id", F.coalesce(F.array_compact("ids"), F.array()).alias("ids")
    )
    return map_partitions(ids_df, decode_partition, "doc_id long, text string")


def read_tokenizer_json(tokenizer_path: str) -> str:
    """Read a tokenizer's JSON, raising ``ValueError`` before any job starts if it is not a plain byte-level BPE."""
    tokenizer_json = read_file(tokenizer_path).decode()
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    return tokenizer_json


class MinSegmentTree:
    """An array-backed segment tree. Node ``i`` is the minimum of nodes ``2i`` and ``2i + 1``; node 1 is the root."""

    __slots__ = ("nodes", "size")

    def __init__(self, leaves: list[float]):
        self.size = len(leaves)
        self.nodes = nodes = leaves + leaves
        for node in range(self.size - 1, 0, -1):
            left, right = nodes[2 * node], nodes[2 * node + 1]
            nodes[node] = left if left < right else right

    def update(self, leaf: int, value: float) -> None:
        """Set a leaf and update its ancestors, stopping at the first unchanged node."""
        nodes, node = self.nodes, leaf + self.size
        while node and nodes[node] != value:
            nodes[node] = value
            if nodes[node ^ 1] < value:
                value = nodes[node ^ 1]
            node >>= 1


class ByteBpe:
    """A byte-level BPE tokenizer for Arrow arrays, built from the JSON returned by ``read_tokenizer_json``."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self._byte_ids = [
            vocabulary[chr(_BYTE_TO_CODEPOINT[byte])] for byte in range(256)
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [vocabulary[left + right] for left, right in merges]
        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._ids_of_pieces = MemoizedFunction(self._encode_piece, pa.list_(pa.int32()))

        id_to_bytes = {
            token_id: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self._added.items()}
        self.vocabulary_size = max(id_to_bytes) + 1
        # Unknown ids map to an empty sentinel entry after the last id.
        self._bytes = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(self.vocabulary_size + 1)
            ]
        )

    @classmethod
    @lru_cache(maxsize=1)
    def cached(cls, tokenizer_json: str) -> ByteBpe:
        """Return the per-worker instance, so that its merge cache is reused across tasks."""
        return cls(tokenizer_json)

    def encode(self, batch_texts: pa.Array) -> pa.ListArray:
        pieces, piece_offsets = pretokenize(batch_texts, self._added)
        ids, id_offsets = flatten_list_array(self._ids_of_pieces(pieces))
        return lists(ids, id_offsets[piece_offsets])

    def decode(self, batch_ids: pa.ListArray) -> list[str]:
        ids, id_offsets = flatten_list_array(batch_ids)
        is_known = (ids >= 0) & (ids < self.vocabulary_size)
        data, byte_offsets = flatten_binary_array(
            self._bytes.take(pc.if_else(is_known, ids, self.vocabulary_size))
        )
        text_offsets = byte_offsets[id_offsets].tolist()
        return [
            data[start:stop].tobytes().decode(errors="replace")
            for start, stop in zip(text_offsets, text_offsets[1:])
        ]

    def merge(self, piece: bytes) -> list[int]:
        """Return the token ids of one piece. Leaves store ``rank * size + position``, so ties go to the leftmost pair."""
        get_rank = self._ranks.get
        no_merge = math.inf
        size = len(piece)
        # The symbols form a doubly linked list. Both ends point to a trailing sentinel that never merges.
        symbols = [*map(self._byte_ids.__getitem__, piece), None]
        prev_links = list(range(-1, size))
        next_links = list(range(1, size + 1))
        tree = MinSegmentTree(
            [
                get_rank(pair, no_merge) * size + i
                for i, pair in enumerate(zip(symbols, symbols[1:]))
            ]
        )
        while (min_key := tree.nodes[1]) != no_merge:
            rank, left = divmod(min_key, size)
            prev_idx = prev_links[left]
            right = next_links[left]
            next_idx = next_links[left] = next_links[right]
            prev_links[next_idx] = left
            merged_id = symbols[left] = self._merged_ids[rank]
            symbols[right] = None
            tree.update(right, no_merge)
            if prev_idx >= 0:
                tree.update(
                    prev_idx,
                    get_rank((symbols[prev_idx], merged_id), no_merge) * size
                    + prev_idx,
                )
            tree.update(
                left, get_rank((merged_id, symbols[next_idx]), no_merge) * size + left
            )
        return [symbol for symbol in symbols if symbol is not None]

    def _encode_piece(self, piece: bytes) -> tuple[int, ...]:
        return (
            (self._added[piece],) if piece in self._added else tuple(self.merge(piece))
        )


class LibraryBpe(ByteBpe):
    """A ``ByteBpe`` that delegates merging each distinct piece to the ``tokenizers`` library's native code."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._model = Tokenizer.from_str(tokenizer_json).model

    def merge(self, piece: bytes) -> list[int]:
        return [
            token.id
            for token in self._model.tokenize(
                piece.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
        ]
