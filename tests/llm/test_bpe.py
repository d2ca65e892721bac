import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyframe.llm import bpe, queries
from tallyframe.llm.batches import MemoizedFunction
from tallyframe.llm.corpus import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, documents, sha256
from tests.support import assert_same_rows

TOKENIZER_PATH = resolve_tokenizer_path(queries.BYTE_BPE_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
DEFINITION = bpe.read_tokenizer_json(TOKENIZER_PATH)

EDGE_CASE_FRAGMENTS = [
    *" \n\t'sdtmlrev1!é  　\x85\x1c²",
    "ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "  ",
]
TEXTS = st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("kind", [bpe.ByteBpe, bpe.LibraryBpe])
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(kind, texts):
    tokenizer = kind.cached(DEFINITION)
    encoded = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == [reference_token_ids(text) for text in texts]
    assert tokenizer.decode(encoded) == texts


@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=20),
    st.lists(st.tuples(st.integers(0), st.integers(0, 50))),
)
def test_segment_tree_root_is_minimum_after_updates(leaves, updates):
    tree = bpe.MinSegmentTree(leaves)
    for index, value in updates:
        leaves[index % len(leaves)] = value
        tree.update(index % len(leaves), value)
        assert tree.nodes[1] == min(leaves)


def test_memoized_function_computes_uncached_values_when_full():
    calls = []
    memoized = MemoizedFunction(
        lambda value: calls.append(value) or len(value), pa.int32(), capacity=2
    )
    for _ in range(2):
        assert memoized(pa.array(["a", "bb", "a", "ccc", "ccc"])).to_pylist() == [
            1,
            2,
            1,
            3,
            3,
        ]
    assert calls == [b"a", b"bb", b"ccc", b"ccc"]


def test_edge_case_rows_round_trip(spark):
    encoded_df = bpe.encode_documents(
        documents(spark, EDGE_CASE_ROWS).coalesce(2), TOKENIZER_PATH
    )
    assert_same_rows(
        encoded_df,
        [(doc_id, reference_token_ids(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert_same_rows(
        bpe.decode_documents(encoded_df, TOKENIZER_PATH),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )


def test_malformed_and_unknown_ids_decode_like_reference_tokenizer(spark):
    malformed_ids = reference_token_ids("a\U0001f600")[:-1] + [50256, 60000, 64]
    df = spark.createDataFrame(
        [(1, malformed_ids), (2, None), (3, [None, -1, 64])],
        "doc_id long, ids array<int>",
    )
    expected = [
        (1, REFERENCE_TOKENIZER.decode(malformed_ids, skip_special_tokens=False)),
        (2, ""),
        (3, "a"),
    ]
    assert_same_rows(bpe.decode_documents(df.coalesce(1), TOKENIZER_PATH), expected)


def test_encode_accepts_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    assert bpe.encode_documents(documents(spark, []), TOKENIZER_PATH).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_documents(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_bpe_round_trip_query_matches_reference(spark, small):
    encoded = [(row, reference_token_ids(row.text)) for row in small["documents"]]
    expected = [
        (row.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(row.text or ""))
        for row, ids in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small.path), expected)
