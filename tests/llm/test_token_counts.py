from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyframe.llm import queries
from tallyframe.llm.corpus import resolve_tokenizer_path
from tallyframe.llm.token_counts import (
    LongestMatchAutomaton,
    WordPieceVocabulary,
    count_tokens,
)
from tests.llm.samples import documents, split
from tests.support import assert_same_rows

VOCABULARIES = st.lists(st.text("abc", max_size=5), max_size=12).map(tuple)
WORD_LISTS = st.lists(st.text("abc", min_size=1, max_size=14), min_size=5)


def count_tokens_greedy(word, vocabulary):
    count, candidates = 0, vocabulary.beginnings
    while word:
        if not (
            piece := max(
                (piece for piece in candidates if word.startswith(piece)),
                key=len,
                default="",
            )
        ):
            return None
        word, count, candidates = (
            word[len(piece) :],
            count + 1,
            vocabulary.continuations,
        )
    return count


@settings(max_examples=400, deadline=None)
@given(VOCABULARIES, VOCABULARIES, st.sampled_from(["", "ab", "abc"]), WORD_LISTS)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, alphabet, words
):
    vocabulary = WordPieceVocabulary(
        (*initial_pieces, *alphabet), (*continuation_pieces, *alphabet)
    )
    automaton = LongestMatchAutomaton(vocabulary)
    assert [automaton.count(word) for word in words] == [
        count_tokens_greedy(word, vocabulary) for word in words
    ]


def test_edge_cases_and_empty_input(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\nx\n,\n漢\n##x\n##xx\n##aff\n##able\n")
    vocabulary = WordPieceVocabulary.from_lines(str(tmp_path / "vocab.txt"))
    cases = [
        (1, "unaffable, unaffably", 2, 5, 1),
        (1, "unaffable, unaffably", 2, 5, 1),
        (None, "x x 漢字", 2, 4, 1),
        (2, None, 0, 0, 0),
        (3, " \n", 0, 0, 0),
        (4, "x" * 200_001, 1, 100_001, 0),
    ]
    counts_df = count_tokens(documents(spark, [case[:2] for case in cases]), vocabulary)
    assert_same_rows(counts_df, [(doc_id, *counts) for doc_id, _, *counts in cases])
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_query_counts_match_huggingface_tokenizer(spark, small):
    vocabulary = WordPieceVocabulary.from_sentencepiece(
        resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    pieces = {
        "[UNK]",
        *vocabulary.beginnings,
        *(f"##{piece}" for piece in vocabulary.continuations),
    }
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: n for n, piece in enumerate(pieces)}, max_input_chars_per_word=10**6
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenized = [
        (row, tokenizer.encode(row.text or "").tokens) for row in small["documents"]
    ]
    expected = [
        (row.doc_id, len(split(row.text)), len(tokens), tokens.count("[UNK]"))
        for row, tokens in tokenized
    ]
    assert_same_rows(queries.word_piece_counts(spark, small.path), expected)
