"""All chat turns in these tests are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyframe.llm.conversations import prefix_trie
from tallyframe.llm.corpus import read_conversations
from tests.llm.samples import EDGE_CASE_TEXTS, sha256, split
from tests.support import assert_same_rows, to_tuples


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(
            ["depth", "node", "parent", "words", "digest", "_bucket"], F.lit("extra")
        )
    )


def by_hand(rows, empty_conv_ids=()):
    paths = {conv_id: [] for conv_id in empty_conv_ids}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            paths.setdefault(conv_id, []).append(
                (turn is not None, turn, role or "", sha256(text or ""), text or "")
            )
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        path = tuple((role, text) for _, _, role, _, text in sorted(path))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]].update(
                [path[: depth + 1]] if depth < len(path) else []
            )
    leaf_counts, saved_tokens = {}, {}
    for node in sorted(members, key=len, reverse=True):
        ids, child_nodes = members[node], children[node]
        leaf_counts[node] = sum(map(leaf_counts.get, child_nodes)) or 1
        saved_tokens[node] = sum(map(saved_tokens.get, child_nodes)) + (
            len(ids) - 1
        ) * (len(split(node[-1][1])) if node else 0)
        terminal_ids_digest = sha256(
            ",".join(
                str(member_id)
                for member_id in ids
                if len(paths[member_id]) == len(node)
            )
        )
        parent = members[node[:-1]][0] if node else None
        yield ids[0], len(node), parent, len(ids), len(child_nodes), leaf_counts[
            node
        ], saved_tokens[node], terminal_ids_digest


def test_matches_hand_computed_example(spark):
    conversations = {
        7: ["hi there", "yes"],
        9: ["hi there", "no", "why not"],
        10: ["hi there", "yes"],
        8: ["hi there"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    expected = [
        (3, 0, None, 5, 1, 2, 7, sha256("3")),
        (7, 1, 3, 4, 2, 2, 7, sha256("8")),
        (7, 2, 7, 2, 0, 1, 1, sha256("7,10")),
        (9, 2, 7, 1, 1, 1, 0, sha256("")),
        (9, 3, 9, 1, 0, 1, 0, sha256("9")),
    ]
    assert_same_rows(
        prefix_trie(
            turns(spark, rows), spark.createDataFrame([(3,), (7,)], "conv_id int")
        ),
        expected,
    )


def test_matches_reference_on_sample_data(spark, medium):
    expected = by_hand(to_tuples(medium.arrow("conversations")))
    assert_same_rows(prefix_trie(read_conversations(spark, medium.path)), expected)


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_handles_branches_in_every_block(spark, block_turns):
    """Each conversation extends a prefix of an earlier one, and identical turns recur after different prefixes."""
    rng, paths = random.Random(5), [["a b"] * 40]
    for _ in range(80):
        base_path = rng.choice(paths)
        paths.append(
            base_path[: rng.randint(1, len(base_path))]
            + rng.choices(["a b", "c", ""], k=rng.randrange(12))
        )
    ids = rng.sample(range(-5000, 5000), len(paths))
    rows = [
        (conv_id, 3 * n, "user", text)
        for conv_id, path in zip(ids, paths)
        for n, text in enumerate(path)
    ]
    assert_same_rows(
        prefix_trie(turns(spark, rows), block_turns=block_turns), by_hand(rows)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (conv_id, turn, None, text)
        for conv_id in (-(2**63), 2**63 - 1)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (1, 0, "", ""),
        (1, None, "a", "b"),
        (2, 0, "ab", ""),
        (3, 0, "a", "b"),
        (3, 0, "a", "b"),
    ]
    rows += [
        (4, 1, "x", "tie"),
        (4, 1, "x", "other"),
        (4, 1, "w", "tie"),
        (None, 0, "a", "b"),
        (5, None, None, None),
    ]
    rows += [
        (6, turn, "a", str(turn))
        for turn in (2**63 - 1, -(2**63), None, -70_000, -1, 70_000)
    ]
    assert_same_rows(prefix_trie(turns(spark, rows)), by_hand(rows))


def test_handles_many_duplicates_and_high_fan_out(spark):
    rows = [
        (n, 0, "user", "same words" if n % 3 == 0 else str(n))
        for n in range(-3000, 30_000)
    ]
    assert_same_rows(prefix_trie(turns(spark, rows)), by_hand(rows))


def test_handles_very_long_conversations(spark):
    length, branch_turn = 60_000, 55_001
    turns_df = spark.range(2 * length).selectExpr(
        "id % 2 AS conv_id", "id div 2 AS turn", "'user' AS role"
    )
    trie = prefix_trie(
        turns_df.withColumn(
            "text", F.expr(f"IF(turn = {branch_turn}, string(conv_id), 'go on')")
        )
    )
    is_shared = f"conv_id = 0 AND n_convs = 2 AND n_leaves = 2 AND saved_tokens = 2 * ({branch_turn} + 1 - greatest(depth, 1))"
    is_unshared = (
        f"depth > {branch_turn} AND n_convs = 1 AND n_leaves = 1 AND saved_tokens = 0"
    )
    counts = trie.selectExpr(
        f"count_if({is_shared})", f"count_if({is_unshared})", "count(*)"
    ).first()
    assert tuple(counts) == (
        branch_turn + 1,
        2 * (length - branch_turn),
        2 * length - branch_turn + 1,
    )


def test_single_conversation_ending_at_block_boundary(spark):
    rows = [(4, turn, "user", "all alone") for turn in range(7)]
    assert_same_rows(prefix_trie(turns(spark, rows), block_turns=4), by_hand(rows))


def test_handles_empty_input(spark):
    assert prefix_trie(turns(spark, [])).count() == 0
