"""The prefix trie of conversations: which openings they share, and how many tokens sharing them would save.

A conversation is cut into blocks of a few turns, and a block is a row with one column of turn ids per position. A
``ROLLUP`` over these columns aggregates all prefixes at once, and ``grouping_id`` tells their lengths. A later block is
keyed by the node at which the block before it ended.

A turn's id is 96 bits of a hash of its position, role and text, and a node's key is the sum of the ids on its path.
So the keys of all blocks come from one running sum, and the number of jobs does not depend on the longest
conversation. Texts are read once and never shuffled.

Most nodes have one member, and the first ``ROLLUP`` says all about them. A second one sums up the subtrees of the
others, over blocks that are cut off where their conversation goes on alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.batches import Columns, rows_to_batches, map_partitions
from tallyframe.llm.corpus import sanitize_text, words
from tallyframe.operators.groups import salted_join
from tallyframe.operators.ranking import BUCKET_ROWS, with_row_number, with_running_sums
from tallyframe.runtime import join_aggregates, store, materialize_with_cleanup

TURNS_PER_BLOCK = 8

# Ids and keys have the halves ``high`` and ``low`` of so many bits, which leaves a long room for a block's sum.
_HALF_BITS = 48

# What adds up along a path.
_SUM_COLUMNS = ("high", "low", "words")

# The conversations that end at one node are listed in pieces of ids that differ only in so many bits.
_CHUNK_BITS = 10


def prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``: ``conv_id``, ``turn``, ``role`` and ``text``.

    A node is named by its ``depth`` in turns and by ``conv_id``, the smallest of the ``n_convs`` conversations that
    start with it. It has its parent's ``parent_conv_id`` and its ``n_children``. Over its subtree, itself included,
    ``n_leaves`` counts the childless nodes and ``saved_tokens`` the words that need not be processed twice.
    ``ends_sha256`` digests the ascending ids of the conversations that end at the node, joined by commas. The root
    has depth 0; ``conv_ids`` may name further conversations without turns, which end there.

    A null role or text is empty, and a very long text is read whole. A null turn comes first. Turns that tie are
    ordered by role and then by the SHA-256 of their text, and a repeated row is one more turn. Rows without a
    ``conv_id`` belong to no conversation. Other columns are ignored, and without conversations there are no rows.
    """

    def build() -> DataFrame:
        blocks = store(
            _with_prefix_sums(_blocks(_index_turns(turns, conv_ids), block_turns)),
            "blocks",
        )
        nodes = store(_aggregate_nodes(blocks, block_turns), "nodes")
        shared = store(_shared_nodes(blocks, nodes, block_turns), "shared-nodes")
        parents = shared.selectExpr("node AS parent", "conv_id AS parent_conv_id")
        everything = _unshared_nodes(nodes).unionByName(shared.drop("node"))
        return salted_join(
            everything, parents, "parent", "conv_id", how="left"
        ).selectExpr(
            *(
                "conv_id",
                "depth",
                "IF(depth > 0, nvl(parent_conv_id, conv_id), NULL) AS parent_conv_id",
            ),
            *("n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"),
        )

    return materialize_with_cleanup(build, "prefix-trie")


def turn_bucket() -> Column:
    """Stretches of turn numbers, so that even a conversation of millions of turns is numbered by many tasks."""
    return F.expr(f"nvl(bigint(turn), {-(2**63)}) div {BUCKET_ROWS}")


def _index_turns(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Each conversation's ``turn`` at every ``depth``, as its id and its words. ``conv_ids`` stand at depth 0."""
    digests = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        sanitize_text("role").alias("role"),
        F.unhex(F.sha2(sanitize_text(), 256)).alias("digest"),
        F.size(words(sanitize_text())).cast("long").alias("words"),
    )
    numbered = with_row_number(
        store(digests, "turns"),
        ["conv_id"],
        turn_bucket(),
        ["turn", "role", "digest"],
        "depth",
    )
    turn_id = _hash_halves_sql("xxhash64('{0}', depth, role, digest)")
    steps = numbered.selectExpr("conv_id", "depth", f"struct({turn_id}, words) AS turn")
    if conv_ids is None:
        return steps
    return steps.union(
        conv_ids.filter("conv_id IS NOT NULL").selectExpr(
            "bigint(conv_id)", "0L", "NULL"
        )
    )


def _blocks(steps: DataFrame, width: int) -> DataFrame:
    """A row for each ``width`` of a conversation's ``turns``, from the depth ``start``. The root is the turn at 0.

    ``reach`` is the depth of the block's last turn, or one more if the conversation goes on.
    """
    touched = f"explode(sequence(greatest(depth - 1, 0) div {width}, depth div {width})) AS block_no"
    own = f"IF(depth > 0 AND depth div {width} = block_no, struct(depth, turn), NULL)"
    root = "struct(1L AS high, 0L AS low, 0L AS words)"
    return (
        steps.selectExpr("*", touched)
        .groupBy("conv_id", F.expr(f"block_no * {width} AS start"))
        .agg(
            F.max("depth").alias("reach"),
            F.expr(f"sort_array(collect_list({own})).turn AS turns"),
        )
        .withColumn("turns", F.expr(f"IF(start = 0, array({root}) || turns, turns)"))
        .withColumns(
            {
                name: F.expr(f"aggregate(turns.{name}, 0L, (total, n) -> total + n)")
                for name in _SUM_COLUMNS
            }
        )
    )


def _with_prefix_sums(blocks: DataFrame) -> DataFrame:
    """Give each block the sums of the path before it, as ``entry``. A conversation's last block has its ``ending``."""
    sums = {f"all_{name}": f"CAST({name} AS DECIMAL(19, 0))" for name in _SUM_COLUMNS}
    summed = with_running_sums(
        store(blocks, "unchained"),
        ["conv_id"],
        F.expr(f"start div {BUCKET_ROWS}"),
        ["start"],
        sums,
    )
    return summed.selectExpr(
        *("conv_id", "start", "reach", "turns"),
        f"struct({_hash_halves_sql('all_{0} - {0}')}, bigint(all_words - words) AS words) AS entry",
        f"IF(reach < start + size(turns), struct({_hash_halves_sql('all_{0}')}, bigint(all_words) AS words), NULL) AS ending",
    )


def _hash_halves_sql(number: str) -> str:
    """The two fields of an id or a key: the low bits of an expression in which ``{0}`` stands for the half."""
    return ", ".join(
        f"bigint(pmod({number.format(half)}, {1 << _HALF_BITS})) AS {half}"
        for half in ("high", "low")
    )


def _aggregate_nodes(blocks: DataFrame, width: int, **aggregates: str) -> DataFrame:
    """Every ``node`` with its ``parent``, ``depth`` and ``words_before``, and sums over the blocks that pass it.

    These are the smallest ``conv_id``, ``n_convs``, the furthest ``reach`` and the given ``aggregates``.
    """
    positions = [f"turn_{place}" for place in range(width)]
    wide = blocks.withColumns(
        {name: F.get("turns", place) for place, name in enumerate(positions)}
    )
    measures = {
        "conv_id": "min(conv_id)",
        "n_convs": "count(*)",
        "reach": "max(reach)",
        **aggregates,
    }
    statement = f"""
        SELECT start, entry, {", ".join(positions)}, {width - 1} - bit_count(grouping_id()) AS place,
               {", ".join(f"{measure} AS {name}" for name, measure in measures.items())}
        FROM {{wide}}
        GROUP BY start, entry, ROLLUP({", ".join(positions)})
    """
    path = " + ".join(f"nvl({name}.{{0}}, 0)" for name in ["entry", *positions])
    before = f"{path} - last_turn.{{0}}"
    return (
        blocks.sparkSession.sql(statement, wide=wide)
        .withColumn("last_turn", F.get(F.array(positions), "place"))
        # The empty prefix is the node of the block before, and a prefix that ends in null reaches past the last turn.
        .filter("last_turn IS NOT NULL")
        .selectExpr(
            *measures,
            "start + place AS depth",
            f"struct({_hash_halves_sql(path)}) AS node",
            f"struct({_hash_halves_sql(before)}) AS parent",
            f"{before.format('words')} AS words_before",
        )
    )


def _unshared_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes with one member, below which there is nothing but the rest of that conversation."""
    return nodes.filter("n_convs = 1").selectExpr(
        *("conv_id", "depth", "parent", "n_convs"),
        "bigint(reach > depth) AS n_children",
        "1L AS n_leaves",
        "0L AS saved_tokens",
        "IF(reach > depth, sha2('', 256), sha2(string(conv_id), 256)) AS ends_sha256",
    )


def _shared_nodes(blocks: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The nodes with several members.

    One child is where the smallest member goes on, and every other is where a member forks off. Within the subtree,
    each member but the smallest shares the words from the top to its fork.
    """
    common = (
        join_aggregates(blocks, _find_branch_points(blocks, nodes), "conv_id")
        .filter("alone_from IS NULL OR alone_from > start")
        .withColumn(
            "turns", F.expr(f"slice(turns, 1, int(least(alone_from - start, {width})))")
        )
        .withColumn("fork_place", F.expr("forks_at - start"))
    )
    common = store(common, "common-blocks")
    subtrees = _aggregate_nodes(
        common,
        width,
        forks=f"array({', '.join(f'count_if(fork_place = {place + 1})' for place in range(width))})",
        own_reach="min_by(reach, conv_id)",
        n_leaves="sum(leaves)",
        shared_words="sum(shared_words) - min_by(shared_words, conv_id)",
    )
    ends = _hash_end_nodes(
        common.filter("alone_from IS NULL AND ending IS NOT NULL").select(
            "conv_id", "ending.*"
        )
    )
    return subtrees.join(ends, "node", "left").selectExpr(
        *("node", "conv_id", "depth", "parent", "n_convs", "n_leaves"),
        f"forks[int(depth % {width})] + int(own_reach > depth) AS n_children",
        "shared_words - (n_convs - 1) * words_before AS saved_tokens",
        "nvl(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def _find_branch_points(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """The depth ``forks_at`` from which a conversation's nodes are named after it, and ``alone_from``; null if never.

    It has ``shared_words`` before the fork, or in all if there is none, and ``leaves`` is 1 if a leaf bears its name.
    """
    owned = nodes.selectExpr("conv_id", "words_before", "depth", "n_convs", "reach")
    ended = blocks.filter("ending IS NOT NULL").selectExpr(
        "conv_id", "ending.words AS words_before"
    )
    return (
        owned.unionByName(ended, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(
            F.expr("min(depth) AS forks_at"),
            F.expr("min(IF(n_convs = 1, depth, NULL)) AS alone_from"),
            F.expr("min(words_before) AS shared_words"),
            F.expr("count_if(reach = depth) AS leaves"),
        )
    )


def _hash_end_nodes(endings: DataFrame) -> DataFrame:
    """``ends_sha256`` of each ``node``, from the ``high`` and ``low`` of the node at which each conversation ends.

    SHA-256 cannot be split. So the list is written in small pieces by many tasks, and one task streams them through
    the hash without holding them.
    """
    listed = F.expr("array_join(sort_array(collect_list(conv_id)), ',') AS ids")
    pieces = endings.groupBy(
        "high", "low", F.shiftright("conv_id", _CHUNK_BITS).alias("piece")
    ).agg(listed)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        all_rows = (row for batch in batches for row in batch.to_pylist())
        for (high, low), rows in groupby(all_rows, itemgetter("high", "low")):
            digest = sha256(next(rows)["ids"].encode())
            for row in rows:
                digest.update(b"," + row["ids"].encode())
            yield {"high": high, "low": low, "ends_sha256": digest.hexdigest()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return rows_to_batches(digests(batches), ["high", "low", "ends_sha256"])

    in_order = (
        pieces.repartition("high", "low")
        .sortWithinPartitions("high", "low", "piece")
        .drop("piece")
    )
    hashed = map_partitions(in_order, run, "high long, low long, ends_sha256 string")
    return hashed.selectExpr("struct(high, low) AS node", "ends_sha256")
