"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled once per epoch into a stream, which is truncated at the source's target and split
into blocks with equal word counts. Slot ``i`` of the mix is assigned to the source whose cumulative weight interval
contains the point ``i * golden ratio mod 1``, and a source's n-th slot gets its n-th block. These points cover the unit
interval evenly, so any range of consecutive slots matches the target proportions to within a few blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.scalars import let
from tallyframe.llm.corpus import (
    packed,
    split_words_with_whitespace,
    trim_end,
    unpack_documents,
    sanitize_text,
    words,
)
from tallyframe.operators.ranking import (
    BUCKET_ROWS,
    with_row_number_by_range,
    with_row_number,
    with_running_sums,
)
from tallyframe.runtime import broadcast_if_small, materialize_summary, store

# The golden ratio minus one. Decimal arithmetic keeps it exact for any number of slots.
_GOLDEN_RATIO_STEP = "0.618033988749894848204587"

# Slots are grouped into sections of this size. A text is sent once to each section that reads from it.
_SLOTS_PER_SECTION = 128


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence is instead cycled over the sources
    in code point order, with the null source last. The mix has ``volume`` times the corpus's word count. No source is
    read more than ``max_epochs`` times; any shortfall is redistributed by weight. Blocks have ``block_words`` words
    regardless of the corpus size.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self):
        if any(
            weight < 0
            for weight in (
                self.weights.values()
                if isinstance(self.weights, Mapping)
                else self.weights
            )
        ):
            raise ValueError("Weights must not be negative.")

    def weigh(self, sources: DataFrame) -> DataFrame:
        """Add a ``weight`` column to sources that have a ``name`` and a zero-based ``source_no``."""
        if not isinstance(self.weights, Mapping):
            index = (F.col("source_no") % len(self.weights)).cast("int")
            return sources.withColumn(
                "weight",
                F.get(F.lit([float(weight) for weight in self.weights]), index),
            )
        lookup = [(name, float(weight)) for name, weight in self.weights.items()]
        lookup = sources.sparkSession.createDataFrame(
            lookup, "listed string, weight double"
        )
        return (
            sources.join(lookup, F.expr("name <=> listed"), "left")
            .drop("listed")
            .fillna(0, ["weight"])
        )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``rows`` has one row per input row: ``row_id``, ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    the source's ``target`` and ``content``, a hash of source and text that distinguishes rows with the same id.

    ``pieces`` defines the mix, ordered by ``slot`` and ``slot_offset``. Each piece selects ``n_words`` words, starting
    at ``first_word``, from the row with the given ``doc_id`` and ``content`` in the given ``epoch``.
    """

    rows: DataFrame
    pieces: DataFrame

    def summary(self) -> DataFrame:
        """Return each row with the number of words ``taken`` from it, including repeats, and its ``first_slot``, if any."""
        totals = self.pieces.groupBy("row_id").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.rows.join(totals, "row_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
            "first_slot",
        )


def plan_mix(docs: DataFrame, recipe: Recipe = Recipe()) -> MixPlan:
    """Plan the mix of documents that have a ``source`` column. Only sizes are shuffled, never texts.

    Each source contributes its target, rounded to whole words, so at most one of its documents is truncated. The plan
    depends only on the rows and the seed; rows that tie in the random order are identical. Null sources and null ids
    are treated as ordinary values, and duplicate rows count separately. A null or empty text has size 0 and is never
    sampled, a very long text spans multiple blocks, and an empty input produces an empty plan.
    """
    doc_sizes = packed(docs).select(
        F.col("doc.doc_id").cast("long").alias("doc_id"),
        F.col("doc.source").cast("string").alias("source"),
        _content_hash().alias("content"),
        F.size(words(sanitize_text("doc.text"))).cast("long").alias("size"),
    )
    doc_sizes = store(
        doc_sizes.withColumn("row_id", F.monotonically_increasing_id()), "sizes"
    )
    sources, n_sources = materialize_summary(_plan_sources(doc_sizes, recipe))
    rows = doc_sizes.join(
        broadcast_if_small(sources, n_sources), F.expr("source <=> name")
    ).drop("name")
    block_count_sql = (
        f"(quota + {recipe.block_words - 1}) div {recipe.block_words} AS blocks"
    )
    slots = schedule_slots(sources.selectExpr("source_no", block_count_sql)).hint(
        "merge"
    )
    pieces = _split_into_blocks(rows, recipe.block_words, recipe.seed).join(
        slots, ["source_no", "block_no"]
    )
    return MixPlan(
        rows.select(
            "row_id", "doc_id", "content", "source", "size", "source_size", "target"
        ),
        pieces.drop("source_no", "block_no"),
    )


def mix_documents(
    docs: DataFrame, recipe: Recipe = Recipe(), position: str | None = None
) -> DataFrame:
    """Apply ``plan_mix`` and return each row once per time it is sampled, with all its columns, in schedule order.

    Each occurrence is placed where its first word is scheduled, so repeats of a document fall in different epochs. The
    document that crosses its source's target is truncated there. ``position`` names an optional output column that
    increases along the mix, so that the order can be restored after a later shuffle.
    """
    occurrences = (
        plan_mix(docs, recipe)
        .pieces.groupBy("doc_id", "content", "row_id", "epoch", "size")
        .agg(
            F.min(F.struct("slot", "slot_offset", "first_word")).alias("due"),
            F.sum("n_words").alias("n_words"),
        )
        .select("*", "due.*")
    )
    mixed = (
        _join_documents(occurrences, docs)
        .select("doc", F.inline("pieces"))
        .sortWithinPartitions("slot", "slot_offset")
    )
    if position:
        word_offset = F.col("slot") * recipe.block_words + F.col("slot_offset")
        mixed = mixed.withColumn("doc", F.col("doc").withField(position, word_offset))
    truncated = _slice_words(
        split_words_with_whitespace(sanitize_text("doc.text")),
        F.col("first_word"),
        F.col("n_words"),
    )
    return unpack_documents(
        mixed,
        F.when(F.col("n_words") < F.col("size"), truncated).otherwise(
            F.col("doc.text")
        ),
    )


def mix_blocks(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Apply ``plan_mix`` as ordered, fixed-size blocks: ``slot``, ``source``, ``n_words``, ``doc_ids`` and ``texts``.

    Slots are consecutive from 0, and only a source's last block can be short. The two arrays have one entry per
    document excerpt, so that a trainer can mark document boundaries.
    """

    def extract_excerpts(doc_words: Column) -> Column:
        def with_text(piece: Column) -> Column:
            return piece.withField(
                "text", _slice_words(doc_words, piece["first_word"], piece["n_words"])
            )

        return F.transform("pieces", with_text)

    excerpts = _join_documents(plan_mix(docs, recipe).pieces, docs).select(
        "section",
        "doc.doc_id",
        "doc.source",
        F.inline(
            let(
                split_words_with_whitespace(sanitize_text("doc.text")), extract_excerpts
            )
        ),
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("slot_offset", "doc_id", "text"))
    )
    blocks = excerpts.groupBy("section", "slot", "source").agg(
        F.sum("n_words").alias("n_words"), sorted_parts.alias("parts")
    )
    result = blocks.selectExpr(
        "slot", "source", "n_words", "parts.doc_id AS doc_ids", "parts.text AS texts"
    )
    return result.sortWithinPartitions("slot")


def allocate_targets(total: float, sources: DataFrame) -> DataFrame:
    """Add each source's ``target``, its share of ``total`` in proportion to ``weight``.

    Targets are capped at ``supply`` and the excess is redistributed (water-filling). Sources reach their cap in order
    of supply per unit weight. The remaining total per unit of uncapped weight rises while sources are being capped and
    falls afterwards, so its maximum over the running sums is the final share, for any number of sources.
    """
    levels = sources.filter("weight > 0").groupBy(F.expr("supply / weight AS level"))
    levels, _ = materialize_summary(
        levels.agg(F.sum("supply").alias("supply"), F.sum("weight").alias("weight"))
    )
    total_supply = levels.selectExpr("nvl(sum(supply), 0)").first()[0]
    sum_columns = {"open_supply": "supply", "open_weight": "weight"}
    cumulative = with_running_sums(
        levels,
        [],
        F.expr("-floor(16 * log2(level + 1))"),
        [F.desc("level")],
        sum_columns,
    )
    remaining = cumulative.withColumn(
        "left", F.lit(total) - (F.lit(total_supply) - F.col("open_supply"))
    )
    peak = remaining.selectExpr(
        "max(struct(left / open_weight, left, open_weight))"
    ).first()[0]
    share = F.col("weight") * peak.left / peak.open_weight if peak else F.lit(0.0)
    return sources.withColumn("target", F.least(F.col("supply").cast("double"), share))


def schedule_slots(sources: DataFrame) -> DataFrame:
    """Assign a zero-based ``slot`` and a per-source ``block_no`` to each of the ``blocks`` of every ``source_no``.

    Points assigned to a source with no remaining blocks are skipped. Every gap between the first n points is smaller
    than 2 / n, so two points per block are always enough.
    """
    sources = sources.filter("blocks > 0")
    total, n_sources = sources.selectExpr("nvl(sum(blocks), 0)", "count(*)").first()
    # Bin the intervals into equal-width cells so that the range join can run as an equi-join.
    cell_width = total // max(n_sources, 1) + 1
    intervals = (
        with_running_sums(
            sources,
            [],
            F.expr(f"source_no div {BUCKET_ROWS}"),
            ["source_no"],
            {"high": "blocks"},
        )
        .withColumn("low", F.expr("high - blocks"))
        .withColumn(
            "cell",
            F.expr(
                f"explode(sequence(low div {cell_width}, (high - 1) div {cell_width}))"
            ),
        )
    )
    point_sql = f"bigint(floor(double(CAST(id AS DECIMAL(13, 0)) * {_GOLDEN_RATIO_STEP} % 1) * {total})) AS point"
    points = sources.sparkSession.range(2 * total).selectExpr("id AS turn", point_sql)
    in_interval = F.expr(
        f"point div {cell_width} = cell AND low <= point AND point < high"
    )
    matched = points.join(
        broadcast_if_small(*materialize_summary(intervals)), in_interval
    )
    assignments = matched.select("turn", "source_no", "blocks")
    bucket = F.expr(f"turn div {BUCKET_ROWS}")
    accepted = with_row_number(
        assignments, ["source_no"], bucket, ["turn"], "rank"
    ).filter("rank <= blocks")
    numbered = with_row_number(store(accepted, "turns"), [], bucket, ["turn"], "place")
    return numbered.selectExpr("place - 1 AS slot", "source_no", "rank - 1 AS block_no")


def _plan_sources(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each source's ``name``, ``source_no``, row count, size, ``target`` and ``quota`` (the rounded target)."""
    totals = doc_sizes.groupBy(F.col("source").alias("name"))
    totals = totals.agg(
        F.count("*").alias("source_rows"), F.sum("size").alias("source_size")
    )
    numbered = with_row_number_by_range(
        totals, [], [F.asc_nulls_last("name")], "source_no"
    )
    weighted, _ = materialize_summary(
        recipe.weigh(numbered.withColumn("source_no", F.col("source_no") - 1))
    )
    total = recipe.volume * weighted.selectExpr("nvl(sum(source_size), 0)").first()[0]
    allocated = allocate_targets(
        float(total),
        weighted.withColumn("supply", recipe.max_epochs * F.col("source_size")),
    )
    return allocated.withColumn("quota", F.expr("bigint(rint(target))")).drop(
        "weight", "supply"
    )


def _split_into_blocks(rows: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source into a stream of ``quota`` words and return one row per document piece within a block."""
    occurrences = (
        rows.filter("size > 0 AND quota > 0")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int((quota - 1) div source_size)))")
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "content"))
    )
    # Buckets preserve the stream order and have a bounded number of rows, regardless of the source size.
    bucket_count_sql = f"(source_rows div {BUCKET_ROWS // 50} + 1)"
    bucket = F.expr(
        f"epoch * ({bucket_count_sql} + 1) + floor((draw / {2.0**64}D + 0.5D) * {bucket_count_sql})"
    )
    stream = with_running_sums(
        occurrences,
        ["source_no"],
        bucket,
        ["draw", "doc_id", "row_id"],
        {"through": "size"},
    )
    return (
        stream.selectExpr(
            "*", "through - size AS start", "least(through, quota) AS stop"
        )
        .filter("start < stop")
        .withColumn(
            "block_no",
            F.expr(
                f"explode(sequence(start div {block_words}, (stop - 1) div {block_words}))"
            ),
        )
        .withColumn("begin", F.expr(f"greatest(start, block_no * {block_words})"))
        .selectExpr(
            *(
                "source_no",
                "block_no",
                "row_id",
                "doc_id",
                "content",
                "source",
                "size",
                "epoch",
            ),
            f"begin % {block_words} AS slot_offset",
            "begin - start AS first_word",
            f"least(stop, (block_no + 1) * {block_words}) - begin AS n_words",
        )
    )


def _join_documents(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each ``doc`` to its ``pieces`` in each ``section`` of the mix, range-partitioned by section.

    A heavily repeated row therefore leaves the join once per section and is exploded only afterwards. The length of
    each ``pieces`` array is bounded by the number of words in a section.
    """
    piece_struct = F.struct("slot", "slot_offset", "first_word", "n_words", "size")
    grouped = pieces.groupBy(
        F.expr("nvl(doc_id, 0) AS id"),
        "content",
        F.expr(f"slot div {_SLOTS_PER_SECTION} AS section"),
    )
    grouped = grouped.agg(F.collect_list(piece_struct).alias("pieces"))
    # Deduplicate on the join key. Which row is kept only matters if the duplicates differ in other columns.
    unique_docs = (
        packed(docs)
        .groupBy(
            F.expr("nvl(bigint(doc.doc_id), 0) AS id"), _content_hash().alias("content")
        )
        .agg(
            F.min_by("doc", F.col("doc").dropFields("text").cast("string")).alias("doc")
        )
    )
    joined = grouped.join(unique_docs.hint("merge"), ["id", "content"])
    return joined.select("section", "doc", "pieces").repartitionByRange("section")


def _slice_words(
    words_with_whitespace: Column, first_word: Column, n_words: Column
) -> Column:
    return trim_end(
        F.concat_ws(
            "",
            F.slice(
                words_with_whitespace, first_word.cast("int") + 1, n_words.cast("int")
            ),
        )
    )


def _content_hash() -> Column:
    return F.xxhash64(
        F.isnull("doc.doc_id"), F.col("doc.source").cast("string"), "doc.text"
    )


def _create_lookup_df(spark: SparkSession, rows: list[dict], columns: str) -> DataFrame:
    """Create a broadcast lookup table with a few rows per source."""
    return F.broadcast(
        spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(columns)))
        )
    )
