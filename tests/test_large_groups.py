"""Tests that skewed groups too large for a single task give the same results as the reference implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyframe import runtime
from tallyframe.operators import (
    clustering,
    detections,
    groups,
    matching,
    ranking,
    suppression,
)
from tallyframe.operators.accuracy import join_ground_truth
from tallyframe.operators.frames import with_recorded_boxes
from tallyframe.operators.pictures import annotate_images
from tests import by_hand, made_up
from tests.support import assert_same_rows

GROUP_SIZE_LIMIT = 40
BOX_SCHEMA = "class_id bigint, conf double, x1 int, y1 int, x2 int, y2 int"


def generate_random_boxes(seed, count, extent, sizes):
    rng, boxes = random.Random(seed), []
    for _ in range(count):
        x = rng.randrange(-extent, extent)
        y = rng.randrange(-extent, extent)
        side = rng.choice(sizes)
        boxes.append(
            (
                rng.randrange(2),
                rng.randrange(1, 30) / 32,
                x,
                y,
                x + side,
                y + side + rng.randrange(3),
            )
        )
    return boxes


BOXES_BY_CALL = {
    1: generate_random_boxes(1, 30, 30, [10, 20]),
    2: generate_random_boxes(2, 1800, 110, [0, 8, 12, 30]),
    3: generate_random_boxes(3, 150, 200, [20, 60, 64, 65, 70, 200, 256, 300, 1100]),
    4: [(0, 0.5, 4 * n, 0, 4 * n + 10, 10) for n in range(1200)],
    5: [(0, 0.5, 60, 60, 70, 70)] * 300,
}


def table(spark, boxes_by_call):
    rows = [
        (call_id, box_no, *box)
        for call_id, boxes in boxes_by_call.items()
        for box_no, box in enumerate(boxes)
    ]
    return spark.createDataFrame(
        rows + rows[::7], f"call_id bigint, box_no int, {BOX_SCHEMA}"
    )


@pytest.fixture(params=[GROUP_SIZE_LIMIT, 10_000], ids=["by joins", "in tasks"])
def limit(request, spark, monkeypatch):
    """Yield a group size limit that selects either the join-based or the single-task code path.

    Also lower the size settings so that groups span several Arrow batches and grid cells overflow.
    """
    monkeypatch.setattr(suppression, "_CONTENDERS", 128)
    monkeypatch.setattr(suppression, "_LANES", 4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    yield request.param
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(("iou", "by_class"), [(0.3, False), (0.1, True)])
def test_suppression(spark, limit, iou, by_class):
    expected = [
        (call_id, box_no, rank)
        for call_id, boxes in BOXES_BY_CALL.items()
        for rank, box_no in enumerate(by_hand.suppress(boxes, iou, by_class), 1)
    ]
    nms_df = suppression.suppress_overlaps(
        table(spark, BOXES_BY_CALL), iou, by_class, limit
    )
    assert_same_rows(nms_df.select("call_id", "box_no", "place"), expected)


def test_nms_counts_at_multiple_iou_thresholds(spark, limit):
    calls = {call_id: BOXES_BY_CALL[call_id] for call_id in (1, 3, 5)}
    expected = [
        (call_id, [len(by_hand.suppress(boxes, iou)) for iou in (0, 0.5)])
        for call_id, boxes in calls.items()
    ]
    assert_same_rows(
        suppression.count_kept_boxes(table(spark, calls), [0, 0.5], limit), expected
    )


@pytest.mark.parametrize("radius", [5, 20])
def test_clustering(spark, limit, radius):
    clusters_by_call = {
        call_id: by_hand.cluster_boxes(boxes, radius)
        for call_id, boxes in BOXES_BY_CALL.items()
    }
    expected = [
        (call_id, box_no, cluster_id, cluster_ids.count(cluster_id), len(cluster_ids))
        for call_id, cluster_ids in clusters_by_call.items()
        for box_no, cluster_id in enumerate(cluster_ids)
    ]
    clustered_df = clustering.cluster_boxes(table(spark, BOXES_BY_CALL), radius, limit)
    assert_same_rows(
        clustered_df.select(
            "call_id", "box_no", "cluster_id", "cluster_size", "call_size"
        ),
        expected,
    )


def test_crowd_adjusted_count(spark, limit):
    calls = {0: [], 1: BOXES_BY_CALL[1], 2: BOXES_BY_CALL[2][:200], 5: BOXES_BY_CALL[5]}
    expected = []
    for call_id, boxes in calls.items():
        nms_boxes = [boxes[box_no] for box_no in by_hand.suppress(boxes, 0.3)]
        expected.append(
            (
                call_id,
                len(boxes),
                len(nms_boxes),
                len(
                    set(by_hand.cluster_boxes(nms_boxes, 20))
                    if len(nms_boxes) > 50
                    else nms_boxes
                ),
            )
        )
    calls_df = spark.createDataFrame(list(zip(calls)), "call_id bigint")
    assert_same_rows(
        clustering.crowd_adjusted_count(
            calls_df, table(spark, calls), max_group_rows=limit
        ),
        expected,
    )


@pytest.mark.parametrize("by_class", [True, False])
def test_matching(spark, limit, by_class):
    gt_boxes = {
        1: BOXES_BY_CALL[1][::2],
        2: generate_random_boxes(6, 200, 110, [8, 12, 30]),
        3: [],
        5: BOXES_BY_CALL[5][:3],
        6: BOXES_BY_CALL[1],
    }
    ious, expected = [0.5, 0.7], []
    for call_id in gt_boxes:
        matches = [
            by_hand.match(
                BOXES_BY_CALL.get(call_id, []), gt_boxes[call_id], iou, by_class
            )
            for iou in ious
        ]
        unmatched_lines = set(range(len(gt_boxes[call_id]))) - set(matches[0].values())
        expected += [
            (
                call_id,
                f"m{call_id}",
                None,
                line_no,
                gt_boxes[call_id][line_no][0],
                None,
                0,
            )
            for line_no in unmatched_lines
        ]
        for box_no, box in enumerate(BOXES_BY_CALL.get(call_id, [])):
            line_no = matches[0].get(box_no)
            gt_class_and_iou = (
                (None, None)
                if line_no is None
                else (
                    gt_boxes[call_id][line_no][0],
                    by_hand.iou(box, gt_boxes[call_id][line_no]),
                )
            )
            expected.append(
                (
                    call_id,
                    f"m{call_id}",
                    box_no,
                    line_no,
                    *gt_class_and_iou,
                    (box_no in matches[0]) + 2 * (box_no in matches[1]),
                )
            )
    ground_truth_df = spark.createDataFrame(
        [
            (
                call_id,
                f"m{call_id}",
                [(line_no, *box) for line_no, box in enumerate(boxes)],
            )
            for call_id, boxes in gt_boxes.items()
        ],
        f"call_id bigint, model_name string, truths array<struct<line_no int, {BOX_SCHEMA}>>",
    )
    matches_df = matching.match_detections(
        ground_truth_df,
        table(spark, BOXES_BY_CALL),
        ious,
        by_class,
        max_group_rows=limit,
    )
    assert_same_rows(matches_df.drop("class_id", "conf"), expected)


def test_matching_identical_boxes_to_duplicate_labels_takes_few_iterations(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        matching,
        "materialize",
        lambda df: materialized_dfs.append(df) or runtime.materialize(df),
    )
    corners_sql = "0D AS x1, 0D AS y1, 9D AS x2, 9D AS y2"
    boxes_df = spark.sql(
        f"SELECT 1L call_id, int(id) box_no, 0L class_id, id / 2E4 conf, {corners_sql} FROM range(20000)"
    )
    ground_truth_sql = f"transform(sequence(1, 500), line -> struct(line AS line_no, 0L AS class_id, {corners_sql}))"
    matches_df = matching.match_detections(
        spark.sql(f"SELECT 1L call_id, {ground_truth_sql} truths"), boxes_df
    )
    expected = [
        (n, 20_000 - n, 1023) if n >= 19_500 else (n, None, 0) for n in range(20_000)
    ]
    assert_same_rows(matches_df.select("box_no", "line_no", "hits"), expected)
    assert len(materialized_dfs) <= 5


def test_row_numbering_preserves_order_without_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    with runtime.session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        df = spark.range(60).selectExpr("id % 20 AS key", "-id AS name")
        numbered_rows = ranking.with_row_number_by_range(
            df, ["key"], ["name"], "place"
        ).collect()
    assert [(row.key, row.place) for row in numbered_rows] == [
        (key, rank) for key in range(20) for rank in (1, 2, 3)
    ]


def test_number_detections(spark, limit):
    numbered_df = detections.number_detections(
        table(spark, BOXES_BY_CALL).filter("box_no % 2 = 0"), limit
    )
    expected = [
        (call_id, box_no, box_no // 2 + 1)
        for call_id, boxes in BOXES_BY_CALL.items()
        for box_no in range(0, len(boxes), 2)
    ]
    assert_same_rows(numbered_df.select("call_id", "box_no", "ordinal"), expected)


def test_annotate_images(spark, limit):
    image = by_hand.make_grid(70, 50, lambda x, y: (x, y, 0))
    calls = {
        1: BOXES_BY_CALL[1],
        2: BOXES_BY_CALL[2][:150] + [(0, 0.5, 9, 9, 2, 30), (0, 0.5, -1, -1, 0, 99)],
        3: BOXES_BY_CALL[3],
        4: [],
    }
    calls[5] = BOXES_BY_CALL[5]
    file_rows = [(call_id, made_up.bmp(image)) for call_id in calls]
    files_df = spark.createDataFrame(file_rows, "image_id bigint, file_bytes binary")
    calls_df = files_df.selectExpr("image_id", "image_id AS call_id")
    annotated_df = annotate_images(
        with_recorded_boxes(
            files_df, calls_df, table(spark, calls), max_group_rows=limit
        )
    )
    expected = [
        (call_id, len(boxes), by_hand.digest(by_hand.draw_boxes(image, boxes)[0]))
        for call_id, boxes in calls.items()
    ]
    assert_same_rows(
        annotated_df.select("call_id", "box_count", "out_sha256"), expected
    )


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(300).selectExpr("id", "IF(id % 3 = 0, 0, id % 50) AS key")
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        groups.salted_join(skewed_df, lookup_df, "key", "id", limit=10),
        skewed_df.join(lookup_df, "key"),
    )


def test_ground_truth_join_spreads_hot_key_across_partitions(spark):
    calls_df = spark.range(3000).selectExpr(
        "id AS call_id", "IF(id % 3 = 0, 1, id) AS image_id"
    )
    ground_truth_df = spark.range(2000).selectExpr(
        "id AS image_id", "explode(array(0, 1)) AS class_id"
    )
    with (
        runtime.session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        runtime.session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        rows = (
            join_ground_truth(calls_df, ground_truth_df, limit=20)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_same_rows(
        [row[:-1] for row in rows], calls_df.join(ground_truth_df, "image_id")
    )
    partition_ids = [row.task for row in rows if row.image_id == 1]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_count_boxes_handles_bitmap_word_boundaries_and_negative_numbers(spark):
    box_numbers = [-(2**31), -65, -64, -1, 0, 63, 64, 2**31 - 1]
    boxes_df = spark.createDataFrame(
        [(call_id, n) for call_id in (1, 2) for n in box_numbers * 2],
        "call_id bigint, box_no int",
    )
    assert_same_rows(detections.count_boxes(boxes_df), [(1, 8), (2, 8)])


def test_bucketed_windows_match_unbucketed_results(spark):
    values = random.Random(1).choices(range(1000), k=200)
    rows = [(key, i, value) for key in "ab" for i, value in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, at int, v int")
    bucket = F.expr("at div 17")
    df = ranking.with_running_sums(df, ["key"], bucket, ["at"], {"total": "v"})
    df = ranking.with_preceding_minimum(df, ["key"], bucket, ["at"], "v", "lowest")
    df = ranking.with_row_number_by_range(df, ["key"], [F.desc("at")], "place")
    expected = [
        (key, total, min(values[:i], default=None), len(values) - i)
        for key in "ab"
        for i, total in enumerate(accumulate(values))
    ]
    assert_same_rows(df.select("key", "total", "lowest", "place"), expected)
