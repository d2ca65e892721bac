"""Record detector output in the ``detector_calls`` and ``detections`` tables for downstream jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.models.base import Detector
from tallyframe.operators.inference import BOXES_TYPE, detect_objects
from tallyframe.runtime import exists, hadoop_path, select_large_payloads
from tallyframe.sources.sinks import claim_output_folder, write_table
from tallyframe.sources.tables import SCHEMAS, Tables

_CALLS, _BOXES = "detector_calls", "detections"

_SCORED_SCHEMA = (
    "image_id bigint, dataset string, file_path string, readable boolean, img_width int, img_height int, "
    f"boxes {BOXES_TYPE}, model_name string, called_at timestamp, last_call bigint, row_id bigint"
)

# The two components of ``monotonically_increasing_id``: the partition id and the row offset within the partition.
_PARTITION = "shiftright(row_id, 33)"
_PLACE = f"(row_id & {2**33 - 1})"


def record_detections(
    files: DataFrame,
    target: str,
    detector: Detector,
    model_name: str,
    clock: datetime,
    codec: Codec = DEFAULT_CODEC,
    only: DataFrame | None = None,
    max_boxes: int | None = None,
) -> DataFrame:
    """Append a call timestamped ``clock``, and its boxes, for each readable image not yet scored by ``model_name``.

    ``only`` filters the images by ``image_id``, and ``max_boxes`` limits each call to its highest-confidence boxes.
    Returns ``read_recorded_boxes``. Files that this run could not decode are written to ``unreadable``.

    Call ids increase from run to run, so readers of recent calls can skip older boxes with a range filter. Output is
    staged in ``scored`` first, and boxes are appended before their call. If a run is interrupted, the next run
    appends the missing records without rescoring. Concurrent runs on the same target are not supported.
    """
    spark = files.sparkSession
    staging_path = f"{target}/scored"
    tables = _open_recorded_tables(spark, target)
    if exists(spark, staging_path):
        _append_missing_records(
            spark.read.schema(_SCORED_SCHEMA).parquet(staging_path), tables
        )

    last_call_id = tables[_CALLS].selectExpr("max(call_id)").first()[0]
    images = files.select("image_id", "dataset", "file_path", "file_bytes")
    if only is not None or last_call_id is not None:
        existing_calls = tables[_CALLS].filter(F.col("model_name") == model_name)
        pending_ids = (
            (files if only is None else only)
            .select("image_id")
            .join(existing_calls, "image_id", "anti")
        )
        images = select_large_payloads(images, pending_ids)
    scored = detect_objects(images, detector, with_size=True, codec=codec).withColumns(
        {
            "model_name": F.lit(model_name),
            "called_at": F.lit(clock),
            "last_call": F.lit(last_call_id or 0).cast("bigint"),
            "row_id": F.monotonically_increasing_id(),
        }
    )
    if max_boxes is not None:
        sorted_boxes_expr = (
            "sort_array(transform(boxes, box -> struct(-box.conf, box))).box"
        )
        scored = scored.withColumn(
            "boxes", F.expr(f"slice({sorted_boxes_expr}, 1, {max_boxes})")
        )
    scored = write_table(scored, staging_path)
    write_table(
        scored.filter("NOT readable").select("image_id", "dataset", "file_path"),
        f"{target}/unreadable",
    )
    _append_missing_records(scored, tables)
    return read_recorded_boxes(tables)


def read_recorded_boxes(tables: Tables) -> DataFrame:
    """Return each stored box joined to its call. A call with no boxes has a single row with ``box_no`` -1."""
    joined = tables[_CALLS].join(tables[_BOXES].drop("image_id"), "call_id", "left")
    other_columns = [
        name for name in joined.columns if name not in ("image_id", "box_no")
    ]
    return joined.selectExpr("image_id", "nvl(box_no, -1) AS box_no", *other_columns)


def _open_recorded_tables(spark: SparkSession, target: str) -> Tables:
    for name in (_CALLS, _BOXES):
        file_system, folder = hadoop_path(
            spark, claim_output_folder(spark, f"{target}/{name}.parquet")
        )
        file_system.mkdirs(folder)
    return Tables(spark, target)


def _append_missing_records(scored: DataFrame, tables: Tables) -> None:
    """Append the staged records missing from either table. Ids depend only on the staged data, so this is idempotent."""
    readable = scored.filter("readable")
    n_calls, last_call_id, partition_stride = readable.selectExpr(
        "count(*)", "max(last_call)", f"max({_PLACE}) + 1"
    ).first()
    is_current_run = F.col("call_id") > last_call_id
    if n_calls <= tables[_CALLS].filter(is_current_run).count():
        return
    calls = readable.withColumn(
        "call_id",
        F.expr(f"last_call + 1 + {_PARTITION} * {partition_stride} + {_PLACE}"),
    )
    boxes = calls.select("call_id", "image_id", F.inline("boxes")).selectExpr(
        "*",
        "(x1 + x2) / 2 AS cx",
        "(y1 + y2) / 2 AS cy",
        "x2 - x1 AS w",
        "y2 - y1 AS h",
    )
    for name, rows, join_keys in (
        (_BOXES, boxes, ["call_id", "box_no"]),
        (_CALLS, calls, ["call_id"]),
    ):
        existing = tables[name].filter(is_current_run)
        _append(
            rows if existing.isEmpty() else rows.join(existing, join_keys, "anti"),
            tables.root,
            name,
        )


def _append(rows: DataFrame, target: str, name: str) -> None:
    columns = [
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[name])
    ]
    rows.select(columns).write.mode("append").parquet(f"{target}/{name}.parquet")
