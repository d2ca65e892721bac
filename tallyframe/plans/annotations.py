"""Merge the COCO exports of all datasets into one annotation file per split, as training tools expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.catalog import foreground_classes
from tallyframe.operators.groups import salted_join, union_all
from tallyframe.operators.ranking import with_row_number_by_range
from tallyframe.runtime import qualify_path, store, materialize_with_cleanup
from tallyframe.sources.coco import audit_coco
from tallyframe.sources.large_files import BLOCK_BYTES, write_large_files
from tallyframe.sources.sinks import claim_output_folder, write_table

CHUNK_ENTRIES = 1000

# The sections of a merged file, in output order.
_OPENING, _IMAGES, _BETWEEN, _ANNOTATIONS, _CLOSING = range(5)

_FILE_NAME = "concat(url_encode(split_name), '.json')"


def merge_coco_exports(
    coco_files: DataFrame,
    classes: DataFrame,
    target: str,
    chunk_entries: int = CHUNK_ENTRIES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Write the valid annotations of all exports to ``merged/<split>.json``. Rerunning overwrites these files.

    Each split's annotated images get IDs from 1, ordered by dataset and file name, and are named by their path relative
    to the common root. Annotations get IDs in export order and keep their category and unrounded box. No task holds
    more than a few chunks of ``chunk_entries`` entries. Rejected annotations go to ``annotations/usable=false``.

    Returns one row per file, which can be passed to ``read_coco`` or any annotation job.
    """
    audited = audit_coco(coco_files, originals=True).withColumn(
        "usable", F.isnull("problem")
    )
    valid_df = write_table(audited, f"{target}/annotations", ["usable"]).filter(
        "usable"
    )
    output_dir = qualify_path(
        valid_df.sparkSession,
        claim_output_folder(valid_df.sparkSession, f"{target}/merged"),
    )

    def write_merged_files() -> DataFrame:
        splits = store(valid_df.select("split_name").distinct(), "splits")
        image_key = F.struct("split_name", "dataset", "file_name").alias("image")
        distinct_images = valid_df.select(
            "split_name", "dataset", "file_name"
        ).distinct()
        images = with_row_number_by_range(
            distinct_images, ["split_name"], ["dataset", "file_name"], "id"
        )
        boxes = valid_df.select(
            "split_name", "coco_id", "ann_no", "category_id", "bbox", image_key
        )
        boxes = salted_join(
            boxes,
            images.select(image_key, F.col("id").alias("image_id")),
            "image",
            "ann_no",
        )
        annotations = with_row_number_by_range(
            boxes.drop("image"), ["split_name"], ["coco_id", "ann_no"], "id"
        )

        image_path = F.expr(
            "concat_ws('/', dataset, split_name, 'images', file_name) AS file_name"
        )
        categories_expr = "to_json(sort_array(collect_list(struct(class_id AS id, class_name AS name))))"
        footer = F.format_string(
            '\n],\n"categories": %s}\n',
            foreground_classes(classes).selectExpr(categories_expr).scalar(),
        )
        sections = [
            _to_file_chunks(splits, _OPENING, F.lit('{"images": [')),
            _json_array_chunks(
                images, _IMAGES, F.struct("id", image_path), chunk_entries
            ),
            _to_file_chunks(splits, _BETWEEN, F.lit('\n],\n"annotations": [')),
            _json_array_chunks(
                annotations,
                _ANNOTATIONS,
                F.struct("id", "image_id", "category_id", "bbox"),
                chunk_entries,
            ),
            _to_file_chunks(splits, _CLOSING, footer),
        ]
        write_large_files(union_all(sections), output_dir, block_bytes)
        output_files = splits.withColumn(
            "file_uri", F.concat(F.lit(f"{output_dir}/"), F.expr(_FILE_NAME))
        )
        return output_files.selectExpr(
            "xxhash64(split_name) AS coco_id", "'' AS dataset", "split_name", "file_uri"
        )

    return materialize_with_cleanup(write_merged_files, "merged-files")


def _json_array_chunks(
    entries: DataFrame, section: int, entry: Column, chunk_entries: int
) -> DataFrame:
    """Serialize entries as chunks of a JSON array, one entry per line. Their ``id`` must start at 1."""
    line = F.concat(F.expr("IF(id = 1, '\n', ',\n')"), F.to_json(entry)).alias("line")
    chunked = entries.groupBy("split_name", F.expr(f"id div {chunk_entries} AS part"))
    lines = chunked.agg(
        F.sort_array(F.collect_list(F.struct("id", line))).alias("lines")
    )
    return _to_file_chunks(lines, section, F.concat_ws("", "lines.line"), "part")


def _to_file_chunks(
    df: DataFrame, section: int, text: Column, part_expr: str = "0L"
) -> DataFrame:
    key_exprs = (
        f"{_FILE_NAME} AS name",
        f"struct({section} AS section, {part_expr} AS part) AS chunk_no",
    )
    return df.select(*map(F.expr, key_exprs), text.cast("binary").alias("content"))
