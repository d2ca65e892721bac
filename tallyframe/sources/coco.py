"""Readers for COCO JSON annotation exports, stored either inline in table rows or as files of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.defaults import MASK_LABELS
from tallyframe.functions.boxes import CORNER_COLUMNS, MAX_COORDINATE
from tallyframe.functions.encoding import (
    JSON_OPTIONS,
    validate_json,
    extract_string_field,
    truncate_nested_values,
    clear_array_strings,
)
from tallyframe.functions.scalars import let
from tallyframe.operators.groups import salted_join
from tallyframe.operators.rowwise import evaluate_once
from tallyframe.runtime import (
    broadcast_if_small,
    materialize_summary,
    qualify_path,
    store,
    materialize_with_cleanup,
)
from tallyframe.sources.json_ranges import RANGE_BYTES, read_json_arrays

# Entries are read as strings and parsed individually, so that a type mismatch invalidates only its own entry.
_DOCUMENT_SCHEMA = "images array<string>, annotations array<string>"
_ENTRY_SCHEMA = "id string, image_id string, category_id bigint, bbox array<double>"

_SOURCE_COLUMNS = ("coco_id", "dataset", "split_name")

# Raw annotation fields, before image lookup and rounding. ``image_key`` is the annotation's ``image_id`` as a string.
ORIGINAL_COLUMNS = ("image_key", "category_id", "bbox")

_PROBLEM_EXPR = f"""
    CASE WHEN ann_no IS NULL THEN 'unusable_document'
         WHEN file_name IS NULL OR image_key IS NULL THEN 'unknown_image'
         WHEN (category_id BETWEEN 0 AND {MASK_LABELS - 2}) IS NOT TRUE THEN 'bad_category'
         WHEN (size(bbox) = 4 AND forall(bbox, x -> abs(x) <= {MAX_COORDINATE})) IS NOT TRUE THEN 'bad_box'
    END
"""
_ROUNDED_CORNERS = ("bbox[0]", "bbox[1]", "bbox[0] + bbox[2]", "bbox[1] + bbox[3]")


def coco_file(
    spark: SparkSession, path: str, dataset: str, split_name: str, coco_id: int
) -> DataFrame:
    """Return a one-row substitute for ``coco_files``, accepted by every job, with ``file_uri`` instead of ``file_text``."""
    return spark.range(1, numPartitions=1).select(
        F.lit(coco_id).cast("bigint").alias("coco_id"),
        F.lit(dataset).alias("dataset"),
        F.lit(split_name).alias("split_name"),
        F.lit(qualify_path(spark, path)).alias("file_uri"),
    )


def audit_coco(
    coco_files_df: DataFrame, originals: bool = False, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return one row per annotation and per invalid document; ``problem`` is null for valid annotations.

    Valid rows have their image's ``file_name``, integer pixel corners (rounded half to even) and a ``mask_label``,
    which is the category plus 1. Set ``originals`` to include ``ORIGINAL_COLUMNS``. An inline document in
    ``file_text`` is parsed once and its entries are shuffled once. A document at a ``file_uri`` is read in byte
    ranges of ``range_bytes``, with the same result.
    """
    if "file_uri" in coco_files_df.columns:
        annotations_df = materialize_with_cleanup(
            lambda: _parse_document_files(coco_files_df, range_bytes), "annotations"
        )
    else:
        annotations_df = _parse_inline_documents(coco_files_df)
    return annotations_df.withColumn("problem", F.expr(_PROBLEM_EXPR)).selectExpr(
        "coco_id",
        "ann_no",
        "dataset",
        "split_name",
        "file_name",
        *(
            f"IF(problem IS NULL, int(rint({x})), NULL) AS {name}"
            for x, name in zip(_ROUNDED_CORNERS, CORNER_COLUMNS)
        ),
        "IF(problem IS NULL, int(category_id + 1), NULL) AS mask_label",
        "problem",
        *(ORIGINAL_COLUMNS if originals else ()),
    )


def filter_valid_annotations(audited_df: DataFrame) -> DataFrame:
    """Return the ``audit_coco`` rows that passed validation."""
    return audited_df.filter("problem IS NULL").drop("problem")


def read_coco(coco_files_df: DataFrame) -> DataFrame:
    """Return the valid annotations from all documents."""
    return filter_valid_annotations(audit_coco(coco_files_df))


def _parse_inline_documents(coco_files_df: DataFrame) -> DataFrame:
    """Return each annotation with its image's file name, plus a row with null ``ann_no`` per invalid document."""
    json_df = evaluate_once(
        coco_files_df, "file_text", clear_array_strings(validate_json("file_text"))
    )
    exploded_df = evaluate_once(
        json_df, "document", _parse_document_arrays("file_text")
    ).selectExpr(
        *_SOURCE_COLUMNS,
        "IF(document.annotations IS NOT NULL, array_size(document.images), NULL) AS images",
        "posexplode_outer(concat(document.images, document.annotations)) AS (place, text)",
    )
    # Images precede annotations in the array, so they get a negative ``ann_no``.
    exploded_df = exploded_df.filter("place IS NOT NULL OR images IS NULL").selectExpr(
        "*", "place - images AS ann_no"
    )
    entries_df = _parse_entries(
        exploded_df.select(*_SOURCE_COLUMNS, "ann_no", "text"),
        is_image=F.col("ann_no") < 0,
    )
    image_window = Window.partitionBy("coco_id", "image_key")
    last_file_name = F.expr("max_by(file_name, IF(ann_no < 0, ann_no, NULL))").over(
        image_window
    )
    return entries_df.withColumn("file_name", last_file_name).filter(
        "ann_no IS NULL OR ann_no >= 0"
    )


def _parse_document_arrays(json_column: str) -> Column:
    """Parse the ``images`` and ``annotations`` arrays, retrying with nested values truncated if either is null.

    Spark cannot return an entry as a string if it is nested over 1,000 levels deep. No required field is that deep.
    """

    def null_if_incomplete(document: Column) -> Column:
        return F.when(
            document["images"].isNotNull() & document["annotations"].isNotNull(),
            document,
        )

    first_attempt = let(
        F.from_json(json_column, _DOCUMENT_SCHEMA, JSON_OPTIONS), null_if_incomplete
    )
    return F.coalesce(
        first_attempt,
        F.from_json(
            truncate_nested_values(json_column), _DOCUMENT_SCHEMA, JSON_OPTIONS
        ),
    )


def _parse_document_files(coco_files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Parse the documents at ``file_uri`` into the same rows as ``_parse_inline_documents``.

    One image may account for a large share of a file's annotations, so the join is salted to handle skew.
    """
    arrays = read_json_arrays(
        coco_files_df.withColumnRenamed("coco_id", "file_no"),
        ["images", "annotations"],
        range_bytes,
    )
    is_image = F.col("key") == "images"
    entries_df = store(
        _parse_entries(arrays.elements, is_image).withColumn(
            "image", F.struct("file_no", "image_key")
        ),
        "entries",
    )
    file_names_df = (
        entries_df.filter(is_image)
        .groupBy("image")
        .agg(F.max_by("file_name", "place").alias("file_name"))
    )
    joined_df = salted_join(
        entries_df.filter(~is_image).drop("file_name"),
        file_names_df,
        "image",
        "place",
        how="left",
    )
    documents_df, document_count = materialize_summary(
        coco_files_df.select(*_SOURCE_COLUMNS)
    )
    annotations_df = joined_df.selectExpr(
        "file_no AS coco_id", "place AS ann_no", "file_name", *ORIGINAL_COLUMNS
    )
    invalid_df = documents_df.join(arrays.usable.toDF("coco_id"), "coco_id", "anti")
    return annotations_df.join(
        broadcast_if_small(documents_df, document_count), "coco_id"
    ).unionByName(invalid_df, True)


def _parse_entries(entries_df: DataFrame, is_image: Column) -> DataFrame:
    """Replace ``text`` with the parsed ``ORIGINAL_COLUMNS`` and, for images, ``file_name``.

    All fields are null for an entry that is not a JSON object, and a non-string ``file_name`` becomes null.
    """
    return evaluate_once(
        entries_df, "entry", F.from_json("text", _ENTRY_SCHEMA, JSON_OPTIONS)
    ).select(
        *entries_df.drop("text").columns,
        F.when(is_image, F.col("entry.id"))
        .otherwise(F.col("entry.image_id"))
        .alias("image_key"),
        F.when(is_image, extract_string_field("text", "file_name")["text"]).alias(
            "file_name"
        ),
        "entry.category_id",
        "entry.bbox",
    )
