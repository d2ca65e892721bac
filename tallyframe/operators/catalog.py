"""Assign files to jobs, splits and classes without reading their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.defaults import BACKGROUND, BATCH_SIZE, EPOCHS, SEED
from tallyframe.functions import paths
from tallyframe.functions.scalars import uniform
from tallyframe.operators.ranking import with_random_row_number, with_group_size


def create_class_table(spark: SparkSession, names: list[str]) -> DataFrame:
    """Create a class table from a list of names ordered by class id."""
    return (
        spark.range(1)
        .select(F.posexplode(F.lit(names)))
        .selectExpr("bigint(pos) AS class_id", "col AS class_name")
    )


def foreground_classes(classes: DataFrame) -> DataFrame:
    """Return all classes except the background class."""
    return classes.filter(f"class_name <> '{BACKGROUND}'").select(
        "class_id", "class_name"
    )


def cross_join_classes(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Repeat each report row for every pipe class, so that classes without data still appear.

    The classes are a model's outputs, so their number does not grow with the data.
    """
    class_array = foreground_classes(classes).selectExpr(
        "collect_list(struct(class_id, class_name))"
    )
    return df.select("*", F.inline(class_array.scalar()))


def scan_images(files: DataFrame) -> DataFrame:
    """Flag which of the four folder-reading jobs use each file as input."""
    return files.select(
        "image_id",
        "dataset",
        paths.file_name().alias("file_name"),
        paths.for_enhancement().alias("for_enhancement"),
        paths.for_training().alias("for_training"),
        paths.for_direct().alias("for_direct"),
        paths.for_cascade().alias("for_cascade"),
    )


def with_split(files: DataFrame) -> DataFrame:
    """Add ``split_name`` and ``file_name`` to files in the split directory layout."""
    return files.withColumns(
        {"split_name": paths.top_folder(), "file_name": paths.file_name()}
    )


def training_images(files: DataFrame) -> DataFrame:
    """Return the segmenter's training and validation files, with their split and file name."""
    return with_split(files.filter(paths.for_training()))


def split_sizes(files: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Count each split's images and steps per epoch (the number of full batches, with a minimum of one)."""
    return (
        with_split(
            files.filter(
                paths.in_split() & paths.has_extension(paths.TRAINING_EXTENSIONS)
            )
        )
        .groupBy("dataset", "split_name")
        .agg(
            F.expr("count(*) AS images"),
            F.expr(f"greatest(count(*) div {batch_size}, 1) AS steps"),
        )
    )


def with_class(
    folders: DataFrame, classes: DataFrame, loose: bool, name: str = "class_id"
) -> DataFrame:
    """Add the id of the class matching ``folder``, or null. A loose match ignores case and spaces.

    A map lookup is used instead of a join, so rows containing image data are never shuffled.
    """
    to_key = paths.loose_name if loose else F.col
    class_ids = (
        foreground_classes(classes)
        .groupBy(to_key("class_name").alias("spelling"))
        .agg(F.min("class_id").alias("id"))
    )
    class_id_map = class_ids.selectExpr(
        "map_from_entries(collect_list(struct(spelling, id)))"
    ).scalar()
    return folders.withColumn(name, F.try_element_at(class_id_map, to_key("folder")))


def resolve_classes(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each dataset's class folders, with their file count and their exactly and loosely matched class ids."""
    folders = (
        files.filter(paths.is_in_class_folder(any_depth=True))
        .groupBy("dataset", paths.extract_class_folder().alias("folder"))
        .agg(F.expr("count(*) AS files"))
    )
    with_exact_class = with_class(folders, classes, loose=False, name="exact_class_id")
    return with_class(with_exact_class, classes, loose=True, name="loose_class_id")


def find_missing_class_folders(files: DataFrame, classes: DataFrame) -> DataFrame:
    """For each dataset, return the pipe classes that have no exactly matching folder name."""
    folders = files.select(
        "dataset", paths.extract_class_folder().alias("class_name")
    ).distinct()
    expected = cross_join_classes(folders.select("dataset").distinct(), classes)
    return expected.join(folders, ["dataset", "class_name"], "anti")


def direct_images(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Return images at any depth under an exactly matching class folder, with ``folder`` and ``class_id``."""
    images = files.filter(paths.for_direct()).withColumn(
        "folder", paths.extract_class_folder()
    )
    return with_class(images, classes, loose=False).filter("class_id IS NOT NULL")


def cascade_images(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Return images directly in any class folder, with ``folder`` and the loosely matched ``class_id`` or null."""
    images = files.filter(paths.for_cascade()).withColumn(
        "folder", paths.extract_class_folder()
    )
    return with_class(images, classes, loose=True)


def assign_batches(
    files: DataFrame,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Randomly reorder each dataset's training and validation images for every epoch and assign batch numbers."""
    split_keys = ["dataset", "split_name"]
    images = with_group_size(
        training_images(files).select("image_id", *split_keys), split_keys
    )
    image_epochs = images.withColumn("epoch", F.expr(f"explode(sequence(1, {epochs}))"))
    sort_key = uniform(seed, "shuffle", "image_id", "epoch")
    return with_random_row_number(
        image_epochs, [*split_keys, "epoch"], sort_key, "image_id", "place"
    ).selectExpr(
        "image_id", "epoch", *split_keys, "place", f"place div {batch_size} AS batch_no"
    )
