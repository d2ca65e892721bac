"""Column expressions for parsing and filtering on ``file_path``.

A dataset has two folder layouts: ``<split>/images/<name>`` with labels in ``<split>/labels/``, and
``type/<class name>/<name>`` with labels in the same folder as the images.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder names and file extensions of the two layouts.
SPLITS = ("train", "valid", "test")
CLASS_ROOT = "type"
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp")
TRAINING_EXTENSIONS = ("jpg", "jpeg", "png")
LABEL_EXTENSION = "txt"


def file_name() -> Column:
    """Return the last segment of the path."""
    return F.substring_index("file_path", "/", -1)


def top_folder() -> Column:
    """Return the first segment of the path: a split name or ``type``."""
    return F.substring_index("file_path", "/", 1)


def extract_class_folder() -> Column:
    """Return the folder directly under ``type/``, or an empty string for a file outside any class folder."""
    return F.regexp_extract("file_path", rf"\A{CLASS_ROOT}/([^/]+)/", 1)


def layout() -> Column:
    """Classify the path's folder layout as ``split``, ``class`` or ``other``."""
    path = F.col("file_path")
    return (
        F.when(path.rlike(rf"\A({'|'.join(SPLITS)})/"), "split")
        .when(path.startswith(f"{CLASS_ROOT}/"), "class")
        .otherwise("other")
    )


def label_path() -> Column:
    """Return the expected path of an image's label file."""
    path_in_label_dir = F.regexp_replace(
        "file_path", rf"\A({'|'.join(SPLITS)})/images/", "$1/labels/"
    )
    return F.regexp_replace(path_in_label_dir, r"\.[^./]*\z", f".{LABEL_EXTENSION}")


def has_extension(
    extensions: Sequence[str] = IMAGE_EXTENSIONS, ignore_case: bool = True
) -> Column:
    """Check whether the path ends in one of ``extensions``."""
    return F.col("file_path").rlike(
        rf"{'(?i)' if ignore_case else ''}\.({'|'.join(extensions)})\z"
    )


def is_label_file() -> Column:
    """Check whether the path has the label file extension."""
    return has_extension([LABEL_EXTENSION])


def in_split(splits: Sequence[str] = SPLITS) -> Column:
    """Check whether the file is directly in the image folder of one of ``splits``.

    Prefix and depth are separate predicates so that the prefix filter can be pushed down to Parquet scans.
    """
    prefix_filter = " OR ".join(
        f"startswith(file_path, '{split}/images/')" for split in splits
    )
    return F.expr(f"({prefix_filter}) AND size(split(file_path, '/')) = 3")


def is_in_class_folder(any_depth: bool) -> Column:
    """Check whether the file is in a class folder, including its subfolders if ``any_depth`` is set."""
    path = F.col("file_path")
    suffix_pattern = "" if any_depth else r"[^/]*\z"
    return path.startswith(f"{CLASS_ROOT}/") & path.rlike(
        rf"\A{CLASS_ROOT}/[^/]+/{suffix_pattern}"
    )


def for_enhancement() -> Column:
    """Match the input files for edge enhancement. This is the only filter with a case-sensitive extension check."""
    return in_split() & has_extension(ignore_case=False)


def for_training() -> Column:
    """Match the files used to train and validate the segmenter."""
    return in_split(("train", "valid")) & has_extension(TRAINING_EXTENSIONS)


def is_augmentation_input() -> Column:
    """Match the files that are augmented for detector training."""
    return in_split(("train",)) & has_extension()


def for_direct() -> Column:
    """Match the files used to evaluate the direct method."""
    return is_in_class_folder(any_depth=True) & has_extension()


def for_cascade() -> Column:
    """Match the files used to evaluate the cascade."""
    return is_in_class_folder(any_depth=False) & has_extension()


def loose_name(column: str) -> Column:
    """Normalize a class or folder name by lowercasing it and removing ASCII spaces."""
    return F.expr(f"replace(lower({column}), ' ', '')")
