"""Readers for detector training logs: CSV files with a header and one line per epoch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.scalars import parse_finite_number

# The fields of a log line, in order. ``seconds`` is the elapsed time since the start of the run.
LOG_FIELDS = (
    "epoch",
    "seconds",
    "box_loss",
    "class_loss",
    "dfl_loss",
    "box_precision",
    "box_recall",
    "map50",
    "map50_95",
    "val_box_loss",
    "val_class_loss",
    "val_dfl_loss",
    "learning_rate_0",
    "learning_rate_1",
    "learning_rate_2",
)

_EPOCH_LINE_PATTERN = rf"\A *+[0-9]{{1,9}} *+(?:,[^,]*+){{{len(LOG_FIELDS) - 1}}}\z"


def read_log_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read log files into the ``training_logs`` schema, plus ``run_path``. ``run_id`` is a hash of that path."""
    return spark.read.text(pattern, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS run_id",
        "value AS file_text",
        "_metadata.file_path AS run_path",
    )


def parse_log_epoch(line_col: str) -> Column:
    """Parse the epoch of a log line. Return null for a header or a truncated line."""
    return F.when(
        F.col(line_col).rlike(_EPOCH_LINE_PATTERN),
        F.expr(f"try_cast(substring_index({line_col}, ',', 1) AS INT)"),
    )


def parse_log_value(line_col: str, field: str) -> Column:
    """Parse one of ``LOG_FIELDS`` from an epoch line, aliased as ``field``. Return null unless it is a finite number."""
    return parse_finite_number(
        f"split_part({line_col}, ',', {LOG_FIELDS.index(field) + 1})"
    ).alias(field)


def read_training_logs(logs: DataFrame) -> DataFrame:
    """Parse logs into one row per run and epoch with all ``LOG_FIELDS``. Values that are not finite numbers are null.

    Headers and truncated lines are dropped. A resumed run repeats epochs, which are deduplicated to the last line.
    The result is partitioned by run; a run is no larger than its single source file.
    """
    run_window = Window.partitionBy("run_id").orderBy("epoch", "line_no")
    value_columns = [
        parse_finite_number(f"fields[{index}]").alias(name)
        for index, name in enumerate(LOG_FIELDS)
        if index
    ]
    return (
        logs.selectExpr(
            "run_id",
            r"posexplode(split(replace(file_text, '\r\n', '\n'), '\n')) AS (line_no, line)",
        )
        .filter(F.col("line").rlike(_EPOCH_LINE_PATTERN))
        .withColumn("epoch", F.expr("try_cast(substring_index(line, ',', 1) AS INT)"))
        .withColumn("next_epoch", F.lead("epoch").over(run_window))
        .filter("next_epoch IS DISTINCT FROM epoch")
        .withColumn("fields", F.split("line", ","))
        .select("run_id", "epoch", *value_columns)
    )
