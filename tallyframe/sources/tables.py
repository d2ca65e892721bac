"""Input tables, each stored as a Parquet file or folder ``<name>.parquet`` under a common root."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyframe.runtime import repartition_if_small

_RECORDED_BOX_SCHEMA = (
    "class_id bigint, conf float, cx float, cy float, w float, h float"
)
_RECORDED_MAP_SCHEMA = (
    "image_id bigint, img_width int, img_height int, map_size int, probs array<float>"
)

SCHEMAS = {
    "pipe_classes": "class_id bigint, class_name string",
    "image_files": "image_id bigint, dataset string, file_path string, modified_at timestamp, file_bytes binary",
    "label_files": "dataset string, file_path string, file_text string",
    "coco_files": "coco_id bigint, dataset string, split_name string, file_text string",
    "count_requests": "msg_offset bigint, msg_partition int, msg_key string, sent_at timestamp, msg_value binary",
    "detector_calls": (
        "call_id bigint, image_id bigint, model_name string, called_at timestamp, img_width int, img_height int"
    ),
    "detections": f"call_id bigint, box_no int, image_id bigint, {_RECORDED_BOX_SCHEMA}",
    "cascade_outputs": f"{_RECORDED_MAP_SCHEMA}, boxes array<struct<{_RECORDED_BOX_SCHEMA}>>",
    "softmax_maps": _RECORDED_MAP_SCHEMA,
    "training_logs": "run_id bigint, file_text string",
    "segmenter_epochs": (
        "run_id bigint, epoch_no int, logged_at timestamp, "
        "loss double, accuracy double, val_loss double, val_accuracy double"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Reads the tables under ``root`` with fixed schemas."""

    spark: SparkSession
    root: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.root}/{name}.parquet"
        )

    def balanced(self, name: str) -> DataFrame:
        """Read a table with enough partitions for all cores, for rows that are expensive to process, such as images."""
        return repartition_if_small(self[name])

    def balanced_stream(
        self, name: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Like ``stream``, but repartitioned for rows that are expensive to process. Large tables are not shuffled."""
        return repartition_if_small(
            self.stream(name, files_per_batch), sized_like=self[name]
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, including files that are added later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a single file unless the path is a glob pattern.
        escaped_root = re.sub(r"([*?\[\]{}\\])", r"\\\1", str(self.root))
        return reader.parquet(f"{escaped_root}/{{{name}.parquet}}")
