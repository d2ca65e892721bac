"""Jobs that count pipes in images and write the counts, detections and annotated images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import DIRECT_CONFIDENCE
from tallyframe.kernels.codec import DEFAULT_CODEC, Codec
from tallyframe.kernels.enhance import brighten
from tallyframe.models.base import Detector, Segmenter
from tallyframe.operators import messages
from tallyframe.operators.catalog import direct_images
from tallyframe.operators.counting import (
    CascadeSettings,
    count_cascade,
    count_direct,
    render_detections,
)
from tallyframe.operators.detections import filter_direct_confidence, get_latest_calls
from tallyframe.operators.frames import with_recorded_boxes
from tallyframe.operators.inference import detect_objects
from tallyframe.operators.pictures import OutputFormat, annotate_images, with_base64
from tallyframe.runtime import repartition_by_keys
from tallyframe.sources.sinks import write_images, write_table

FILE = ("image_id", "dataset", "file_path")


def count_objects(
    records: DataFrame,
    target: str,
    detector: Detector,
    threshold: float = DIRECT_CONFIDENCE,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Count the objects in each request's base64 image using the direct method.

    Writes the count, the base64-encoded annotated image and the captioned boxes to ``counts``.
    """
    requests = messages.filter_requests(messages.deduplicate_records(records))
    encoded_images = requests.select(*messages.RECORD_KEYS, "request_id", "image_text")
    payloads = messages.extract_payloads(encoded_images, strip_header=True)
    counts = count_direct(payloads, detector, threshold, framed=True, codec=codec)
    return write_images(with_base64(counts), f"{target}/counts")


def count_class_objects(
    files: DataFrame,
    classes: DataFrame,
    target: str,
    detector: Detector,
    threshold: float = DIRECT_CONFIDENCE,
    class_thresholds: DataFrame | None = None,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Count only the pipes that match each image's class folder, using the direct method.

    ``class_thresholds`` overrides the threshold for specific classes; see ``load_thresholds``. Writes
    the count, the base64-encoded annotated image and the numbered boxes to ``counts``.
    """
    images = direct_images(files, classes).select(*FILE, "class_id", "file_bytes")
    if class_thresholds is None:
        images = images.withColumn("threshold", F.lit(threshold))
    else:
        images = images.join(class_thresholds, "class_id", "left").fillna(
            threshold, ["threshold"]
        )
    counts = count_direct(
        images, detector, "threshold", own_class_only=True, framed=True, codec=codec
    )
    return write_images(with_base64(counts), f"{target}/counts")


def cascade_count(
    files: DataFrame,
    target: str,
    segmenter: Segmenter,
    detector: Detector,
    settings: CascadeSettings = CascadeSettings(),
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Count every readable picture by the cascade. ``counts/outcome=unreadable`` lists the other files."""
    counts = count_cascade(
        files.select(*FILE, "file_bytes"), segmenter, detector, settings, codec
    )
    with_outcome = counts.withColumn(
        "outcome", F.expr("IF(readable, 'counted', 'unreadable')")
    ).drop("readable")
    return write_table(with_outcome, f"{target}/counts", ["outcome"]).filter(
        "outcome = 'counted'"
    )


def preview_detections(
    files: DataFrame, target: str, detector: Detector, codec: Codec = DEFAULT_CODEC
) -> DataFrame:
    """Write each image to ``previews`` with its dataset and path, and with all boxes drawn and captioned."""
    detections = detect_objects(
        files.select(*FILE, "file_bytes"),
        detector,
        deliver=OutputFormat.PIXELS,
        codec=codec,
    )
    annotated = render_detections(
        detections.filter("readable").withColumn("objects", F.size("boxes")), codec
    )
    return write_images(annotated.drop("readable"), f"{target}/previews")


def count_brightened(
    files: DataFrame, target: str, detector: Detector, codec: Codec = DEFAULT_CODEC
) -> DataFrame:
    """Count objects before and after lighting correction, and write the corrected, annotated images to ``previews``."""
    detector = detector.pinned(files.sparkSession)
    baseline = detect_objects(
        files.select(*FILE, "file_bytes"),
        detector,
        deliver=OutputFormat.PIXELS,
        codec=codec,
    )
    baseline = baseline.filter("readable").select(
        *FILE, "image", F.size("boxes").alias("plain_count")
    )
    brightened = detect_objects(
        baseline, detector, brighten, OutputFormat.PIXELS
    ).withColumn("bright_count", F.size("boxes"))
    return write_images(
        render_detections(brightened, codec).drop("readable"), f"{target}/previews"
    )


def annotate_latest_calls(
    files: DataFrame,
    calls: DataFrame,
    detections: DataFrame,
    target: str,
    codec: Codec = DEFAULT_CODEC,
) -> DataFrame:
    """Write each image to ``previews``, annotated with the counted boxes from its latest recorded call."""
    images = repartition_by_keys(files.select(*FILE, "file_bytes"), "image_id")
    images_with_boxes = with_recorded_boxes(
        images,
        get_latest_calls(calls, ["image_id"]),
        filter_direct_confidence(detections),
        codec,
    )
    annotated = annotate_images(images_with_boxes, codec=codec).filter("readable")
    return write_images(annotated.drop("readable", "boxes"), f"{target}/previews")
