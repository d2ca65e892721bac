"""Command-line interface: ``python -m tallyframe <job> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe import defaults, queries
from tallyframe.functions.paths import SPLITS
from tallyframe.kernels.codec import JpegCodec, PngCodec
from tallyframe.learning import (
    calibration,
    cascade,
    correction,
    detector,
    segmenter,
    thresholds,
)
from tallyframe.models.base import StoredModel
from tallyframe.models.colour import (
    BrightnessSegmenter,
    ColourDetector,
    ColourSegmenter,
    LevelDetector,
)
from tallyframe.models.learned import PixelClassifier, RegionDetector
from tallyframe.models.onnx import OnnxDetector, OnnxSegmenter
from tallyframe.operators.accuracy import direct_ground_truth
from tallyframe.operators.augmentation import Augmentation
from tallyframe.operators.catalog import create_class_table
from tallyframe.operators.counting import CascadeSettings
from tallyframe.operators.groups import union_all
from tallyframe.operators.masks import Foreground
from tallyframe.operators.metrics import mean_average_precision
from tallyframe.operators.panorama import find_regions
from tallyframe.operators.runs import DETECTOR_MONITOR, Monitor
from tallyframe.plans import (
    annotations,
    archive,
    backlog,
    counting,
    datasets,
    evaluation,
    exports,
    history,
    ingest,
    recording,
    sync,
    validation,
)
from tallyframe.runtime import build_session
from tallyframe.sources import coco, folders, logs, topics
from tallyframe.sources.sinks import write_table
from tallyframe.sources.tables import Tables
from tallyframe.streaming import calls, requests, retries, training
from tallyframe.streaming.logs import tail_training_logs

_BUILTIN_COMPONENTS = {
    "png": PngCodec,
    "jpeg": JpegCodec,
    "colour-detector": ColourDetector,
    "level-detector": LevelDetector,
    "region-detector": RegionDetector,
    "onnx-detector": OnnxDetector,
    "colour-segmenter": ColourSegmenter,
    "brightness-segmenter": BrightnessSegmenter,
    "pixel-classifier": PixelClassifier,
    "onnx-segmenter": OnnxSegmenter,
}


def component(description: str):
    """Instantiate a model or codec from ``NAME`` or ``NAME=PATH``; the name is a built-in or ``module:callable``."""
    name, *path = description.split("=", 1)
    return (_BUILTIN_COMPONENTS.get(name) or pkgutil.resolve_name(name))(*path)


def monitor(description: str) -> Monitor:
    """Parse ``METRIC=max`` or ``METRIC=min`` into a metric monitor."""
    metric, direction = description.split("=")
    return Monitor(metric, maximize=bool(["min", "max"].index(direction)))


def setting(description: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a key-value pair."""
    key, value = description.split("=", 1)
    return key, value


def build_kafka_topics(args: Namespace) -> tuple[topics.Topic, topics.Topic]:
    """Build the request and response topics. Kafka client options, such as authentication, apply to both."""
    client_options = {
        key: value for key, value in args.kafka if key.startswith("kafka.")
    }
    response_topic = topics.Topic(
        args.servers,
        getattr(args, "response_topic", topics.RESPONSE_TOPIC),
        client_options,
    )
    return (
        topics.Topic(
            args.servers, getattr(args, "topic", topics.REQUEST_TOPIC), dict(args.kafka)
        ),
        response_topic,
    )


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``tallyframe.queries``, keyed by name."""
    modules = [
        import_module(info.name)
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


_OPTIONS = {
    "name": {
        "choices": sorted(get_query_registry()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "--tables": {"help": "folder of the input tables"},
    "--target": {"required": True, "help": "where the output goes"},
    "--tree": {
        "help": "folder tree of loose image and label files, in place of their tables"
    },
    "--dataset": {"help": "the tree is this one dataset, not a folder of datasets"},
    "--datasets": {"nargs": "+", "help": "the datasets to work on; by default all"},
    "--splits": {"nargs": "+", "choices": SPLITS, "help": "the splits to work on"},
    "--archive": {"required": True, "help": "target of archive"},
    "--pieces": {
        "required": True,
        "help": "Parquet table of sparse masks: left, top and runs",
    },
    "--journal": {"required": True, "help": "target of stream-journal or of replay"},
    "--causes": {
        "nargs": "+",
        "default": ["model_error"],
        "help": "the failures to answer again",
    },
    "--log-folder": {
        "required": True,
        "help": "folder with the runs' CSV logs at any depth",
    },
    "--metric": {"type": monitor, "default": DETECTOR_MONITOR, "help": "NAME=max|min"},
    "--ingested": {
        "help": "file table that ingest made, in place of the image and label tables"
    },
    "--classes": {
        "nargs": "+",
        "help": "class names in the order of their ids, in place of their table",
    },
    "--coco": {
        "nargs": 3,
        "action": "append",
        "metavar": ("DATASET", "SPLIT", "FILE"),
        "help": "an annotation file",
    },
    "--logs": {"help": "pattern of CSV log files, in place of their table"},
    "--detector": {
        "type": component,
        "required": True,
        "help": "such as colour-detector or onnx-detector=PATH",
    },
    "--min-confidence": {
        "type": float,
        "help": "an ONNX detector's own floor; by default 0.25",
    },
    "--max-detections": {
        "type": int,
        "help": "most boxes that an ONNX detector returns; by default all",
    },
    "--model-name": {
        "required": True,
        "help": "the name under which the detector's calls are recorded",
    },
    "--segmenter": {
        "type": component,
        "required": True,
        "help": "such as brightness-segmenter or onnx-segmenter=PATH",
    },
    "--codec": {
        "type": component,
        "default": "png",
        "help": "png, jpeg or module:callable",
    },
    "--threshold": {
        "type": float,
        "default": defaults.DIRECT_CONFIDENCE,
        "help": "least confidence that counts",
    },
    "--tuned": {
        "nargs": 2,
        "metavar": ("FOLDER", "MODEL"),
        "help": "use the thresholds that tune-thresholds saved",
    },
    "--confidence": {
        "type": float,
        "default": defaults.CASCADE_CONFIDENCE,
        "help": "boxes must exceed this",
    },
    "--iou": {
        "type": float,
        "default": defaults.CASCADE_IOU,
        "help": "greater overlaps are suppressed",
    },
    "--mask-threshold": {
        "type": float,
        "default": defaults.MASK_THRESHOLD,
        "help": "foreground must exceed this",
    },
    "--margin": {
        "type": int,
        "default": defaults.ROI_MARGIN,
        "help": "pixels around the foreground",
    },
    "--invert": {
        "action": "store_true",
        "help": "the segmenter's first channel is background",
    },
    "--packed": {
        "action": "store_true",
        "help": "store each picture's floats as one compact value, without loss",
    },
    "--merge-crowds": {
        "action": "store_true",
        "help": "count clusters in crowded pictures",
    },
    "--crowd-size": {
        "type": int,
        "default": defaults.CROWD_SIZE,
        "help": "more boxes than this are a crowd",
    },
    "--crowd-radius": {
        "type": float,
        "default": defaults.CLUSTER_RADIUS,
        "help": "pixels within which boxes merge",
    },
    "--correction": {"required": True, "help": "target of learn-count"},
    "--thresholds": {"required": True, "help": "target of tune-thresholds"},
    "--detector-metrics": {
        "type": monitor,
        "nargs": "*",
        "default": history.DETECTOR_MONITORS,
        "help": "NAME=max|min",
    },
    "--segmenter-metrics": {
        "type": monitor,
        "nargs": "*",
        "default": history.SEGMENTER_MONITORS,
        "help": "likewise",
    },
    "--patience": {
        "type": int,
        "help": "epochs without improvement after which a run stops",
    },
    "--size": {
        "type": int,
        "default": defaults.SEGMENTER_SIZE,
        "help": "side of the square pairs",
    },
    "--batch-size": {"type": int, "default": defaults.BATCH_SIZE},
    "--seed": {"type": int, "default": defaults.SEED},
    "--epochs": {"type": int, "help": "most epochs to train"},
    "--augment": {
        "action": "store_const",
        "const": Augmentation(),
        "help": "also train on changed pictures",
    },
    "--mosaic-size": {
        "type": int,
        "help": "also train on mosaics with sides of so many pixels",
    },
    "--resume-from": {"help": "weights of an earlier run"},
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "processing time to report; by default now",
    },
    "--checkpoint": {
        "required": True,
        "help": "shared folder in which the stream keeps its progress",
    },
    "--drain": {"action": "store_true", "help": "stop once the stream has caught up"},
    "--files-per-batch": {
        "type": int,
        "help": "most new files of a table that one batch takes",
    },
    "--servers": {"help": "Kafka bootstrap servers, in place of the request table"},
    "--kafka": {
        "type": setting,
        "action": "append",
        "default": [],
        "help": "KEY=VALUE for Spark's Kafka source",
    },
    "--topic": {"default": topics.REQUEST_TOPIC, "help": "Kafka topic of the requests"},
    "--response-topic": {
        "default": topics.RESPONSE_TOPIC,
        "help": "Kafka topic of the responses",
    },
    "--responses": {"help": "folder for the responses, in place of their topic"},
}
_TABLE_OPTIONS = ("--tables", "--target")
_IMAGE_OPTIONS = (
    *_TABLE_OPTIONS,
    "--tree",
    "--dataset",
    "--datasets",
    "--ingested",
    "--codec",
)
_DETECTOR_OPTIONS = ("--detector", "--min-confidence", "--max-detections")
_FOREGROUND_OPTIONS = ("--mask-threshold", "--margin", "--invert")
_CROWD_OPTIONS = ("--merge-crowds", "--crowd-size", "--crowd-radius")
_CASCADE_OPTIONS = (
    "--segmenter",
    *_DETECTOR_OPTIONS,
    "--confidence",
    "--iou",
    *_FOREGROUND_OPTIONS,
    *_CROWD_OPTIONS,
)
_STREAM_OPTIONS = ("--checkpoint", "--drain", "--files-per-batch")
_REQUEST_OPTIONS = (
    *_STREAM_OPTIONS,
    "--servers",
    "--topic",
    "--kafka",
    *_DETECTOR_OPTIONS,
    "--codec",
)

_logger = logging.getLogger(__name__)


def _with_options(*names: str) -> Callable:
    def decorator(job: Callable) -> Callable:
        job.options = names
        return job

    return decorator


class Jobs:
    """CLI subcommands. Each method that declares options maps the parsed arguments to a library call."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark, self.args = spark, args

    @_with_options("name", *_TABLE_OPTIONS)
    def query(self):
        """Run a predefined query and write its result."""
        return write_table(
            get_query_registry()[self.args.name](self.spark, self._tables.root),
            f"{self.args.target}/result",
        )

    @_with_options("--tree", "--dataset", "--target")
    def ingest(self):
        """Upsert new and modified files from a directory tree into a file table."""
        files = ingest.ingest_folders(
            self.spark, self._required("tree"), self.args.target, self.args.dataset
        )
        if failed_count := ingest.read_failed_files(
            self.spark, self.args.target
        ).count():
            _logger.warning("%d files could not be opened.", failed_count)
        return files

    @_with_options(*_TABLE_OPTIONS, *_DETECTOR_OPTIONS, "--threshold", "--codec")
    def count(self):
        """Count objects in each stored request's image using the direct method."""
        records = self._tables["count_requests"]
        args = self.args
        return counting.count_objects(
            records, args.target, args.detector, args.threshold, args.codec
        )

    @_with_options(
        *_IMAGE_OPTIONS, "--classes", *_DETECTOR_OPTIONS, "--threshold", "--tuned"
    )
    def count_class(self):
        """Count objects of the expected class in each image in the class folders."""
        (files, _, classes), args = self._class_folders(), self.args
        tuned_thresholds = (
            thresholds.load_thresholds(self.spark, *args.tuned) if args.tuned else None
        )
        return counting.count_class_objects(
            files,
            classes,
            args.target,
            args.detector,
            args.threshold,
            tuned_thresholds,
            args.codec,
        )

    @_with_options(*_IMAGE_OPTIONS, *_CASCADE_OPTIONS)
    def cascade(self):
        """Count objects in each image using the cascade method."""
        return counting.cascade_count(
            self._files()[0], self.args.target, *self._cascade()
        )

    @_with_options(*_IMAGE_OPTIONS, *_DETECTOR_OPTIONS)
    def preview(self):
        """Draw all detected bounding boxes on each image."""
        return counting.preview_detections(
            self._files()[0], self.args.target, self.args.detector, self.args.codec
        )

    @_with_options(*_IMAGE_OPTIONS, *_DETECTOR_OPTIONS)
    def count_brightened(self):
        """Count objects in each image before and after lighting normalization."""
        return counting.count_brightened(
            self._files()[0], self.args.target, self.args.detector, self.args.codec
        )

    @_with_options(*_IMAGE_OPTIONS, "--classes", *_DETECTOR_OPTIONS, "--threshold")
    def evaluate_direct(self):
        """Measure the direct method's exact-count accuracy per class."""
        inputs, args = self._class_folders(), self.args
        accuracy = evaluation.evaluate_direct(
            *inputs, args.target, args.detector, args.threshold, args.codec
        )
        self._warn_of_unreadable()
        return accuracy

    @_with_options(*_IMAGE_OPTIONS, "--classes", *_CASCADE_OPTIONS)
    def evaluate_cascade(self):
        """Measure the cascade's exact-count accuracy per class."""
        accuracy = evaluation.evaluate_cascade(
            *self._class_folders(), self.args.target, *self._cascade()
        )
        self._warn_of_unreadable()
        return accuracy

    @_with_options(*_IMAGE_OPTIONS, *_DETECTOR_OPTIONS, "--model-name", "--clock")
    def record(self):
        """Run a detector on images it has not yet processed and append to its call and detection tables."""
        files = self._files()[0]
        args = self.args
        processing_time = self.args.clock or datetime.now(UTC)
        return recording.record_detections(
            files,
            args.target,
            args.detector,
            args.model_name,
            processing_time,
            args.codec,
        )

    @_with_options(*_IMAGE_OPTIONS, "--classes", *_DETECTOR_OPTIONS, "--splits")
    def validate(self):
        """Evaluate a snapshot of a detector's weights on the holdout splits and compare all versions to date."""
        model, args = self.args.detector, self.args
        if not isinstance(model, StoredModel):
            raise SystemExit("This job needs a detector with a weights file.")
        weights = (model.path, lambda snapshot: replace(model, path=snapshot))
        splits = args.splits or validation.HOLDOUT_SPLITS
        return validation.validate_weights(
            *self._class_folders(), *weights, args.target, splits, args.codec
        )

    @_with_options(*_TABLE_OPTIONS)
    def archive(self):
        """Archive recorded calls and detections, bucketed by call so that evaluation avoids shuffling detections."""
        return archive.archive_calls(*self._calls()[:2], self.args.target).calls

    @_with_options(*_IMAGE_OPTIONS, "--classes", "--archive", "--threshold")
    def judge_archive(self):
        """Evaluate archived counts and detections against the current labels."""
        (files, labels, classes), args = self._class_folders(), self.args
        call_archive = archive.open_archive(self.spark, args.archive)
        ground_truth = direct_ground_truth(files, labels, classes)
        write_table(
            call_archive.compare_counts(ground_truth, args.threshold),
            f"{args.target}/counts",
        )
        average_precision = mean_average_precision(
            call_archive.match_detections(files, labels), classes
        )
        return write_table(average_precision, f"{args.target}/average_precision")

    @_with_options(*_IMAGE_OPTIONS)
    def export_brightened(self):
        """Export each image with normalized lighting."""
        return exports.export_brightened(
            self._files()[0], self.args.target, self.args.codec
        )

    @_with_options(*_IMAGE_OPTIONS, "--segmenter", "--packed")
    def export_inputs(self):
        """Export each image as a float input tensor for a segmenter."""
        args = self.args
        return exports.export_model_inputs(
            self._files()[0], args.target, args.segmenter, args.codec, args.packed
        )

    @_with_options(*_IMAGE_OPTIONS, "--segmenter", "--packed")
    def export_probabilities(self):
        """Export a segmenter's probabilities for every pixel and label."""
        args = self.args
        return exports.export_probabilities(
            self._files()[0], args.target, args.segmenter, args.codec, args.packed
        )

    @_with_options(*_IMAGE_OPTIONS, "--coco", "--size")
    def export_masks(self):
        """Export the training images' annotations as class masks."""
        inputs = (self._files()[0], self._coco_files())
        args = self.args
        return exports.export_class_masks(*inputs, args.target, args.size, args.codec)

    @_with_options(*_IMAGE_OPTIONS, "--coco", "--size", "--mask-threshold", "--invert")
    def export_runs(self):
        """Export annotation masks and recorded probability maps as run-length encoded masks."""
        inputs = (self._files()[0], self._coco_files(), self._tables["cascade_outputs"])
        args = self.args
        foreground = Foreground(args.mask_threshold, invert=args.invert)
        return exports.export_mask_runs(
            *inputs, args.target, args.size, foreground, args.codec
        )

    @_with_options("--pieces", "--target")
    def panorama(self):
        """Find the connected components of a very large mask stored as tiles."""
        return write_table(
            find_regions(self.spark.read.parquet(self.args.pieces)),
            f"{self.args.target}/regions",
        )

    @_with_options(*_IMAGE_OPTIONS, *_FOREGROUND_OPTIONS)
    def export_crops(self):
        """Export each image's region of interest, derived from the recorded probability maps."""
        inputs = self._files()[0], self._tables["cascade_outputs"]
        return exports.export_crops(
            *inputs, self.args.target, self._foreground(), self.args.codec
        )

    @_with_options(*_IMAGE_OPTIONS)
    def enhance(self):
        """Convert the splits to edge maps with labels. Writes tables, plus a directory tree if the input is one."""
        return datasets.enhance_dataset(
            *self._files(), self.args.target, bool(self.args.tree), self.args.codec
        )

    @_with_options("--tree", "--target", "--datasets", "--splits", "--codec")
    def sync(self):
        """Sync a directory tree of edge maps and labels with its source tree."""
        root_dirs = (self._required("tree"), self.args.target)
        args = self.args
        outcomes = sync.sync_enhanced_folders(
            self.spark, *root_dirs, args.datasets, args.splits or SPLITS, args.codec
        )
        return outcomes.groupBy("outcome").count()

    @_with_options(*_TABLE_OPTIONS, "--coco", "--classes")
    def merge_coco(self):
        """Merge the annotation exports into one COCO file per split."""
        return annotations.merge_coco_exports(
            self._coco_files(), self._classes(), self.args.target
        )

    @_with_options(*_IMAGE_OPTIONS, "--coco", "--size", "--batch-size", "--seed")
    def training_set(self):
        """Write batches of normalized images and class masks."""
        inputs = (self._files()[0], self._coco_files())
        args = self.args
        return datasets.build_training_set(
            *inputs, args.target, args.size, args.batch_size, args.seed, args.codec
        )

    @_with_options(*_IMAGE_OPTIONS, "--seed")
    def augment(self):
        """Augment the training images with flips, scaling, translation and colour jitter."""
        return datasets.augment_dataset(
            *self._files(), self.args.target, seed=self.args.seed, codec=self.args.codec
        )

    @_with_options(*_IMAGE_OPTIONS, "--seed")
    def mosaic(self):
        """Combine each training image with three others into a mosaic."""
        return datasets.mosaic_dataset(
            *self._files(), self.args.target, seed=self.args.seed, codec=self.args.codec
        )

    @_with_options(*_IMAGE_OPTIONS, "--coco", "--epochs")
    def train_segmenter(self):
        """Train the per-pixel classifier."""
        inputs = (self._files()[0], self._coco_files())
        args = self.args
        return segmenter.train_segmenter(
            *inputs, args.target, args.epochs or defaults.EPOCHS, args.codec
        )

    @_with_options(
        *_IMAGE_OPTIONS,
        "--classes",
        "--epochs",
        "--patience",
        "--resume-from",
        "--augment",
        "--mosaic-size",
    )
    def train_detector(self):
        """Train the two-stage detector, or resume the run in the target directory."""
        inputs, args = self._class_folders(), self.args
        train_options = (
            args.patience or detector.DETECTOR_PATIENCE,
            args.augment,
            args.mosaic_size,
        )
        return detector.train_detector(
            *inputs,
            args.target,
            args.epochs,
            args.resume_from,
            args.codec,
            *train_options,
        )

    @_with_options(*_IMAGE_OPTIONS, "--classes", "--coco")
    def train_and_count(self):
        """Train both cascade models and evaluate the cascade's counts on the class folders."""
        return cascade.train_and_count(
            *self._class_folders(),
            self._coco_files(),
            self.args.target,
            self.args.codec,
        )

    @_with_options(*_TABLE_OPTIONS)
    def tune_thresholds(self):
        """Tune a confidence threshold per model and class."""
        return thresholds.tune_class_thresholds(
            *self._calls(), self._tables["pipe_classes"], self.args.target
        )

    @_with_options(*_TABLE_OPTIONS)
    def calibrate(self):
        """Calibrate confidence scores to the probability that a detection is a pipe."""
        return calibration.calibrate_confidence(*self._calls(), self.args.target)

    @_with_options(*_TABLE_OPTIONS)
    def learn_count(self):
        """Train a model to predict the count from a detector call's raw boxes."""
        return correction.learn_count_correction(*self._calls(), self.args.target)

    @_with_options(*_TABLE_OPTIONS, "--correction", "--thresholds")
    def count_corrected(self):
        """Compute counts for every recorded call using the saved correction model and thresholds."""
        inputs = (self._tables["detector_calls"], self._tables["detections"])
        args = self.args
        return correction.apply_count_correction(
            *inputs, args.correction, args.thresholds, args.target
        )

    @_with_options(*_TABLE_OPTIONS, "--logs")
    def export_metrics(self):
        """Write the per-epoch history of all detector runs as CSV."""
        return history.export_training_metrics(self._logs(), self.args.target)

    @_with_options(
        *_TABLE_OPTIONS,
        "--logs",
        "--detector-metrics",
        "--segmenter-metrics",
        "--patience",
    )
    def compare_rules(self):
        """Compare checkpoint selection rules by replaying all training runs with each monitored metric."""
        inputs = (self._logs(), self._tables["segmenter_epochs"])
        args = self.args
        rules = (
            args.detector_metrics,
            args.segmenter_metrics,
            args.patience or defaults.EARLY_STOPPING_PATIENCE,
        )
        return history.compare_checkpoint_rules(*inputs, args.target, *rules)

    @_with_options(*_TABLE_OPTIONS, *_DETECTOR_OPTIONS, "--clock", "--codec")
    def backfill(self):
        """Backfill responses for a stored backlog of requests."""
        records = self._tables["count_requests"]
        args = self.args
        return backlog.backfill_responses(
            records, args.target, args.detector, args.clock, args.codec
        )

    @_with_options("--tables", "--responses", "--response-topic", *_REQUEST_OPTIONS)
    def stream(self):
        """Process a stream of requests and write the responses."""
        return self._over_requests(requests.count_stream, self._response_sink())

    @_with_options(*_TABLE_OPTIONS, *_REQUEST_OPTIONS)
    def stream_journal(self):
        """Process requests into a response journal, which retains failed requests for replay."""
        return self._over_requests(
            retries.answer_into_journal, retries.Journal(self.spark, self.args.target)
        )

    @_with_options(
        "--journal",
        "--target",
        "--checkpoint",
        "--drain",
        *_DETECTOR_OPTIONS,
        "--codec",
        "--causes",
    )
    def replay(self):
        """Retry a journal's failed requests and write the results to another journal."""
        args = self.args
        journals = (
            retries.Journal(self.spark, path) for path in (args.journal, args.target)
        )
        return retries.replay_failures(
            *journals,
            args.checkpoint,
            args.detector,
            args.codec,
            args.drain,
            args.causes,
        )

    @_with_options(
        "--journal",
        "--checkpoint",
        "--drain",
        "--responses",
        "--servers",
        "--response-topic",
        "--kafka",
    )
    def publish(self):
        """Publish a journal's responses to the response topic or a file sink."""
        journal = retries.Journal(self.spark, self.args.journal)
        args = self.args
        return retries.publish_responses(
            journal, self._response_sink(), args.checkpoint, args.drain
        )

    @_with_options(*_TABLE_OPTIONS, *_REQUEST_OPTIONS)
    def stream_failures(self):
        """Route requests that cannot be processed to a dead-letter output."""
        return self._over_requests(
            requests.isolate_failures,
            requests.routed_requests_table(self.spark, self.args.target),
        )

    @_with_options(*_TABLE_OPTIONS, *_REQUEST_OPTIONS)
    def stream_totals(self):
        """Maintain hourly totals of requests, errors and pipes."""
        return self._over_requests(
            requests.keep_hourly_totals,
            requests.hourly_totals_table(self.spark, self.args.target),
        )

    @_with_options(*_TABLE_OPTIONS, *_REQUEST_OPTIONS)
    def stream_answers(self):
        """Maintain the latest response per request id."""
        table = requests.latest_responses_table(self.spark, self.args.target)
        return self._over_requests(requests.keep_current_answers, table)

    @_with_options(*_TABLE_OPTIONS, *_STREAM_OPTIONS, "--codec")
    def stream_edges(self):
        """Compute edge maps for a stream of images."""
        files = self._arrivals("image_files")
        table = training.edge_maps_table(self.spark, self.args.target)
        return training.enhance_incoming_images(
            files, table, self.args.checkpoint, self.args.codec, self.args.drain
        )

    @_with_options(*_TABLE_OPTIONS, *_STREAM_OPTIONS)
    def stream_counts(self):
        """Maintain the latest count per image and model."""
        inputs = (self._arrivals("detector_calls"), self._tables["detections"])
        table = calls.latest_counts_table(self.spark, self.args.target)
        return calls.maintain_latest_counts(
            *inputs, table, self.args.checkpoint, self.args.drain
        )

    @_with_options(*_TABLE_OPTIONS, *_STREAM_OPTIONS)
    def stream_accuracy(self):
        """Maintain daily accuracy per model."""
        tables = self._tables
        table = calls.daily_accuracy_table(self.spark, self.args.target)
        ground_truth = direct_ground_truth(
            tables["image_files"], tables["label_files"], tables["pipe_classes"]
        )
        inputs = (self._arrivals("detector_calls"), tables["detections"], ground_truth)
        return calls.maintain_daily_accuracy(
            *inputs, table, self.args.checkpoint, self.args.drain
        )

    @_with_options(*_TABLE_OPTIONS, *_STREAM_OPTIONS)
    def stream_checkpoints(self):
        """Track the best epoch of each active segmenter training run."""
        epoch_metrics = self._arrivals("segmenter_epochs")
        table = training.best_checkpoints_table(self.spark, self.args.target)
        return training.maintain_best_checkpoints(
            epoch_metrics, table, self.args.checkpoint, self.args.drain
        )

    @_with_options(
        "--log-folder", "--target", "--checkpoint", "--drain", "--patience", "--metric"
    )
    def follow_logs(self):
        """Tail detector training logs to track each run's best epoch and early-stopping status."""
        args = self.args
        patience = self.args.patience or defaults.EARLY_STOPPING_PATIENCE
        paths = args.log_folder, args.target, args.checkpoint
        return tail_training_logs(self.spark, *paths, patience, args.metric, args.drain)

    def _required(self, option: str) -> str:
        if not getattr(self.args, option):
            raise SystemExit(f"This job needs --{option}.")
        return getattr(self.args, option)

    @property
    def _tables(self) -> Tables:
        return Tables(self.spark, self._required("tables"))

    def _arrivals(self, name: str) -> DataFrame:
        return self._tables.stream(name, self.args.files_per_batch)

    def _files(self) -> tuple[DataFrame, DataFrame]:
        dataset_filter = (
            F.col("dataset").isin(self.args.datasets)
            if self.args.datasets
            else F.lit(True)
        )
        if self.args.tree:
            return folders.read_tree(
                self.spark, self.args.tree, self.args.dataset, dataset_filter
            )
        if self.args.ingested:
            files = ingest.read_ingested_files(self.spark, self.args.ingested).filter(
                dataset_filter
            )
            return folders.as_image_files(files), folders.as_label_files(files)
        return self._tables.balanced("image_files").filter(
            dataset_filter
        ), self._tables["label_files"].filter(dataset_filter)

    def _class_folders(self) -> tuple[DataFrame, ...]:
        return *self._files(), self._classes()

    def _classes(self) -> DataFrame:
        return (
            create_class_table(self.spark, self.args.classes)
            if self.args.classes
            else self._tables["pipe_classes"]
        )

    def _coco_files(self) -> DataFrame:
        if not self.args.coco:
            return self._tables.balanced("coco_files")
        return union_all(
            coco.coco_file(self.spark, path, dataset, split, coco_id)
            for coco_id, (dataset, split, path) in enumerate(self.args.coco)
        )

    def _calls(self) -> list[DataFrame]:
        return [
            self._tables[name]
            for name in ("detector_calls", "detections", "image_files", "label_files")
        ]

    def _logs(self) -> DataFrame:
        return (
            logs.read_log_files(self.spark, self.args.logs)
            if self.args.logs
            else self._tables["training_logs"]
        )

    def _foreground(self) -> Foreground:
        return Foreground(
            self.args.mask_threshold, self.args.margin, invert=self.args.invert
        )

    def _cascade(self) -> tuple:
        args = self.args
        crowd_options = {
            name: getattr(args, name)
            for name in ("merge_crowds", "crowd_size", "crowd_radius")
        }
        settings = CascadeSettings(
            self._foreground(), args.confidence, args.iou, **crowd_options
        )
        return args.segmenter, args.detector, settings, args.codec

    def _warn_of_unreadable(self) -> None:
        """Warn about formats with no readable files, which suggests an unsupported format rather than corruption."""
        images = self.spark.read.parquet(f"{self.args.target}/images")
        attempted = images.filter(
            "file_format IS NOT NULL AND nvl(skip_reason, 'unreadable') = 'unreadable'"
        )
        readable_formats = attempted.filter("skip_reason IS NULL").select("file_format")
        for row in attempted.select("file_format").subtract(readable_formats).collect():
            _logger.warning(
                "No %s file could be read. Does the format need another --codec?",
                row.file_format,
            )

    def _response_sink(self) -> topics.ResponseSink:
        if self.args.responses:
            return topics.ResponseFileSink(self.args.responses)
        self._required("servers")
        return build_kafka_topics(self.args)[1]

    def _over_requests(
        self, job: Callable[..., StreamingQuery], sink
    ) -> StreamingQuery:
        args = self.args
        if args.servers:
            records = build_kafka_topics(args)[0].read(self.spark)
        else:
            records = self._arrivals("count_requests")
        return job(
            records, sink, args.checkpoint, args.detector, args.codec, args.drain
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each ``Jobs`` method that declares options."""
    parser = argparse.ArgumentParser(
        prog="tallyframe", description="Count objects in pictures with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in vars(Jobs).items():
        if hasattr(job, "options"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            for option in job.options:
                subparser.add_argument(option, **_OPTIONS[option])
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command line and apply any ``--min-confidence`` or ``--max-detections`` override to the detector."""
    parser = build_parser()
    args = parser.parse_args(argv)
    for option in ("min_confidence", "max_detections"):
        if (value := getattr(args, option, None)) is not None:
            if not hasattr(args.detector, option):
                parser.error(f"This detector has no {option}.")
            args.detector = replace(args.detector, **{option: value})
    return args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. Batch jobs show their first rows; streaming jobs block until stopped or drained."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyframe").setLevel(logging.INFO)
    result = args.job(Jobs(spark or build_session(), args))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        large_columns = [
            name
            for name, dtype in result.dtypes
            if dtype.startswith(("binary", "array", "struct"))
        ]
        result.drop("out_image", "response", *large_columns).show()
