"""Queries that stream a table until all available input is processed, then return the stream's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.models.colour import ColourDetector
from tallyframe.operators.accuracy import direct_ground_truth
from tallyframe.runtime import scratch_folder
from tallyframe.sources.tables import Tables
from tallyframe.sources.topics import ResponseFileSink
from tallyframe.streaming import calls, requests, training


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).stream("count_requests")


def _read_rebalanced_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a rebalanced request stream, for queries that have no shuffle of their own."""
    return Tables(spark, data_dir).balanced_stream("count_requests")


def _new_checkpoint_path(spark: SparkSession) -> str:
    return scratch_folder(spark, "progress")


def count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's response to each request: a count or an error."""
    sink = ResponseFileSink(scratch_folder(spark, "responses"))
    requests_df = _read_rebalanced_request_stream(spark, data_dir)
    requests.count_stream(
        requests_df, sink, _new_checkpoint_path(spark), ColourDetector(), drain=True
    ).awaitTermination()
    return sink.read(spark).drop("processed_time", "out_image")


def isolate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests routed to the stream's error output, with the cause of each failure."""
    table = requests.routed_requests_table(spark, scratch_folder(spark, "routed"))
    requests_df = _read_rebalanced_request_stream(spark, data_dir)
    requests.isolate_failures(
        requests_df, table, _new_checkpoint_path(spark), ColourDetector(), drain=True
    ).awaitTermination()
    return (
        table.read()
        .filter("status = 'error'")
        .select("msg_partition", "msg_offset", "request_id", "cause")
    )


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals of records, outcomes and counted pipes."""
    table = requests.hourly_totals_table(spark, scratch_folder(spark, "hourly"))
    requests_df = _read_request_stream(spark, data_dir)
    requests.keep_hourly_totals(
        requests_df, table, _new_checkpoint_path(spark), ColourDetector(), drain=True
    ).awaitTermination()
    return table.read()


def stream_upsert_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response for each request ID."""
    table = requests.latest_responses_table(spark, scratch_folder(spark, "answers"))
    requests_df = _read_request_stream(spark, data_dir)
    requests.keep_current_answers(
        requests_df, table, _new_checkpoint_path(spark), ColourDetector(), drain=True
    ).awaitTermination()
    return table.read()


def stream_enhance_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the edge maps generated from incoming images, per dataset and split."""
    table = training.edge_maps_table(spark, scratch_folder(spark, "edges"))
    images_df = Tables(spark, data_dir).balanced_stream("image_files")
    training.enhance_incoming_images(
        images_df, table, _new_checkpoint_path(spark), drain=True
    ).awaitTermination()
    return training.summarize_enhancement_progress(table.read())


def stream_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest count for each image and model."""
    tables = Tables(spark, data_dir)
    table = calls.latest_counts_table(spark, scratch_folder(spark, "latest"))
    inputs = (tables.stream("detector_calls"), tables["detections"])
    calls.maintain_latest_counts(
        *inputs, table, _new_checkpoint_path(spark), drain=True
    ).awaitTermination()
    return table.read()


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact-count accuracy per day."""
    tables = Tables(spark, data_dir)
    table = calls.daily_accuracy_table(spark, scratch_folder(spark, "daily"))
    ground_truth_df = direct_ground_truth(
        tables["image_files"], tables["label_files"], tables["pipe_classes"]
    )
    inputs = (tables.stream("detector_calls"), tables["detections"], ground_truth_df)
    calls.maintain_daily_accuracy(
        *inputs, table, _new_checkpoint_path(spark), drain=True
    ).awaitTermination()
    return table.read()


def stream_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best epoch of each segmenter run."""
    table = training.best_checkpoints_table(spark, scratch_folder(spark, "checkpoints"))
    epochs_df = Tables(spark, data_dir).stream("segmenter_epochs")
    training.maintain_best_checkpoints(
        epochs_df, table, _new_checkpoint_path(spark), drain=True
    ).awaitTermination()
    return table.read()
