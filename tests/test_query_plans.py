"""Tests for the physical plan properties that determine job cost at scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tallyframe import runtime
from tallyframe.models.colour import BrightnessSegmenter, ColourDetector
from tallyframe.operators import counting, labels, messages
from tallyframe.plans.ingest import ingest_folders
from tallyframe.queries import boxes, files, masks, training
from tallyframe.queries import counting as counts
from tallyframe.sources.tables import Tables


@pytest.fixture
def plan(spark, monkeypatch):
    """Simulate large input tables and yield a function that returns a DataFrame's physical plan."""
    monkeypatch.setattr(runtime, "_SPLIT_BYTES", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield lambda rows: rows._jdf.queryExecution().executedPlan().toString()
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "query",
    [
        files.assign_batches,
        files.label_statistics,
        files.annotations_by_file,
        boxes.overlapping_boxes,
        boxes.nearby_boxes,
        boxes.dominant_class,
    ],
)
def test_table_queries_run_in_jvm_and_prune_image_bytes(spark, odd, plan, query):
    assert not re.findall(
        "Python|InArrow|Cartesian|Broadcast|file_bytes", plan(query(spark, odd.path))
    )


def shuffled_columns(rows) -> set[str]:
    """Return the names of the input columns of every Exchange in the plan."""
    plan_text = rows._sc._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput .*", plan_text)))
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written as Parquet during a test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


@pytest.mark.parametrize(
    "query",
    [
        counts.evaluate_direct,
        counts.evaluate_cascade,
        counts.compare_methods,
        files.eligible_images,
        training.augment_dataset,
        masks.rasterize_masks,
    ],
)
def test_label_join_does_not_shuffle_image_data(spark, odd, plan, written, query):
    result_df = query(spark, odd.path)
    shuffled = set().union(*map(shuffled_columns, [result_df, *written]))
    assert "dataset" in shuffled and not shuffled & {
        "file_bytes",
        "out_bytes",
        "original",
        "image",
        "mask",
    }


def test_sample_filter_is_pushed_down_to_scan(spark, odd, plan, written):
    counts.sampled_accuracy(spark, odd.path)
    assert re.search(
        r"PushedFilters: \[.*StringStartsWith\(file_path,type/\).*In\(image_id",
        plan(written[0]),
    )


def test_ingested_files_are_read_without_a_shuffle(spark, plan, tmp_path):
    (tmp_path / "tree").mkdir()
    for load_no in (1, 2, 3):
        (tmp_path / "tree/changing.png").write_bytes(b"x" * load_no)
        (tmp_path / f"tree/{load_no}.png").write_bytes(b"")
        ingested_df = ingest_folders(
            spark, f"{tmp_path}/tree", f"{tmp_path}/table", "yard"
        )
    assert not shuffled_columns(ingested_df)
    assert sorted(row.file_bytes for row in ingested_df.collect()) == [
        b"",
        b"",
        b"",
        b"xxx",
    ]


def test_images_and_labels_are_processed_without_a_shuffle(spark, odd, plan):
    tables = Tables(spark, odd.path)
    detector = ColourDetector()
    result_dfs = [
        counting.count_direct(tables.balanced("image_files"), detector, framed=True),
        counting.count_cascade(
            tables.balanced("image_files"), BrightnessSegmenter(), detector
        ),
        messages.process_requests(tables.balanced("count_requests"), detector),
        labels.read_labels(tables.balanced("label_files")),
    ]
    assert not any("Exchange" in plan(df) for df in result_dfs)


def test_messages_are_not_reparsed_for_each_filter(spark, odd, plan):
    plan_text = plan(
        messages.process_requests(
            Tables(spark, odd.path)["count_requests"], ColourDetector()
        )
    )
    # Two from_json calls validate a message, two recheck a rejected one with its long keys truncated, and one
    # extracts the image.
    assert (
        plan_text.count("from_json("),
        plan_text.count("regexp_replace("),
        plan_text.count("MapInArrow"),
    ) == (5, 3, 1)


@pytest.mark.parametrize("query", [boxes.suppress_overlaps, boxes.cluster_boxes])
def test_typical_detector_calls_are_shuffled_once(spark, odd, plan, query):
    plan_text = plan(query(spark, odd.path))
    assert plan_text.count("Exchange") == 1
    assert "GreaterThan(conf,0.3)" in plan_text


def get_shuffle_schemas(node) -> list[str]:
    """Return the schema of each Exchange in a physical plan."""
    schemas = [
        schema
        for i in range(node.children().size())
        for schema in get_shuffle_schemas(node.children().apply(i))
    ]
    return (
        [node.schema().catalogString(), *schemas]
        if node.nodeName() == "Exchange"
        else schemas
    )


def test_top_detections_limit_is_applied_before_shuffle(spark, odd, plan):
    assert re.search(
        r"WindowGroupLimit .* 300, Partial", plan(boxes.top_detections(spark, odd.path))
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert runtime.scratch_folder(spark, "x").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cleanup_deletes_only_intermediate_tables(spark):
    input_df = runtime.store(spark.range(3), "demo-given")
    result_df = runtime.materialize_with_cleanup(
        lambda: runtime.store(input_df, "demo-between").union(input_df), "demo-outcome"
    )
    remaining_paths = Path(runtime.shared_folder(spark).removeprefix("file:")).glob(
        "demo-*"
    )
    assert sorted(path.name.split("-")[1] for path in remaining_paths) == [
        "given",
        "outcome",
    ]
    assert result_df.count() == 6


def test_cluster_without_checkpoint_dir_raises():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(cluster)
