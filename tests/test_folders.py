"""Tests for reading, writing and ingesting directory trees on a real filesystem."""

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, In, StringStartsWith

from tallyframe.plans import ingest
from tallyframe.plans.ingest import ingest_folders, read_failed_files
from tallyframe.sources import trees
from tallyframe.sources.folders import list_tree, read_tree, write_tree
from tests.support import assert_same_rows

FILES = {
    ("yard", "train/images/_a b+c%20d.png"): b"one",
    ("yard", "train/labels/.empty.txt"): b"",
    ("yard", "train/labels/binary.txt"): b"\xff",
    ("yard", "Train/ống 管.png.gz"): b"two",
    ("_quay [7]", "type/Bore 10 /a/b/c/d/deep.bmp"): b"three",
    ("_quay [7]", "top.TXT"): "\ufeff0\r\n".encode(),
}
LAYOUTS = ["split", "split", "split", "other", "class", "other"]


def write_files(root, files):
    for (dataset, path), content in files.items():
        (root / dataset / path).parent.mkdir(parents=True, exist_ok=True)
        (root / dataset / path).write_bytes(content)


def create_files_df(spark, files):
    rows = [(*key, content) for key, content in files.items()]
    return spark.createDataFrame(
        rows, "dataset string, file_path string, file_bytes binary"
    )


def test_tree_write_read_round_trip(spark, tmp_path):
    root = f"{tmp_path}/my 100% tree"
    write_tree(create_files_df(spark, FILES | {("yard", "null.png"): None}), root)
    images_df, labels_df = read_tree(spark, root)
    expected = [
        (*key, content)
        for key, content in FILES.items()
        if not key[1].lower().endswith(".txt")
    ]
    assert_same_rows(images_df.select("dataset", "file_path", "file_bytes"), expected)
    assert_same_rows(labels_df.select("file_text"), [("",), (None,), ("\ufeff0\r\n",)])


def test_write_tree_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain path"):
        write_tree(
            create_files_df(spark, {("yard", "../../escaped"): b""}), f"{tmp_path}/tree"
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["tree"]


def test_ingestion_upserts_only_new_or_changed_files(spark, tmp_path):
    root = tmp_path / "tree"
    target = f"{tmp_path}/table"
    first, second, *rest = FILES
    write_files(
        root, {first: FILES[first], second: b"draft", ("", "outside any dataset"): b""}
    )
    assert ingest_folders(spark, str(root), target).count() == 2

    write_files(root, {key: FILES[key] for key in (second, *rest)})
    for _ in range(2):
        ingested_df = ingest_folders(spark, str(root), target).drop("modified_ns")
    expected = [
        (*key, layout, len(content), sha256(content).hexdigest(), content)
        for (key, content), layout in zip(FILES.items(), LAYOUTS)
    ]
    assert_same_rows(ingested_df, expected)
    assert_same_rows(
        spark.read.parquet(target).groupBy("load_no").count(),
        [(0, 2), (1, len(FILES) - 1)],
    )


def test_ingestion_reports_file_deleted_after_listing(spark, tmp_path, monkeypatch):
    def list_then_delete_file(*args):
        listing_df = list_tree(*args)
        (tmp_path / "tree/_quay [7]/top.TXT").unlink()
        return listing_df

    write_files(tmp_path / "tree", FILES)
    monkeypatch.setattr(ingest, "list_tree", list_then_delete_file)
    assert (
        ingest_folders(spark, f"{tmp_path}/tree", f"{tmp_path}/table").count()
        == len(FILES) - 1
    )
    assert_same_rows(
        read_failed_files(spark, f"{tmp_path}/table"), [("_quay [7]", "top.TXT")]
    )


def read_without_spark(root, filters=(), **options):
    """Call the data source reader directly and return the (dataset, file_path) pairs of each partition."""
    reader = trees.TreeReader({"path": str(root), **options})
    reader.pushFilters(list(filters))
    task_rows = (
        [row for batch in reader.read(task) for row in batch.to_pylist()]
        for task in reader.partitions()
    )
    return [[(row["dataset"], row["file_path"]) for row in rows] for rows in task_rows]


@pytest.mark.parametrize(
    ("filters", "folders"),
    [
        (
            [
                EqualTo(("dataset",), "yard"),
                In(("top_folder",), ("Train", "gone", "..", None)),
            ],
            {"yard/Train"},
        ),
        (
            [StringStartsWith(("file_path",), "train/im")],
            {".", "yard", "_quay [7]", "yard/train", "yard/train/images"},
        ),
        ([EqualTo(("dataset",), "yard"), EqualTo(("dataset",), "_quay [7]")], set()),
    ],
)
def test_filters_prune_directory_listing(tmp_path, monkeypatch, filters, folders):
    def scandir_spy(path, real_scandir=os.scandir):
        entries = real_scandir(path)
        listed_dirs.add(os.path.relpath(path, tmp_path))
        return entries

    write_files(tmp_path, FILES)
    listed_dirs = set()
    monkeypatch.setattr(os, "scandir", scandir_spy)
    read_without_spark(tmp_path, filters)
    assert listed_dirs == folders


@pytest.mark.parametrize(
    "condition",
    [
        "dataset = 'yard' AND top_folder IN ('train', 'Train')",
        "top_folder = 'top.TXT'",
        "startswith(file_path, 'type/Bore') AND byte_count > 0",
    ],
)
def test_filters_are_pushed_down_to_data_source(spark, tmp_path, condition):
    write_files(tmp_path, FILES)
    expected = list_tree(spark, str(tmp_path)).filter(condition).toArrow()
    # The symlink target is too long for the OS to resolve, so any listing of this directory fails.
    (tmp_path / "yard/valid").mkdir()
    (tmp_path / "yard/valid/link").symlink_to("x" * 300)
    assert len(expected) > 0
    assert_same_rows(list_tree(spark, str(tmp_path), where=F.expr(condition)), expected)
    with pytest.raises(OSError, match="too long"):
        read_without_spark(tmp_path)


def test_skewed_directories_are_balanced_across_partitions(tmp_path):
    files = {
        ("yard", f"train/images/{'long name ' * 9}{n}.png"): b"" for n in range(2000)
    }
    files |= {("yard", f"type/kind {n}/deeper/x.png"): b"" for n in range(40)}
    write_files(tmp_path, files)
    partitions = read_without_spark(tmp_path, tasks="4", lane_bytes="8192")
    assert sorted(file for partition in partitions for file in partition) == sorted(
        files
    )
    assert len(partitions) == 4 and max(map(len, partitions)) < len(files) / 3


def test_unmounted_storage_lists_same_files(tmp_path, monkeypatch):
    write_files(tmp_path, FILES | {(".tallyframe", "ledger/part"): b""})
    monkeypatch.setattr(trees, "is_mounted", lambda uri: False)
    assert sorted(
        file for task in read_without_spark(tmp_path, tasks="3") for file in task
    ) == sorted(FILES)


def test_missing_root_raises(spark, tmp_path):
    with pytest.raises(Exception, match="There is no folder"):
        list_tree(spark, f"{tmp_path}/none")


def test_failed_task_leaves_no_partial_files(spark, tmp_path):
    write_files(tmp_path, {("yard", "0.png"): b"old"})
    bytes_expr = "IF(id < 10500, binary('new'), raise_error('disk full')) AS file_bytes"
    files_df = spark.range(11_000, numPartitions=1).selectExpr(
        "'yard' AS dataset", "id || '.png' AS file_path", bytes_expr
    )
    with pytest.raises(Exception, match="disk full"):
        write_tree(files_df, str(tmp_path))
    assert {path.name: path.read_bytes() for path in (tmp_path / "yard").iterdir()} == {
        "0.png": b"old"
    }
    assert list_tree(spark, str(tmp_path)).count() == 1


def list_paths(root, *filters):
    return sorted(
        file for task in read_without_spark(root, filters, tasks="2") for file in task
    )


def test_symlinks_are_followed_unless_cyclic_or_dangling(tmp_path):
    write_files(
        tmp_path,
        {
            ("tree", "yard/train/images/a.png"): b"a",
            ("elsewhere", "images/b.png"): b"b",
        },
    )
    links = {
        "valid": "elsewhere",
        "train/images/up": "tree/yard",
        "valid/back": "tree/yard",
        "gone.png": "nothing",
    }
    for name, target in (links | {"itself": "tree/yard/itself"}).items():
        (tmp_path / "tree/yard" / name).symlink_to(tmp_path / target)
    assert list_paths(tmp_path / "tree") == [
        ("yard", "train/images/a.png"),
        ("yard", "valid/images/b.png"),
    ]


# Synthetic Latin-1 file and dataset names.
NON_UTF8_FILES = {
    ("yard", os.fsdecode(b"train/caf\xe9.png")): b"1",
    (os.fsdecode(b"qu\xe4y"), "train/a.png"): b"2",
}
ESCAPED_PATHS = [("qu\\xe4y", "train/a.png"), ("yard", "train/caf\\xe9.png")]


def test_listing_escapes_non_utf8_names(tmp_path):
    write_files(tmp_path, NON_UTF8_FILES)
    assert (
        list_paths(tmp_path)
        == list_paths(tmp_path, EqualTo(("top_folder",), "train"))
        == ESCAPED_PATHS
    )


def test_ingestion_reports_non_utf8_paths_and_loads_valid_files(spark, tmp_path):
    write_files(tmp_path / "tree", FILES | NON_UTF8_FILES)
    assert ingest_folders(
        spark, f"{tmp_path}/tree", f"{tmp_path}/table"
    ).count() == len(FILES)
    assert_same_rows(read_failed_files(spark, f"{tmp_path}/table"), ESCAPED_PATHS)
