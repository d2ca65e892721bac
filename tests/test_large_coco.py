"""Tests for distributed reads and writes of COCO files. All documents, including malformed ones, are synthetic."""

import json
import random

import pytest

from tallyframe.plans.annotations import merge_coco_exports
from tallyframe.queries import files_sql
from tallyframe.sources import large_files
from tallyframe.sources.coco import audit_coco
from tallyframe.sources.json_ranges import read_json_arrays
from tallyframe.sources.tables import SCHEMAS, Tables
from tests.support import assert_same_rows

DEEP_ARRAY = "[" * 1100 + '"]"' + "]" * 1100
ANNOTATION_FIELDS = '"image_id": 1, "category_id": 2, "bbox": [1, 2, 3, 4]'
NESTED_DOCUMENT = f"""{{"images": [{{"more": {DEEP_ARRAY}, "id": 1, "file_name": "ống[.png"}}],
    "annotations": [{{"more": {DEEP_ARRAY}, {ANNOTATION_FIELDS}}}, {DEEP_ARRAY}, {{{ANNOTATION_FIELDS}}}]}}"""


def create_coco_files_df(spark, directory, documents):
    """Write each document to its own file and return a ``coco_files`` DataFrame of the file URIs."""
    for coco_id, *_, text in documents:
        (directory / f"{coco_id}.json").write_bytes(
            text if isinstance(text, bytes) else text.encode()
        )
    rows = [(*row[:3], f"{directory}/{row[0]}.json") for row in documents]
    return spark.createDataFrame(
        rows, "coco_id long, dataset string, split_name string, file_uri string"
    )


def parse_expected_lists(content):
    try:
        document = json.loads(content.decode(), parse_constant=int)
    except ValueError:
        return None
    is_valid = isinstance(document, dict) and all(
        isinstance(document.get(key), list) for key in "ab"
    )
    return {key: document[key] for key in "ab"} if is_valid else None


def generate_mutated_documents():
    """Yield a document with every JSON construct, edge cases, and copies with up to two random byte edits."""
    original = r"""{"b": 1, "x": {"a": [0], "": {}}, "a": [1, "\\", {"k": ["]}\",:"]}, "\\\"ố\\\\", [], -2.5e3],
        "y": "\"a\": [", "z": [], "e": { }, "b" : [ true , null ] } """.encode()
    rng = random.Random(6)
    yield from [
        original,
        b"",
        b" ",
        b"{}",
        b"[]",
        b'"a"',
        original + original,
        b"[" + original + b"]",
        b"\xef\xbb\xbf" + original,
    ]
    yield from (
        b'{"a": [], "b": []%s}' % suffix
        for suffix in (b"", b",", b', "a": 5', b', "c": [1, "k": 2}', b"}{")
    )
    for _ in range(700):
        content = bytearray(original)
        for offset in rng.sample(range(len(original) - 2), rng.choice([1, 1, 2])):
            content[offset : offset + rng.randrange(2)] = bytes(
                rng.choices(b'[]{},:"\\ 1', k=rng.randrange(2))
            )
        yield bytes(content)


@pytest.mark.parametrize(
    ("range_bytes", "n_files"), [(1, 20), (23, 999), (1 << 20, 999)]
)
def test_read_json_arrays_matches_stdlib_for_any_range_size(
    spark, tmp_path, range_bytes, n_files
):
    contents = list(generate_mutated_documents())[:n_files]
    files_df = create_coco_files_df(
        spark, tmp_path, [(n, "", "", content) for n, content in enumerate(contents)]
    )
    arrays = read_json_arrays(
        files_df.withColumnRenamed("coco_id", "file_no"), ["a", "b"], range_bytes
    )
    actual = {row.file_no: {"a": [], "b": []} for row in arrays.usable.collect()}
    for row in arrays.elements.sort("place").collect():
        assert row.place == len(actual[row.file_no][row.key])
        actual[row.file_no][row.key].append(json.loads(row.text))
    assert actual == {
        n: expected
        for n, content in enumerate(contents)
        if (expected := parse_expected_lists(content))
    }


def test_audit_of_file_uris_matches_audit_of_inline_text(spark, odd, tmp_path):
    documents = [
        tuple(vars(row).values())
        for row in odd["coco_files"]
        if row.file_text is not None
    ]
    long_entry = json.dumps(
        {
            "images": [{"id": 1, "note": "\\" * 99_999, "file_name": "a"}],
            "annotations": [7, "{}"],
        }
    )
    documents += [
        (98, "yard", "train", long_entry.replace("7", f"{{{ANNOTATION_FIELDS}}}")),
        (99, "yard", "train", NESTED_DOCUMENT),
    ]
    expected_df = audit_coco(spark.createDataFrame(documents, SCHEMAS["coco_files"]))
    assert_same_rows(
        audit_coco(create_coco_files_df(spark, tmp_path, documents), range_bytes=501),
        expected_df,
    )


def test_deeply_nested_extra_key_does_not_drop_annotations(spark):
    audit_df = audit_coco(
        spark.createDataFrame(
            [(1, "yard", "train", NESTED_DOCUMENT)], SCHEMAS["coco_files"]
        )
    )
    expected = [
        (0, "ống[.png", None),
        (1, None, "unknown_image"),
        (2, "ống[.png", None),
    ]
    assert_same_rows(audit_df.select("ann_no", "file_name", "problem"), expected)


@pytest.mark.parametrize("mounted", [True, False])
def test_merged_files_are_valid_coco(spark, odd, tmp_path, monkeypatch, mounted):
    monkeypatch.setattr(large_files, "is_mounted", lambda uri: mounted)
    tables = Tables(spark, odd.path)
    merge_coco_exports(
        tables["coco_files"],
        tables["pipe_classes"],
        str(tmp_path),
        chunk_entries=7,
        block_bytes=256,
    )
    assert sorted(path.name for path in (tmp_path / "merged").iterdir()) == [
        "train.json",
        "valid.json",
    ]
    rows = []
    for split in ("train", "valid"):
        document = json.loads((tmp_path / f"merged/{split}.json").read_bytes())
        assert document["categories"] == [
            {"id": class_id, "name": name} for class_id, name in odd.kinds().items()
        ]
        for entries in (document["images"], document["annotations"]):
            assert [entry["id"] for entry in entries] == list(
                range(1, len(entries) + 1)
            )
        for ann_no, entry in enumerate(document["annotations"]):
            (x, y, w, h), image = (
                entry["bbox"],
                document["images"][entry["image_id"] - 1],
            )
            rows.append(
                (
                    split,
                    ann_no,
                    *image.values(),
                    *map(round, (x, y, x + w, y + h)),
                    entry["category_id"] + 1,
                )
            )
    assert_same_rows(rows, odd.sql(files_sql.MERGED_ANNOTATIONS_SQL))


def test_merge_overwrites_output_and_prevents_path_traversal(spark, odd, tmp_path):
    for n_copies in (3, 1):
        exports_df = spark.createDataFrame(
            [(n, "yard", "../a b", NESTED_DOCUMENT) for n in range(n_copies)],
            SCHEMAS["coco_files"],
        )
        merge_coco_exports(
            exports_df, Tables(spark, odd.path)["pipe_classes"], str(tmp_path)
        )
    (merged_path,) = (tmp_path / "merged").iterdir()
    assert len(json.loads(merged_path.read_bytes())["annotations"]) == 2
    assert (
        spark.read.parquet(f"{tmp_path}/annotations/usable=false").first().problem
        == "unknown_image"
    )
