"""Tests for valid but extreme JSON inputs. All messages and documents are synthetic."""

import json
import random
from base64 import b64encode

import pytest

from tallyframe.operators.messages import parse_requests
from tallyframe.queries import counting, files, messages, streams
from tests import by_hand, made_up
from tests.support import Folder, assert_same_rows

IMAGE_BYTES = made_up.bmp(
    by_hand.make_grid(
        40, 40, lambda x, y: (0, 0, 255) if 8 < x < 30 and 8 < y < 30 else (0, 0, 0)
    )
)
VALID_IMAGE_JSON = json.dumps(b64encode(IMAGE_BYTES).decode())
DEEP_ARRAY = "[" * 5000 + "]" * 5000


def build_edge_case_requests() -> list[tuple[str, str | None]]:
    """Return (request JSON, expected failure cause) pairs. The cause is None for valid requests."""
    # BMP allows trailing bytes after the pixel data, so padding keeps this large payload quick to decode.
    large_payload = b64encode(IMAGE_BYTES + bytes(15_100_000)).decode()
    return [
        (f'{{"image": "{large_payload}"}}', None),
        (f'{{"deep": {DEEP_ARRAY}, "image": {VALID_IMAGE_JSON}}}', None),
        (f'{{"number": {"7" * 1100}, "image": {VALID_IMAGE_JSON}}}', None),
        (f'{{"{"k" * 60_000}": 1, "image": {VALID_IMAGE_JSON}}}', None),
        (
            f'{{"image": 1, "\\u0069mag\\u0065" : {VALID_IMAGE_JSON}, "a\\"image": 2, "inner": {{"image": 3}}}}',
            None,
        ),
        (f'{{"image": {VALID_IMAGE_JSON}, "image": {{"a": 1, "a": 2}}}}', "not_string"),
        (f'{{"image": {VALID_IMAGE_JSON}, "i\\u006Dage": {DEEP_ARRAY}}}', "not_string"),
    ]


@pytest.fixture(scope="module")
def unusual(tmp_path_factory):
    requests = build_edge_case_requests()
    records = [
        (offset, 0, None, made_up.START_TIME, text.encode())
        for offset, (text, _) in enumerate(requests)
    ]
    return Folder.of(tmp_path_factory.mktemp("unusual"), {"count_requests": records}), [
        cause for _, cause in requests
    ]


@pytest.mark.parametrize(
    ("query", "worked"),
    [
        (messages.parse_requests, "image_chars > 0"),
        (messages.extract_payloads, "byte_count > 0"),
        (messages.backfill_responses, "total_pipe = 1"),
        (counting.count_objects, "total_pipe > 0"),
        (streams.count_stream, "total_pipe = 1"),
        (streams.stream_upsert_responses, "total_pipe = 1"),
    ],
)
def test_every_valid_request_succeeds(spark, unusual, query, worked):
    tables, causes = unusual
    actual_df = query(spark, tables.path).selectExpr(
        "msg_offset", f"({worked}) IS TRUE"
    )
    assert_same_rows(
        actual_df, [(offset, cause is None) for offset, cause in enumerate(causes)]
    )


def test_edge_case_requests_are_routed_and_aggregated(spark, unusual):
    tables, causes = unusual
    failures_df = streams.isolate_failures(spark, tables.path).select(
        "msg_offset", "cause"
    )
    assert_same_rows(
        failures_df, [(offset, cause) for offset, cause in enumerate(causes) if cause]
    )
    assert_same_rows(
        streams.stream_hourly_totals(spark, tables.path).drop("hour_start"),
        [(7, 0, 5, 2, 5)],
    )


def test_verdicts_match_python_reference_on_fuzzed_json(spark):
    rng = random.Random(0)
    tokens = [
        *'{}[],:" \\1',
        '"image"',
        '"image":',
        '"seal":',
        '"x"',
        "null",
        "01",
        "\t",
        "NaN",
    ]
    fragments = ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(6000)]
    texts = [
        *fragments,
        *(f'{{"image":{fragment}}}' for fragment in fragments),
        f'{{"{"k" * 60_000}\\x": 1, "image": ""}}',
    ]
    rows = [(offset, 0, None, text.encode()) for offset, text in enumerate(texts)]
    records_df = spark.createDataFrame(
        rows, "msg_offset long, msg_partition int, msg_key string, msg_value binary"
    )
    parsed = [(offset, *by_hand.parse_request(value)) for offset, _, _, value in rows]
    expected = [
        (offset, verdict, image if isinstance(image, str) else None)
        for offset, verdict, image in parsed
    ]
    assert_same_rows(
        parse_requests(records_df).select("msg_offset", "verdict", "image_text"),
        expected,
    )


def test_coco_entries_with_invalid_types_are_rejected(spark, tmp_path):
    def make_annotation(image_id):
        return {
            "image_id": image_id,
            "category_id": 1,
            "bbox": [1, 2, 3, 4],
            "tags": ['a": "b', "c"],
        }

    images = [
        {"id": 1, "file_name": '{"a": ["b"]}'},
        {"id": 2, "file_name": {"a": 1}},
        {"id": 3, "file_name": 5},
    ]
    images.append(json.dumps({"id": 4, "file_name": "text.png"}))
    annotations = [
        *map(make_annotation, (1, 2, 3, 4)),
        json.dumps(make_annotation(1)),
        [make_annotation(1)],
        7,
    ]
    document = json.dumps(
        {"info": "x" * 20_000_001, "images": images, "annotations": annotations}
    )
    tables = Folder.of(tmp_path, {"coco_files": [(1, "yard", "train", document)]})
    assert_same_rows(
        files.read_coco(spark, tables.path).select("ann_no", "file_name"),
        [(0, '{"a": ["b"]}')],
    )
    problems_df = files.coco_problems(spark, tables.path).select("ann_no", "problem")
    assert_same_rows(problems_df, [(ann_no, "unknown_image") for ann_no in range(1, 7)])
