"""Tests for batch request and response processing against Python's json and base64 modules."""

import json
from base64 import b64decode
from datetime import UTC, datetime
from hashlib import sha256
from itertools import product

from tallyframe.functions.encoding import from_base64
from tallyframe.models.colour import ColourDetector
from tallyframe.operators.messages import process_requests
from tallyframe.plans import backlog
from tallyframe.queries import messages
from tallyframe.sources import topics
from tallyframe.sources.tables import Tables
from tests import by_hand
from tests.support import assert_same_rows


def test_parse_requests(spark, folder):
    expected = []
    for record in folder.records():
        verdict, image = by_hand.parse_request(record.msg_value)
        length = len(image) if isinstance(image, str) else None
        expected.append(
            (
                record.msg_partition,
                record.msg_offset,
                by_hand.request_id(record),
                verdict,
                length,
            )
        )
    assert_same_rows(messages.parse_requests(spark, folder.path), expected)


def test_rejected_records_are_quarantined_with_their_value(spark, odd, tmp_path):
    backlog.validate_requests(Tables(spark, odd.path)["count_requests"], str(tmp_path))
    verdicts = [
        (record.msg_value, by_hand.parse_request(record.msg_value)[0])
        for record in odd.records()
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/records/route=quarantine").select(
        "msg_value", "verdict"
    )
    assert_same_rows(quarantine_df, [row for row in verdicts if row[1] != "accepted"])


def test_extract_payloads(spark, folder):
    expected = []
    for record in folder.records():
        verdict, image = by_hand.parse_request(record.msg_value)
        content = by_hand.payload(image, strip_header=True)
        metadata = (
            (None, None)
            if content is None
            else (len(content), sha256(content).hexdigest())
        )
        if verdict == "accepted":
            expected.append(
                (
                    record.msg_partition,
                    record.msg_offset,
                    str(image).startswith("data:image"),
                    *metadata,
                )
            )
    assert_same_rows(messages.extract_payloads(spark, folder.path), expected)


def test_from_base64_matches_reference_on_short_strings(spark):
    texts = [
        "".join(chars) for length in range(9) for chars in product("Q= ", repeat=length)
    ] + ["QQ*=", "QQé=="]
    decoded_df = spark.createDataFrame(list(zip(texts)), "text string").select(
        "text", from_base64("text")
    )
    assert_same_rows(
        decoded_df,
        [(text, by_hand.payload(text, strip_header=False)) for text in texts],
    )


def test_backfill_responses(spark, folder):
    requests = {
        (r.msg_partition, r.msg_offset): r
        for r in folder.records()
        if by_hand.expected_response(r.msg_value)
    }
    for row in messages.backfill_responses(spark, folder.path).collect():
        record = requests.pop((row.msg_partition, row.msg_offset))
        body = json.loads(row.response)
        status, count, _ = by_hand.expected_response(record.msg_value)
        assert (row.request_id, row.status, row.total_pipe) == (
            by_hand.request_id(record),
            status,
            count,
        )
        if status == "success":
            payload = by_hand.payload(
                by_hand.parse_request(record.msg_value)[1], strip_header=False
            )
            assert by_hand.decode(
                b64decode(body.pop("out_image"), validate=True)
            ) == by_hand.decode(payload)
            assert body.pop("total_pipe") == count
        else:
            assert body.pop("error_message")
        assert body == {
            "request_id": row.request_id,
            "status": status,
            "processed_time": "2025-03-10 00:00:00",
        }
    assert not requests


def test_backfill_is_idempotent(spark, odd, tmp_path):
    def run_backfill():
        df = Tables(spark, odd.path)["count_requests"]
        return backlog.backfill_responses(
            df, str(tmp_path), ColourDetector(), messages.BACKFILL_TIMESTAMP
        ).collect()

    assert_same_rows(run_backfill(), run_backfill())
    assert {path.name for path in tmp_path.glob("responses/*/")} == {
        "status=success",
        "status=error",
    }


def test_responses_are_partitioned_by_status(spark, odd, tmp_path):
    responses_df = backlog.backfill_responses(
        Tables(spark, odd.path)["count_requests"], str(tmp_path), ColourDetector()
    )
    successes, errors = (
        backlog.read_responses(spark, str(tmp_path), status).collect()
        for status in ("success", "error")
    )
    assert successes and all(
        "error_message" not in json.loads(row.response) for row in successes
    )
    assert errors and all(
        "total_pipe" not in json.loads(row.response) for row in errors
    )
    assert_same_rows(successes + errors, responses_df)


def test_kafka_responses_are_keyed_by_request_id(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    rows = [
        (key, b'{"image": 1}', "in", 3, 9, datetime(2025, 3, 3, tzinfo=UTC))
        for key in (b"abc", None)
    ]
    records_df = topics.from_kafka_records(spark.createDataFrame(rows, schema))
    responses = topics.to_kafka_records(
        process_requests(records_df, ColourDetector())
    ).collect()
    assert {row.key: json.loads(row.value)["request_id"] for row in responses} == {
        "abc": "abc",
        "3-9": "3-9",
    }


def test_kafka_options_can_be_overridden():
    assert topics.Topic(
        "broker:9092", "in", {"startingOffsets": "earliest"}
    ).source_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "in",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
