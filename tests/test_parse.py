"""Parsing and classification of message payloads."""

from __future__ import annotations

import pytest
from sample_messages import event, messages_df, payload

from starloom.operators.parse import parse_messages
from starloom.schemas import EMPTY_PAYLOAD, MALFORMED_JSON, MISSING_ID, SCHEMA_MISMATCH

# Payloads with the class each must get; NULL means a valid event.
CASES = [
    (None, EMPTY_PAYLOAD),
    ("", EMPTY_PAYLOAD),
    ("   ", EMPTY_PAYLOAD),
    ("\t\r\n", EMPTY_PAYLOAD),
    ("{bad", MALFORMED_JSON),
    ('{"id":"a","time', MALFORMED_JSON),
    ('﻿{"id":"a"}', MALFORMED_JSON),
    ("NaN", MALFORMED_JSON),
    ("null", SCHEMA_MISMATCH),
    ("123", SCHEMA_MISMATCH),
    ("[]", SCHEMA_MISMATCH),
    ('[{"id":"a"}]', SCHEMA_MISMATCH),
    ('"text"', SCHEMA_MISMATCH),
    ('{"id":"a","time_stamp":"1"}', SCHEMA_MISMATCH),
    ('{"id":"a","option":""}', SCHEMA_MISMATCH),
    ('{"id":"a","show_recommendation":"yes"}', SCHEMA_MISMATCH),
    ('{"id":"a","time_stamp":1.5}', SCHEMA_MISMATCH),
    ("{}", MISSING_ID),
    ('{"id":null}', MISSING_ID),
    ('{"ID":"x"}', MISSING_ID),
    ('{"id":7,"extra":1}', None),
    ("{'id':'a'}", None),
    ('{"id":"a"} junk', None),
    ('{"id":"a","id":"b"}', None),
    ('{"id":"a","option":[]}', None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = parse_messages(messages_df(spark, [v for v, _ in CASES]))
    return {r["offset"]: r for r in df.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_error_class(parsed, i):
    assert parsed[i]["error_class"] == CASES[i][1], CASES[i][0]


def test_lenient_reading(parsed):
    by_payload = {CASES[i][0]: parsed[i] for i in range(len(CASES))}
    assert by_payload['{"id":7,"extra":1}']["id"] == "7"
    assert by_payload['{"id":"a","id":"b"}']["id"] == "b"
    assert by_payload["{'id':'a'}"]["id"] == "a"
    assert by_payload['{"id":"a","option":[]}']["option"] == []
    kept = by_payload['{"id":"a","time_stamp":"1"}']
    assert kept["id"] == "a" and kept["time_stamp"] is None and kept["corrupt"] is True


def test_corrupt_flag(parsed):
    by_payload = {CASES[i][0]: parsed[i] for i in range(len(CASES))}
    assert by_payload[None]["corrupt"] is False
    assert by_payload[""]["corrupt"] is False
    assert by_payload["{bad"]["corrupt"] is True
    assert by_payload["123"]["corrupt"] is True and by_payload["123"]["id"] is None
    assert by_payload["{}"]["corrupt"] is False


def test_full_event_fields(spark):
    ev = event(option=[{"option_id": "3", "value_id": "9"}])
    row = parse_messages(messages_df(spark, [payload(ev)])).first()
    assert row["error_class"] is None
    for name, value in ev.items():
        assert row[name] == value, name


def test_invalid_utf8_is_replaced(spark):
    row = parse_messages(messages_df(spark, [b'{"id":"a\xffb"}'])).first()
    assert row["payload"] == '{"id":"a�b"}'
    assert row["id"] == "a�b"
    assert row["error_class"] is None


def test_every_message_classified_once(spark, data_dir):
    from starloom.sources.tables import read_table

    msgs = read_table(spark, f"{data_dir}/sf0.001", "product_view_messages")
    parsed = parse_messages(msgs)
    assert parsed.count() == msgs.count()
    assert parsed.select("topic", "partition", "offset").distinct().count() == msgs.count()


def test_keep_mismatched_fields(spark):
    values = ['{"id":"a","time_stamp":"1"}', '{"time_stamp":"1"}', "123", "{bad"]
    rows = parse_messages(messages_df(spark, values), on_mismatch="keep").orderBy("offset").collect()
    assert [r["error_class"] for r in rows] == [None, MISSING_ID, SCHEMA_MISMATCH, MALFORMED_JSON]
    assert rows[0]["id"] == "a" and rows[0]["time_stamp"] is None
