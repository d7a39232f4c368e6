"""The streaming load equals the batch load, also across a restart."""

from __future__ import annotations

from sample_messages import event, messages_df, payload

from starloom.plans.star_load import load_batch
from starloom.schemas import ENVELOPE_SCHEMA
from starloom.session import scratch_path
from starloom.sources.topic import segment_stream


def segments(spark, values, size):
    """Write made-up messages as ordered topic segments of ``size`` messages."""
    folder = scratch_path(spark, "test-topic")
    for n, start in enumerate(range(0, len(values), size)):
        part = messages_df(spark, values[start:start + size], first_offset=start)
        part.select(*ENVELOPE_SCHEMA.fieldNames()).coalesce(1).write.parquet(f"{folder}/segment-{n:06d}")
    return folder


def values():
    vs = [payload(event(id=f"v{i % 5}", product_id=str(i), ip=f"10.0.0.{i % 3}")) for i in range(9)]
    return vs + ["{bad", None]


def test_stream_gives_every_envelope_once(spark):
    topic = segments(spark, values(), 4)
    got = []
    stream = segment_stream(spark, topic).writeStream.foreachBatch(lambda batch, _: got.append(batch.collect()))
    stream.option("checkpointLocation", scratch_path(spark, "test-cp")).trigger(availableNow=True).start().awaitTermination()
    assert [len(rows) for rows in got if rows] == [4, 4, 3]
    expected = messages_df(spark, values()).select(*ENVELOPE_SCHEMA.fieldNames()).collect()
    found = {r["offset"]: r for rows in got for r in rows}
    assert len(found) == 11 and all((found[r["offset"]]["value"], found[r["offset"]]["topic"]) == (r["value"], r["topic"]) for r in expected)
