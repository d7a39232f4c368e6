"""The product-view topic as a batch or a stream of message envelopes.

In production the topic is read from Kafka. Where no broker is reachable, the
same envelope columns can be streamed from a folder of parquet segment files
(each holding a contiguous offset range of one partition, at most the
per-batch cap in rows); ``maxFilesPerTrigger=1`` then gives the same
per-micro-batch cap that ``maxOffsetsPerTrigger`` gives on Kafka.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import ENVELOPE_SCHEMA, TOPIC

MAX_PER_BATCH = 10_000


def spread(messages: DataFrame) -> DataFrame:
    """Spread messages over all cores when the source gives fewer partitions.

    Parsing dominates the load, so a source with fewer partitions than the
    cluster has cores (a few Kafka partitions, one large file) is
    redistributed round-robin once, before parsing. A source that already
    yields enough partitions (a large table, many files) is left as it is,
    with no shuffle.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        return messages.repartition(cores)
    return messages


def kafka_options(
    bootstrap_servers: str,
    topic: str = TOPIC,
    max_offsets_per_trigger: int = MAX_PER_BATCH,
    fail_on_data_loss: bool = True,
    security: dict[str, str] | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` from the earliest offset.

    ``min_partitions`` splits a few large topic partitions into more Spark
    partitions as they are read, without a shuffle.

    ``security`` holds ``kafka.security.protocol``, ``kafka.sasl.*`` and the
    like, supplied by the deployment rather than written here.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if min_partitions is not None:
        opts["minPartitions"] = str(min_partitions)
    opts.update(security or {})
    return opts


def kafka_batch_options(options: dict[str, str], since: datetime | None, until: datetime) -> dict[str, str]:
    """``kafka_options`` for one batch read from the first message at or after ``since`` to the first at or after ``until``."""
    millis = lambda at: str(int(at.replace(tzinfo=timezone.utc).timestamp() * 1000))
    ends = {"endingTimestamp": millis(until)}
    if since is not None:
        ends |= {"startingTimestamp": millis(since), "startingOffsetsByTimestampStrategy": "latest"}
    return {k: v for k, v in options.items() if k != "maxOffsetsPerTrigger"} | ends


def kafka_batch(spark: SparkSession, options: dict[str, str], since: datetime | None, until: datetime) -> DataFrame:
    """The topic's messages between two UTC times as a batch, for ``plans.hourly_landing``."""
    df = spark.read.format("kafka").options(**kafka_batch_options(options, since, until)).load()
    return df.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The topic from Kafka, with the envelope's timestamp made zoneless."""
    df = spark.readStream.format("kafka").options(**options).load()
    return df.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))


def segment_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The topic from a folder of parquet segments, oldest segment first."""
    return (
        spark.readStream.schema(ENVELOPE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )

