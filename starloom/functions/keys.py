"""Surrogate keys and message ids.

Dimension keys are 63-bit hashes of the dimension name and the natural key,
so every loader computes the same key for the same natural key, whatever
batch it arrives in, without coordination or a global sequence. Loaders check
new keys against stored ones and hash a colliding one again.

Quarantine and landing ids pack the message's (topic, partition, offset)
above 2**62, which is injective and never meets the small serial ids of rows
written before. A topic's number is its place in ``schemas.TOPICS``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import TOPICS

KEY_SEPARATOR = "\u001f"
MESSAGE_ID_BASE = 1 << 62
OFFSET_BITS = 40
PARTITION_BITS = 13
MAX_TOPICS = 1 << 8


def natural_key_text(*cols: Column) -> Column:
    """Natural key columns joined with a unit separator (none may be NULL)."""
    return F.concat_ws(KEY_SEPARATOR, *cols) if len(cols) > 1 else cols[0]


def hash_of(dimension: Column, natural_key: Column) -> Column:
    """Stable non-negative 63-bit key of a natural key's text within a dimension."""
    h = F.xxhash64(dimension, natural_key)
    return F.when(h < 0, -(h + 1)).otherwise(h)


def hash_key(dimension: str, *cols: Column) -> Column:
    """Stable non-negative 63-bit key for a natural key of ``dimension``."""
    return hash_of(F.lit(dimension), natural_key_text(*cols))


def _packed_position(partition: Column, offset: Column) -> Column:
    """Partition and offset as one ordered long; fails the job, rather than mixing positions up, out of range."""
    in_range = partition.between(0, (1 << PARTITION_BITS) - 1) & offset.between(0, (1 << OFFSET_BITS) - 1)
    packed = partition.cast("long") * F.lit(1 << OFFSET_BITS) + offset
    return F.when(in_range, packed).otherwise(F.raise_error(F.lit("message position out of the id range")).cast("long"))


def message_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Unique bigint id for a message, derived from its position.

    Fails the job, rather than reusing an id, if the position is out of range
    or the topic is not in ``TOPICS``.
    """
    number = F.array_position(F.array(*map(F.lit, TOPICS[:MAX_TOPICS])), topic) - 1
    unknown = F.raise_error(F.concat(F.lit("topic without a number: "), F.coalesce(topic, F.lit("NULL")))).cast("long")
    base = F.when(number >= 0, number * F.lit(1 << (OFFSET_BITS + PARTITION_BITS)) + F.lit(MESSAGE_ID_BASE))
    return base.otherwise(unknown) + _packed_position(partition, offset)


def position_with_flag(partition: Column, offset: Column, flag: Column) -> Column:
    """A message's position and a boolean packed into one ordered long.

    Ordering follows (partition, offset), so ``min`` over it picks the first
    message, and its lowest bit carries ``flag`` (1 when true) along. Being a
    plain long, it lets Spark aggregate by hash instead of sorting structs.
    """
    return _packed_position(partition, offset) * 2 + F.when(flag, F.lit(1)).otherwise(F.lit(0))
