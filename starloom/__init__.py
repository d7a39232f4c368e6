"""starloom: a Spark-native loader for product-view clickstreams.

JSON product-view events arrive on a message topic. starloom parses and
classifies them, quarantines the bad ones, enriches the rest with device,
referrer, location and time attributes, and loads an insert-only star schema
so that replays change nothing. Around the load it runs declarative quality
checks, flow and freshness monitors, a raw landing job and a retention job.

Everything is expressed with DataFrame, Spark SQL and Structured Streaming
operators; the only Python on the row path is a vectorised JSON validator
used by the raw landing job.
"""

__all__ = ["schemas"]
