"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept, and the folder of tables; all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import jobs
from starloom.llm.storage import materialize
from starloom.sources.tables import read_table

STAGES = [
    ("quality rules", jobs.keep_good_documents),
    ("line dedup", jobs.drop_repeated_lines),
    ("n-gram Jaccard join", jobs.keep_one_of_each_class),
    ("source mixing", jobs.mix_documents),
    ("byte-level BPE", jobs.encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
