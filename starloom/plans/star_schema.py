"""Create the star tables if absent and add listed columns they lack."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starloom.schemas import STAR_SCHEMAS
from starloom.sources.tables import Warehouse


def _empty(wh: Warehouse, schema: T.StructType) -> DataFrame:
    return wh.spark.createDataFrame([], schema)


def ensure_table(wh: Warehouse, name: str, schema: T.StructType) -> list[tuple[str, str, bool]]:
    """Create ``name`` or add the columns of ``schema`` it lacks.

    Existing rows and columns are never rewritten: a missing table gets a
    schema-only file, and a table lacking columns gets one more schema-only
    file that carries them, so older files read them as NULL. Returns
    (column, type, added) in table order, added columns last.
    """
    if not wh.exists(name):
        wh.append(name, _empty(wh, schema), label="schema")
        return [(f.name, f.dataType.simpleString(), False) for f in schema.fields]
    present = wh.read_physical(name).schema
    names = set(present.fieldNames())
    missing = [f for f in schema.fields if f.name not in names]
    if missing:
        full = T.StructType(list(present.fields) + missing)
        part = wh.new_part(name, "schema")
        _empty(wh, full).write.parquet(part)
    cols = [(f.name, f.dataType.simpleString(), False) for f in present.fields]
    return cols + [(f.name, f.dataType.simpleString(), True) for f in missing]


def create_star_schema(wh: Warehouse, schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """Ensure every star table exists; report table_name, column_name, data_type, position."""
    rows = []
    for name, schema in (schemas or STAR_SCHEMAS).items():
        for pos, (col, dtype, _added) in enumerate(ensure_table(wh, name, schema), start=1):
            rows.append((name, col, dtype, pos))
    return wh.spark.createDataFrame(rows, "table_name string, column_name string, data_type string, position int")
