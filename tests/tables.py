"""Hand-built inspection tables for small tests.

Every row is made up for the tests. Tables not given are written empty, so
each test states only the rows it is about.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from thermograde import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def write_tables(spark, folder: str, **rows) -> str:
    """Write each table of the schema as ``<folder>/<name>.parquet`` from dicts of column values."""
    for name, schema in schemas.TABLES.items():
        given = rows.get(name, [])
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in given]
        spark.createDataFrame(tuples, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
