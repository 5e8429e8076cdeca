"""Curated tables: exports merged into one row per id, safe to rerun.

An export is read with its declared schema, copies are collapsed, and the
rows are upserted into a table that Spark partitions by month: a known id is
replaced where it is, a new id is added. All rows of the months that an
export touches are prepared first, and Spark then replaces these partitions.
A merge that stops before leaves the table as it was; one that stops while
partitions are replaced is completed by running it again, which changes
nothing otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograde import schemas
from thermograde.operators import readings
from thermograde.operators.insight import REFERENCES
from thermograde.session import path_exists, write_once
from thermograde.sources import Tables

MONTH = "month"

# Every table comes after those it refers to.
LOAD_ORDER = [
    "plant", "facility", "inspector", "defect_type", "equipment", "control_point", "inspection", "equipment_defect",
    "inspection_step", "image", "sticker_installation", "work_log",
]


def read_curated(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """A curated table with its partition column ``month``; empty before the first merge."""
    schema = T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path)


def merge_export(spark: SparkSession, export: DataFrame, table_path: str, time_col: str, key: str = "id") -> DataFrame:
    """Upsert ``export`` into the curated table at ``table_path``; return the table.

    A row stays in the partition of the month in which it was first known,
    also when a later export gives it another time, so that no partition
    keeps an old row.
    """
    current = read_curated(spark, table_path, export.schema)
    first_month = F.coalesce(MONTH, F.date_format(time_col, "yyyy-MM"), F.lit("none"))
    incoming = export.dropDuplicates([key]).join(current.select(key, MONTH), key, "left").withColumn(MONTH, first_month)
    incoming = write_once(incoming.select(*export.columns, MONTH), "incoming")
    # One row for each calendar month.
    touched = [row[0] for row in incoming.select(MONTH).distinct().collect()]
    kept = current.where(F.col(MONTH).isin(touched)).join(incoming.select(key), key, "left_anti")
    _replace_months(write_once(kept.select(*incoming.columns).union(incoming), "merged"), table_path)
    return read_curated(spark, table_path, export.schema).select(*export.columns)


def _replace_months(rows: DataFrame, table_path: str) -> None:
    """Replace the partitions that ``rows`` has, and no others."""
    # One task writes a month or a part of it, not a bit of every month.
    writer = rows.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(MONTH).parquet(table_path)


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[table]).parquet(path)


def merge_steps(spark: SparkSession, export_path: str, table_path: str) -> DataFrame:
    """Merge a reading export into the curated step table (one row per step id)."""
    out = merge_export(spark, read_export(spark, export_path, "inspection_step"), table_path, "started_at")
    return out.select(*schemas.INSPECTION_STEP.fieldNames())


def merge_installations(spark: SparkSession, export_path: str, table_path: str) -> DataFrame:
    """Merge a sticker installation export into the curated table (one row per installation id)."""
    out = merge_export(spark, read_export(spark, export_path, "sticker_installation"), table_path, "installed_at")
    return out.select(*schemas.STICKER_INSTALLATION.fieldNames())


def _reaching_rows(nodes: DataFrame) -> DataFrame:
    """Ids of the nodes (``id``, ``next``, ``bad``) from which following ``next`` meets no bad and no missing node.

    Every round doubles the number of steps that are followed, so that long
    chains and circles end after a few rounds.
    """
    nodes = write_once(nodes, "chain")
    for _ in range(nodes.count().bit_length()):
        going = nodes.where("next is not null and not bad")
        if going.isEmpty():
            break
        ahead = nodes.select(F.col("id").alias("next"), F.col("next").alias("beyond"), F.col("bad").alias("bad_ahead"))
        # A missing node has no row ahead.
        moved = going.join(ahead, "next", "left").select("id", F.col("beyond").alias("next"), F.coalesce("bad_ahead", F.lit(True)).alias("bad"))
        nodes = write_once(nodes.where("next is null or bad").union(moved), "chain")
    return nodes.where("not bad").select("id")


def _check_reference(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Add ``column`` to ``failed_references`` where its value is none of the ``known`` ids."""
    found = known.select(F.col("id").alias("_id"), F.lit(True).alias("_found"))
    fails = F.col(column).isNotNull() & F.col("_found").isNull()
    failed = F.when(fails, F.array_append("failed_references", F.lit(column))).otherwise(F.col("failed_references"))
    return rows.join(found, F.col(column) == F.col("_id"), "left").withColumn("failed_references", failed).drop("_id", "_found")


def load_exports(tables: Tables, folder: str) -> DataFrame:
    """Load all exports as one consistent set of tables and account for every row.

    Rows that refer to a missing or quarantined row go to
    ``quarantine/<table>`` with the references that failed. The account of a
    load is appended to the table ``loads`` once all of it is written, which
    makes the set visible as a whole (:func:`read_load`). Returns
    ``table_name``, ``rows_read``, ``copies``, ``quarantined`` and ``loaded``.
    """
    spark, folder = tables.spark, folder.rstrip("/")
    run = f"load-{uuid.uuid4().hex}"
    report = []
    for name in LOAD_ORDER:
        references = [(r.partition(".")[2], target) for r, target in REFERENCES if r.partition(".")[0] == name]
        rows = tables.table(name).dropDuplicates(["id"]).withColumn("failed_references", F.array().cast("array<string>"))
        load = Tables(spark, f"{folder}/{run}")
        for column, target in references:
            if target != name:
                rows = _check_reference(rows, column, load.table(target))
        rows = write_once(rows, name)
        for column in [c for c, target in references if target == name]:
            nodes = rows.select("id", F.col(column).alias("next"), (F.size("failed_references") > 0).alias("bad"))
            rows = write_once(_check_reference(rows, column, _reaching_rows(nodes)), name)
        good = F.size("failed_references") == 0
        rows.where(good).drop("failed_references").write.parquet(f"{folder}/{run}/{name}.parquet")
        rows.where(~good).write.parquet(f"{folder}/{run}/quarantine/{name}")
        read = tables.table(name).count()
        distinct, loaded = rows.agg(F.count("*"), F.count_if(good)).first()
        report.append((name, read, read - distinct, distinct - loaded, loaded))
    account = spark.createDataFrame(report, "table_name string, rows_read long, copies long, quarantined long, loaded long")
    finished = account.coalesce(1).withColumns({"load": F.lit(run), "loaded_at": F.current_timestamp()})
    finished.write.mode("append").parquet(f"{folder}/loads")
    return account


def read_load(spark: SparkSession, folder: str) -> Tables:
    """The tables of the latest complete load."""
    folder = folder.rstrip("/")
    latest = spark.read.parquet(f"{folder}/loads").agg(F.max_by("load", "loaded_at")).first()[0]
    return Tables(spark, f"{folder}/{latest}")


def consolidate_defects(tables: Tables, folder: str) -> DataFrame:
    """Merge open defects of one unit into the oldest one, and move their readings to it.

    Writes ``equipment_defect.parquet``, with merged defects marked deleted,
    and ``inspection_step.parquet`` to ``folder``. Returns the merged defects.
    """
    folder, unit = folder.rstrip("/"), ["equipment_id", "unit_name"]
    times = tables.equipment_defect.select(F.col("id").alias("defect_id"), "detected_at")
    found = write_once(readings.duplicate_defects(tables).join(times, "defect_id"), "duplicates")
    oldest = found.groupBy(*unit).agg(F.min(F.struct("detected_at", "defect_id")).alias("oldest"))
    merged = found.join(oldest, unit).select("defect_id", F.col("oldest.defect_id").alias("kept_defect_id"), *unit)
    merged = write_once(merged.where("defect_id <> kept_defect_id"), "merged")
    moves = merged.select("defect_id", "kept_defect_id")

    defects = tables.equipment_defect
    marked = defects.join(moves.withColumnRenamed("defect_id", "id"), "id", "left").withColumn(
        "is_deleted", F.col("is_deleted") | F.col("kept_defect_id").isNotNull()
    )
    marked.select(*defects.columns).write.parquet(f"{folder}/equipment_defect.parquet")
    steps = tables.inspection_step
    moved = steps.join(moves, "defect_id", "left").withColumn("defect_id", F.coalesce("kept_defect_id", "defect_id"))
    moved.select(*steps.columns).write.parquet(f"{folder}/inspection_step.parquet")

    counts = steps.join(moves, "defect_id", "left_semi").groupBy("defect_id").agg(F.count_distinct("id").alias("readings_moved"))
    return merged.join(counts, "defect_id", "left").fillna(0, ["readings_moved"])
