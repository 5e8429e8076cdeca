"""Every plant's monthly graded protocol, kept current while exports arrive late and out of order.

One stream takes in all exports. A micro-batch first stores what has arrived:
severe (critical and emergency) readings, already graded, visits, defects and
photos. Then it joins all that was stored so far, whatever came first, and
writes those protocols anew, as a further issue, that have new findings or new
photos. A finding is a severe reading whose visit and defect have arrived.

The stream keeps no rows in state, so histories may exceed the executors'
memory. Each micro-batch reads what earlier ones stored; it therefore takes
all files that are there, and a stream that runs on should have a trigger
with an interval.

Under ``sink``, ``arrived/batch=<batch>`` is what a micro-batch stored. An
issue lies in ``protocols/plant_id=<id>/month=<first day>/issue=<batch>`` and
marks each finding that it adds or changes; ``issued`` counts what every issue
holds and is written after it, so readers see whole issues only. A batch that
is repeated after a stop replaces what it wrote before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograde.functions import grading
from thermograde.functions.text import equipment_class
from thermograde.functions.time import month_of
from thermograde.operators import readings
from thermograde.operators.common import in_plants, is_live, spread_join_by_sketch
from thermograde.plans.reports import GRADED_COLUMNS
from thermograde.session import path_exists
from thermograde.streaming.jobs import run_stream, stream_source

STREAMED = ("inspection", "inspection_step", "equipment_defect", "image")
PROTOCOL = ["plant_id", "month"]
ISSUED = (
    "plant_id long, month date, findings long, critical long, emergency long, equipment long, "
    "added long, changed long, issue long"
)
ALL_FILES = (1 << 31) - 1


def months_of(started_at: Column) -> Column:
    """The months whose protocol has a visit: a month's protocol ends with the midnight after its last day."""
    just_before = started_at - F.expr("INTERVAL '0.000001' SECOND")
    return F.array_distinct(F.array(month_of(started_at), month_of(just_before)))


def _arrivals(spark: SparkSession, tables, exports: dict[str, str]) -> DataFrame:
    """The stream of all exports: each row is a ``reading``, ``visit``, ``defect`` or ``photo``, the others are null."""
    source = {name: stream_source(spark, exports[name], name, ALL_FILES) for name in STREAMED}
    steps = source["inspection_step"].where(is_live() & F.col("inspection_id").isNotNull() & F.col("defect_id").isNotNull())
    steps = steps.drop("started_at", "is_deleted").withColumnRenamed("id", "step_id")
    graded = grading.add_grades(steps.join(readings.defect_types(tables), "defect_type_id"))
    severe = graded.where(F.col("criticality_numeric") <= 2).withColumnRenamed("sticker_type", "sticker_name")
    measured = [c for c in severe.columns if c in GRADED_COLUMNS]
    visits = source["inspection"].where(is_live()).withColumnRenamed("id", "inspection_id")
    defects = source["equipment_defect"].where(is_live()).withColumnRenamed("id", "defect_id")
    photos = readings.usable_images(tables.with_table("image", source["image"]))
    kinds = [
        severe.select(F.struct("inspection_id", "defect_id", *measured).alias("reading")),
        visits.select(F.struct("inspection_id", "equipment_id", "inspector_id", "started_at").alias("visit")),
        defects.select(F.struct("defect_id").alias("defect")),
        photos.select(F.struct("inspection_step_id", "image_type", "id").alias("photo")),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kinds)


def _first(arrived: DataFrame, kind: str, key: str) -> DataFrame:
    """The rows of one kind, once for each ``key``, with the micro-batch that brought them first."""
    rows = arrived.where(F.col(kind).isNotNull()).groupBy(F.col(f"{kind}.{key}").alias("key"))
    return rows.agg(F.min("batch").alias(f"{kind}_batch"), F.min_by(kind, "batch").alias("row")).select(f"{kind}_batch", "row.*")


def _findings(arrived: DataFrame, tables, batch_id: int) -> DataFrame:
    """All findings of all protocols, with ``change``: ADDED or CHANGED (by photos) in this micro-batch, or null."""
    severe = _first(arrived, "reading", "step_id").join(_first(arrived, "visit", "inspection_id"), "inspection_id")
    known = arrived.where(F.col("reading").isNotNull()).select("reading.defect_id")
    found = spread_join_by_sketch(severe, _first(arrived, "defect", "defect_id"), "defect_id", by="step_id", keys=known)
    found = in_plants(readings.with_equipment(found, tables), tables.plant.select(F.col("id").alias("plant_id")), tables=tables)

    photos = arrived.where(F.col("photo").isNotNull()).select("batch", "photo.*").repartition("inspection_step_id")
    photos = photos.groupBy("inspection_step_id", "image_type", "id").agg(F.min("batch").alias("batch"))
    shown = photos.where(F.col("image_type").isin("VISUAL", "THERMAL")).groupBy(F.col("inspection_step_id").alias("step_id"))
    found = found.join(readings.image_columns(photos), "step_id", "left")
    found = found.join(shown.agg(F.max("batch").alias("photo_batch")), "step_id", "left")

    added = F.greatest("reading_batch", "visit_batch", "defect_batch") == batch_id
    return readings.with_inspector_name(found, tables).select(
        F.explode(months_of(F.col("started_at"))).alias("month"),
        equipment_class(F.col("equipment_type_name")).alias("is_panel"),
        *[c for c in GRADED_COLUMNS if c != "is_panel"],
        "equipment_id",
        F.when(added, "ADDED").when(F.col("photo_batch") == batch_id, "CHANGED").alias("change"),
    )


def _issued(spark: SparkSession, sink: str) -> DataFrame:
    """What every issue holds; no rows before the first one."""
    path = f"{sink}/issued"
    return spark.read.schema(ISSUED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ISSUED)


def _latest(issued: DataFrame) -> DataFrame:
    """The latest issue of every protocol."""
    last = issued.groupBy(*PROTOCOL).agg(F.max_by(F.struct("*"), "issue").alias("last"))
    return last.select("last.*")


def _issue_writer(tables, sink: str):
    """foreachBatch function that stores what has arrived and issues the protocols which it changes."""

    def write(news: DataFrame, batch_id: int) -> None:
        news.write.mode("overwrite").parquet(f"{sink}/arrived/batch={batch_id}")
        schema = T.StructType([*news.schema.fields, T.StructField("batch", T.LongType())])
        arrived = tables.spark.read.schema(schema).parquet(f"{sink}/arrived").where(F.col("batch") <= batch_id)
        findings = _findings(arrived, tables, batch_id).persist()
        try:
            changed = findings.where(F.col("change").isNotNull()).select(*PROTOCOL).distinct()
            issue = findings.join(changed, PROTOCOL, "left_semi")
            parts = [*PROTOCOL, "issue"]
            writer = issue.withColumn("issue", F.lit(batch_id).cast("long")).hint("rebalance", *parts).write
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{sink}/protocols")
            count = lambda column, value: F.count_if(F.col(column) == value).alias(value.lower())
            issue.groupBy(*PROTOCOL).agg(
                F.count("*").alias("findings"), count("criticality", "CRITICAL"), count("criticality", "EMERGENCY"),
                F.count_distinct("equipment_id").alias("equipment"), count("change", "ADDED"), count("change", "CHANGED"),
            ).write.mode("overwrite").parquet(f"{sink}/issued/issue={batch_id}")
        finally:
            findings.unpersist()

    return write


def keep_protocols(spark: SparkSession, tables, exports: dict[str, str], sink: str, checkpoint: str,
                   available_now: bool = True):
    """Bring the protocols under ``sink`` up to date with all exports that have arrived, or keep doing so.

    ``exports`` names the folder or glob of each table in ``STREAMED``; the
    other tables are read from ``tables`` as they are. Called again with the
    same folders, it goes on where it stopped.
    """
    arrivals = _arrivals(spark, tables, exports).writeStream.option("checkpointLocation", checkpoint)
    return run_stream(arrivals.foreachBatch(_issue_writer(tables, sink.rstrip("/"))), available_now)


def current_protocols(spark: SparkSession, sink: str) -> DataFrame:
    """One row per plant and month with findings: how many, of which kind, and on how many pieces of equipment."""
    return _latest(_issued(spark, sink.rstrip("/"))).drop("added", "changed", "issue")
