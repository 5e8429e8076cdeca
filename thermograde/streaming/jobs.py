"""The streaming jobs: continuous grading, critical alerts, daily work and duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograde import schemas
from thermograde.functions import grading
from thermograde.operators.common import is_live

BATCH = "batch_id"
# Export files that one micro-batch takes at most.
FILES_PER_BATCH = 1000
GRADES = ["criticality_numeric", "criticality", "t_over_max_excess"]
# What grading needs of a step.
MEASURED = [
    "defect_type_id", "t_observed", "t_environment", "t_similar_unit", "measured_current", "nominal_current", "t_sticker",
]


def stream_source(spark: SparkSession, path: str, table: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream of export files of ``table`` at ``path`` (a folder or a glob), oldest first."""
    return (
        spark.readStream.schema(schemas.TABLES[table])
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", False)
        .parquet(path)
    )


def run_stream(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_writer(sink: str):
    """foreachBatch function writing each micro-batch under ``sink/batch_id=<id>`` (replays overwrite)."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/{BATCH}={batch_id}")

    return write


def _graded(steps: DataFrame, tables) -> DataFrame:
    """Grade live steps of any visit, arrived or not.

    A step whose defect type isn't in its table yet has no grade; its
    ``waiting`` holds what is needed to grade it when the result is read.
    """
    types = tables.broadcast_if_small(
        tables.defect_type.select(F.col("id").alias("defect_type_id"), "t_max", "t_excess", F.lit(True).alias("known")),
        "defect_type",
    )
    joined = steps.where(F.col("defect_type_id").isNotNull()).join(types, "defect_type_id", "left")
    graded = grading.add_grades(joined.withColumn("waiting", F.when(F.col("known").isNull(), F.struct(*MEASURED))))
    return graded.withColumns({c: F.when(F.col("known"), F.col(c)) for c in GRADES})


def _with_late_grades(landed: DataFrame, tables) -> DataFrame:
    """Landed rows with the grades of those whose defect type has arrived since; rows still without one are left out."""
    types = tables.defect_type.select(F.col("id").alias("defect_type_id"), "t_max", "t_excess")
    late = landed.where(F.col("waiting").isNotNull()).drop(*GRADES).select("*", "waiting.*").join(types, "defect_type_id")
    columns = [c for c in landed.columns if c != "waiting"]
    late = grading.add_grades(late).select(columns)
    return landed.where(F.col("waiting").isNull()).select(columns).unionByName(late)


def _live_steps(spark: SparkSession, source: str) -> DataFrame:
    return stream_source(spark, source, "inspection_step").where(is_live() & F.col("inspection_id").isNotNull())


def _of_live_visits(landed: DataFrame, tables) -> DataFrame:
    """Landed readings whose visit has arrived in ``tables`` and is live."""
    live_visits = tables.inspection.where(is_live()).select(F.col("id").alias("inspection_id"))
    return landed.join(live_visits, "inspection_id", "left_semi")


# ---------------------------------------------------------------- grading


def stream_reading_grades(spark: SparkSession, tables, source: str, sink: str, checkpoint: str,
                          available_now: bool = True):
    """Grade step exports as they arrive; each live step id is appended to ``sink`` once.

    Copies and late repeats are removed by exact de-duplication on the step
    id (its state lives in the checkpoint), before the stream meets the
    defect types. Visits, and defect types that arrive later, are joined when
    the result is read, so readings may come long before both.
    """
    graded = _graded(_live_steps(spark, source).dropDuplicates(["id"]), tables).select(
        F.col("id").alias("step_id"), "inspection_id", *GRADES, "waiting"
    )
    writer = graded.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return run_stream(writer.option("path", sink), available_now)


def read_reading_grades(spark: SparkSession, tables, sink: str) -> DataFrame:
    """The landed grades of all readings whose visit is live in ``tables``."""
    return _with_late_grades(_of_live_visits(spark.read.parquet(sink), tables), tables).drop("inspection_id")


# ---------------------------------------------------------------- alerts


def stream_critical_alerts(spark: SparkSession, tables, source: str, sink: str, checkpoint: str,
                           available_now: bool = True):
    """Keep, per defect and visit, the earliest critical reading; log it when it appears or moves earlier.

    The running minimum and the time at which it arrived are streaming state:
    a micro-batch logs a reading only if it came with that batch. Which
    visits are live is looked up when the alerts are read, so readings may
    come long before their visit. Every reading whose defect type is still
    unknown is logged, and graded when the alerts are read.
    """
    steps = _live_steps(spark, source).where(F.col("defect_id").isNotNull())
    graded = _graded(steps, tables).where((F.col("criticality_numeric") == 1) | F.col("waiting").isNotNull())
    # The current time is the same for all rows of a micro-batch, also when it is repeated after a stop.
    reading = F.struct(F.col("started_at").alias("read_at"), F.col("id").alias("step_id"), *GRADES, "arrived_at")
    # Only readings that wait for their type have a key of their own here.
    alone = F.when(F.col("waiting").isNotNull(), F.col("id")).alias("waiting_id")
    first = graded.withColumn("arrived_at", F.current_timestamp()).groupBy("defect_id", "inspection_id", alone, "waiting").agg(
        F.min(reading).alias("a"), F.max("arrived_at").alias("updated_at")
    )
    news = first.where("a.arrived_at = updated_at").select(
        "defect_id", "inspection_id", "a.read_at", "a.step_id", *[f"a.{c}" for c in GRADES], "waiting"
    )
    writer = news.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(sink))
    return run_stream(writer, available_now)


def read_critical_alerts(spark: SparkSession, tables, sink: str) -> DataFrame:
    """The current alert per defect: its earliest critical reading logged for a visit that is live in ``tables``."""
    log = _with_late_grades(_of_live_visits(spark.read.parquet(sink), tables), tables).where("criticality_numeric = 1")
    best = log.groupBy("defect_id").agg(F.min(F.struct("read_at", "step_id", "t_over_max_excess")).alias("a"))
    return best.select("defect_id", "a.step_id", "a.read_at", "a.t_over_max_excess")


# ---------------------------------------------------------------- daily work


def stream_daily_work(spark: SparkSession, inspection_source: str, step_source: str, sink: str, checkpoint: str,
                      available_now: bool = True):
    """Keep visits and the number of distinct live readings of every inspection up to date.

    Two queries: one lands the visits, the other counts readings per
    inspection id, whether or not the visit has arrived. They meet when the
    result is read, so readings may come long before or after their visit.
    """
    base, saved = sink.rstrip("/"), checkpoint.rstrip("/")
    visits = stream_source(spark, inspection_source, "inspection").select(
        F.col("id").alias("inspection_id"),
        F.to_date("started_at").alias("day"),
        "inspector_id",
        (is_live() & (F.col("status") == F.lit("COMPLETED"))).alias("qualifies"),
    )
    landed = visits.writeStream.option("checkpointLocation", f"{saved}/visits").foreachBatch(_batch_writer(f"{base}/visits"))
    steps = stream_source(spark, step_source, "inspection_step").where(is_live()).select("id", "inspection_id")
    counts = steps.dropDuplicates(["id"]).groupBy("inspection_id").agg(F.count("*").alias("readings"))
    counted = counts.writeStream.outputMode("update").option("checkpointLocation", f"{saved}/readings").foreachBatch(
        _batch_writer(f"{base}/readings")
    )
    return run_stream(landed, available_now), run_stream(counted, available_now)


def _latest(log: DataFrame, *columns: str) -> DataFrame:
    """Per inspection, the values that its latest micro-batch wrote."""
    last = log.groupBy("inspection_id").agg(F.max(F.struct(F.col(BATCH), *columns)).alias("s"))
    return last.select("inspection_id", *[f"s.{c}" for c in columns])


def read_daily_work(spark: SparkSession, sink: str) -> DataFrame:
    """(day, inspector_id, inspections, readings) of completed visits, from all that has arrived."""
    base = sink.rstrip("/")
    visits = _latest(spark.read.parquet(f"{base}/visits"), "day", "inspector_id", "qualifies").where("qualifies")
    readings = _latest(spark.read.parquet(f"{base}/readings"), "readings")
    return visits.join(readings, "inspection_id", "left").groupBy("day", "inspector_id").agg(
        F.count("*").alias("inspections"), F.coalesce(F.sum("readings"), F.lit(0)).cast("bigint").alias("readings")
    )


# ---------------------------------------------------------------- duplicate groups


def stream_duplicate_defects(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             available_now: bool = True):
    """Maintain the size of every open (equipment, unit) group and land the open defects.

    Two queries share the source: one appends open defects, the other keeps
    a running count per group (partial aggregation, state per group) and
    logs its changes.
    """
    open_defects = stream_source(spark, source, "equipment_defect").where(
        is_live()
        & (F.col("status") == F.lit("DETECTED"))
        & F.col("equipment_id").isNotNull()
        & F.col("unit_name").isNotNull()
    ).select(F.col("id").alias("defect_id"), "equipment_id", "unit_name")
    base = sink.rstrip("/")
    landed = (
        open_defects.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/defects")
        .option("path", f"{base}/defects")
        .outputMode("append")
    )
    q1 = run_stream(landed, available_now)
    counts = open_defects.groupBy("equipment_id", "unit_name").agg(F.count("*").alias("group_size"))
    grouped = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/groups")
        .foreachBatch(_batch_writer(f"{base}/groups"))
    )
    q2 = run_stream(grouped, available_now)
    return q1, q2


def read_duplicate_defects(spark: SparkSession, sink: str) -> DataFrame:
    base = sink.rstrip("/")
    defects = spark.read.parquet(f"{base}/defects").dropDuplicates(["defect_id"])
    groups = spark.read.parquet(f"{base}/groups").groupBy("equipment_id", "unit_name").agg(
        F.max("group_size").alias("group_size")
    )
    return defects.join(groups.where(F.col("group_size") > 1), ["equipment_id", "unit_name"]).select(
        "defect_id", "equipment_id", "unit_name", "group_size"
    )
