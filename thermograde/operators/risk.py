"""When equipment turns critical: spells without critical findings, and the risk of the next visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograde.functions.text import equipment_class
from thermograde.functions.time import ts_lit
from thermograde.operators import activity, readings
from thermograde.operators.common import is_live, running_max_before
from thermograde.session import write_once

# Earlier visits that the fleet's average weighs as much as, in the estimate of one equipment's risk.
PRIOR_VISITS = [0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0, 128.0]


def graded_visits(tables, where=None) -> DataFrame:
    """Completed live visits with graded readings: ``equipment_id``, ``started_at``, ``id`` and ``critical``."""
    grades = readings.reading_grades(tables).groupBy("inspection_id").agg(
        F.max(F.col("criticality") == "CRITICAL").alias("critical")
    )
    visits = activity.completed_inspections(tables, where).select("id", "equipment_id", "started_at")
    known = tables.equipment.select(F.col("id").alias("equipment_id"))
    return visits.join(grades, F.col("id") == F.col("inspection_id")).join(known, "equipment_id", "left_semi").select(
        "equipment_id", "started_at", "id", "critical"
    )


def critical_free_spells(visits: DataFrame) -> DataFrame:
    """``equipment_id``, ``days`` and ``turned`` of every spell between critical visits.

    A spell begins at the first visit after a critical one (or at all) that
    isn't critical, and ends at the next critical visit, or unbroken at the
    last one. The visits of a spell, and the critical one that ends it, are
    those with the same latest critical visit before them.
    """
    visit = F.struct("started_at", "id")
    marked = visits.withColumn("critical_visit", F.when(F.col("critical"), visit))
    order = [F.col("started_at").asc(), F.col("id").asc()]
    since = running_max_before(marked, ["equipment_id"], order, "critical_visit", "last_critical")
    spells = since.groupBy("equipment_id", "last_critical").agg(
        F.min(F.when(~F.col("critical"), F.col("started_at"))).alias("begin"),
        F.max("started_at").alias("end"),
        F.max("critical").alias("turned"),
        F.count("*").alias("visits"),
    )
    # A single visit that isn't critical has no later one.
    days = F.timestamp_diff("DAY", F.col("begin"), F.col("end")).cast("int")
    return spells.where(F.col("begin").isNotNull() & (F.col("visits") > 1)).select("equipment_id", days.alias("days"), "turned")


def time_to_critical(tables) -> DataFrame:
    """Per equipment class: the share of spells still free of critical findings after so many days (Kaplan-Meier)."""
    kinds = tables.equipment.select(
        F.col("id").alias("equipment_id"), equipment_class(F.col("equipment_type_name")).alias("is_panel")
    )
    lengths = critical_free_spells(graded_visits(tables)).join(kinds, "equipment_id").groupBy("is_panel", "days").agg(
        F.count("*").alias("spells"), F.count_if("turned").alias("turned")
    )
    # One row for each class and number of days.
    longest_first = Window.partitionBy("is_panel").orderBy(F.col("days").desc())
    shortest_first = Window.partitionBy("is_panel").orderBy("days")
    risked = lengths.withColumn("at_risk", F.sum("spells").over(longest_first)).where("turned > 0")
    stay = 1 - F.col("turned") / F.col("at_risk")
    return risked.select("is_panel", "days", "at_risk", "turned", F.product(stay).over(shortest_first).alias("free_share"))


def next_visit_risk(tables, as_of, folder: str) -> DataFrame:
    """The chance that the next visit of each equipment is critical, from its visits before ``as_of``.

    An equipment's own share of critical visits counts the more, the more
    visits it had; the fleet's share stands for the rest. How much the
    fleet's share weighs is learned on half of the equipment, by how well
    earlier visits foretell the latest one; the error is measured on the
    other half. Both are written to ``folder``: ``model`` (``mean``,
    ``prior_visits``) and ``error`` (of the model and of the constant
    ``mean``, as mean squared differences).
    """
    spark, base = tables.spark, folder.rstrip("/")
    visits = write_once(graded_visits(tables, F.col("started_at") < ts_lit(as_of)), "visits")
    critical = F.col("critical").cast("long")
    per_equipment = visits.groupBy("equipment_id").agg(
        F.count("*").alias("visits"), F.sum(critical).alias("critical"), F.max(F.struct("started_at", "id", critical.alias("is_critical"))).alias("latest")
    )
    total = per_equipment.agg(F.sum("visits"), F.sum("critical")).first()
    mean = (total[1] + 0.5) / (total[0] + 1) if total[0] else 0.5
    estimate = lambda hits, count, prior: (hits + F.lit(mean) * prior) / (count + prior)

    outcome = F.col("latest.is_critical")
    tried = per_equipment.where("visits > 1").select(
        (F.pmod(F.xxhash64("equipment_id"), F.lit(2)) == 0).alias("learns"), "visits", "critical", outcome.alias("outcome"),
        F.explode(F.array(*map(F.lit, PRIOR_VISITS))).alias("prior"),
    )
    miss = estimate(F.col("critical") - F.col("outcome"), F.col("visits") - 1, F.col("prior")) - F.col("outcome")
    errors = tried.groupBy("prior").agg(
        F.avg(F.when(F.col("learns"), miss * miss)).alias("learned"),
        F.avg(F.when(~F.col("learns"), miss * miss)).alias("error"),
        F.avg(F.when(~F.col("learns"), (F.lit(mean) - F.col("outcome")) ** 2)).alias("constant_error"),
    )
    best = errors.where("learned is not null").orderBy("learned", F.desc("prior")).first()
    prior = best["prior"] if best else PRIOR_VISITS[-1]
    spark.createDataFrame([(mean, prior)], "mean double, prior_visits double").coalesce(1).write.parquet(f"{base}/model")
    measured = (best["error"], best["constant_error"]) if best else (None, None)
    spark.createDataFrame([measured], "model double, constant double").coalesce(1).write.parquet(f"{base}/error")

    nodes = tables.equipment_view.where(is_live() & ~F.col("is_container")).select(F.col("id").alias("equipment_id"), "plant_id")
    known = nodes.join(per_equipment.drop("latest"), "equipment_id", "left").fillna(0, ["visits", "critical"])
    return known.select("equipment_id", "plant_id", "visits", estimate(F.col("critical"), F.col("visits"), F.lit(prior)).alias("risk"))
