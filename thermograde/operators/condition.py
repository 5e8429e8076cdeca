"""Condition of units and plants over time: rises at full load, effects of repairs, tripped stickers, severe findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograde.functions import grading
from thermograde.functions.time import ts_lit
from thermograde.operators import readings
from thermograde.operators.common import is_live, running_max_before, spread_join
from thermograde.session import write_once

UNIT = ["equipment_id", "unit_name"]


def unit_readings(tables) -> DataFrame:
    """Live readings of named units, with ``rise``, the rise over ambient at full load.

    Unit names are in lower case. ``rise`` is null where a temperature or the
    load is unknown, and below the lowest load that proves anything.
    """
    columns = ["unit_name", "started_at", "t_observed", "t_environment", "measured_current", "nominal_current"]
    steps = readings.live_steps(tables, F.col("unit_name").isNotNull(), columns)
    visits = readings.live_inspections(tables).select(F.col("id").alias("inspection_id"), "equipment_id")
    currents = F.col("measured_current"), F.col("nominal_current")
    load = grading.load_factor(*currents)
    rise = grading.temperature_rise(F.col("t_observed"), F.col("t_environment")).cast("double") / (load * load)
    return steps.join(visits, "inspection_id").select(
        "equipment_id",
        F.lower("unit_name").alias("unit_name"),
        "step_id",
        "started_at",
        F.when(load.isNotNull() & (grading.load_band(*currents) != "LOW"), rise).alias("rise"),
    )


def unit_rise_trend_by_load(tables) -> DataFrame:
    """Per unit: its readings, the first and last rise at full load, and the slope of the least-squares line."""
    rows = write_once(unit_readings(tables), "unit-readings")
    usable = F.col("rise").isNotNull()
    at = F.when(usable, F.col("started_at"))
    # Numbers and times alone are aggregated by hashing; structs would have every task sort its readings.
    units = rows.groupBy(*UNIT).agg(
        F.count("*").alias("readings"), F.count_if(usable).alias("usable"), F.min(at).alias("first_at"), F.max(at).alias("last_at")
    )
    units = write_once(units, "units")
    # Days count from the unit's own first reading, as large numbers would blur the slope of readings minutes apart.
    days = F.timestamp_diff("MICROSECOND", F.col("first_at"), F.col("started_at")) / F.lit(8.64e10)
    ends = units.where("usable > 0").select(*UNIT, "first_at", "last_at")
    first = F.when(F.col("started_at") == F.col("first_at"), F.col("step_id"))
    last = F.when(F.col("started_at") == F.col("last_at"), F.col("step_id"))
    rises = spread_join(rows.where(usable), ends, UNIT, by="step_id").groupBy(*UNIT).agg(
        F.min_by("rise", first).alias("first_rise"),
        F.max_by("rise", last).alias("last_rise"),
        F.regr_slope("rise", days).alias("slope"),
    )
    return units.join(rises, UNIT, "left").select(
        *UNIT,
        "readings",
        "usable",
        "first_at",
        "first_rise",
        "last_at",
        "last_rise",
        F.when(F.col("first_at") < F.col("last_at"), F.col("slope")).alias("rise_per_day"),
    )


def repair_effect(tables) -> DataFrame:
    """Per resolved defect: the unit's rise at full load in the last reading before the repair and the first one after.

    Readings and repairs of a unit form one time line. It is scanned once in
    each direction, in parts, so that a unit with many of both is never
    paired with itself.
    """
    repairs = tables.equipment_defect.where(
        is_live() & (F.col("status") == "RESOLVED") & F.col("resolved_at").isNotNull() & F.col("unit_name").isNotNull()
    ).select("equipment_id", F.lower("unit_name").alias("unit_name"), F.col("resolved_at").alias("at"), F.lit(0).alias("is_reading"), "id")
    age = F.timestamp_diff("MICROSECOND", F.col("started_at"), ts_lit("1970-01-01"))
    found = unit_readings(tables).where(F.col("rise").isNotNull()).select(
        *UNIT,
        F.col("started_at").alias("at"),
        F.lit(1).alias("is_reading"),
        F.col("step_id").alias("id"),
        F.struct("started_at", "step_id", "rise").alias("late"),
        # The largest of these is the earliest reading.
        F.struct(age.alias("age"), (-F.col("step_id")).alias("minus_id"), "step_id", "rise").alias("early"),
    )
    line = repairs.unionByName(found, allowMissingColumns=True)
    line = running_max_before(line, UNIT, [F.col(c).asc() for c in ("at", "is_reading", "id")], "late", "before")
    line = running_max_before(line, UNIT, [F.col(c).desc() for c in ("at", "is_reading", "id")], "early", "after")
    return line.where("is_reading = 0").select(
        F.col("id").alias("defect_id"),
        "equipment_id",
        F.col("before.step_id").alias("before_step_id"),
        F.col("before.rise").alias("before_rise"),
        F.col("after.step_id").alias("after_step_id"),
        F.col("after.rise").alias("after_rise"),
        (F.col("before.rise") - F.col("after.rise")).alias("cooled_by"),
    )


def stickers_to_renew(tables) -> DataFrame:
    """Live equipment with readings of a tripped sticker later than the last renewal of any of its stickers."""
    points = tables.control_point.where(is_live()).select(F.col("id").alias("control_point_id"), "equipment_id")
    renewals = tables.sticker_installation.where(F.col("kind").isin("INSTALLATION", "REPLACEMENT"))
    renewed = renewals.join(points, "control_point_id").groupBy("equipment_id").agg(F.max("installed_at").alias("last_renewed_at"))
    tripped = readings.reading_grades(tables, keep_step_columns=True).where(
        (F.col("criticality_sticker_numeric") == 2) & F.col("is_sticker_present")
    ).select("inspection_id", "step_id", "started_at")
    visits = tables.inspection.select(F.col("id").alias("inspection_id"), "equipment_id")
    tripped = write_once(tripped.join(visits, "inspection_id").drop("inspection_id"), "tripped-stickers")
    since = spread_join(tripped, renewed, ["equipment_id"], by="step_id", how="left").where(
        F.col("last_renewed_at").isNull() | (F.col("started_at") > F.col("last_renewed_at"))
    )
    due = since.groupBy("equipment_id", "last_renewed_at").agg(
        F.count("*").alias("tripped"), F.min("started_at").alias("first_tripped_at")
    )
    live = tables.equipment.where(is_live()).select(F.col("id").alias("equipment_id"))
    plants = tables.equipment_view.select(F.col("id").alias("equipment_id"), "plant_id")
    return due.join(live, "equipment_id", "left_semi").join(plants, "equipment_id", "left").select(
        "equipment_id", "plant_id", "tripped", "first_tripped_at", "last_renewed_at"
    )


def plant_severity_scorecard(tables, repair_days: int = 30) -> DataFrame:
    """Per plant and quarter: points inspected, defects with severe readings, and those repaired within ``repair_days``."""
    quarter = F.trunc(F.to_date("started_at"), "quarter").alias("quarter")
    view = tables.equipment_view.where(F.col("plant_id").isNotNull()).select(
        F.col("id").alias("equipment_id"), "plant_id", "total_point_count"
    )
    seen = readings.live_inspections(tables).select("equipment_id", quarter).distinct().join(view, "equipment_id")
    points = seen.groupBy("plant_id", "quarter").agg(F.coalesce(F.sum("total_point_count"), F.lit(0)).cast("bigint").alias("points"))
    severe = readings.graded_defect_readings(tables).where(F.col("criticality_numeric") <= 2)
    found = severe.groupBy("plant_id", quarter, "defect_id", "defect_status", "resolved_at").agg(F.min("started_at").alias("first_at"))
    in_time = F.col("resolved_at").between(F.col("first_at"), F.col("first_at") + F.make_dt_interval(F.lit(repair_days)))
    counts = found.groupBy("plant_id", "quarter").agg(
        F.count("*").alias("findings"), F.count_if((F.col("defect_status") == "RESOLVED") & in_time).alias("repaired")
    )
    scored = points.join(counts, ["plant_id", "quarter"], "left").fillna(0, ["findings", "repaired"])
    return scored.select(
        "plant_id",
        "quarter",
        "points",
        "findings",
        F.when(F.col("points") != 0, 100.0 * F.col("findings") / F.col("points")).alias("findings_per_100_points"),
        "repaired",
        F.when(F.col("findings") != 0, F.col("repaired") / F.col("findings")).alias("repaired_share"),
    )
