"""Work volumes: readings, sticker installations, points and visits.

Every total is aggregated at its own grain first (per equipment, per day and
inspector, per plant and month) and only then joined, so no join multiplies
fact rows before they are counted. Aggregations run partially on the map
side, so a hot equipment or day never collects its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograde.functions.time import before, day_spine, half_open, hours_between, month_of
from thermograde.operators.common import is_live, unique_by_id
from thermograde.operators.hierarchy import points_per_equipment
from thermograde.operators.readings import live_steps

INSTALLATION = "INSTALLATION"
COMPLETED = "COMPLETED"


def montage_value() -> F.Column:
    """The count of an INSTALLATION row; other kinds add 0; null counts are skipped by sum."""
    return F.when(F.col("kind") == F.lit(INSTALLATION), F.col("count")).otherwise(F.lit(0))


def installations(tables, where=None, live_points: bool = True) -> DataFrame:
    """Distinct installation rows (copies removed), with the control point's equipment.

    Rows on deleted or unknown control points are dropped when ``live_points``.
    """
    rows = tables.sticker_installation
    if where is not None:
        rows = rows.where(where)
    rows = unique_by_id(rows, "id")
    points = tables.control_point.select(F.col("id").alias("control_point_id"), "equipment_id", "is_deleted")
    if live_points:
        points = points.where(is_live())
    return rows.join(points.drop("is_deleted"), "control_point_id")


def completed_inspections(tables, where=None) -> DataFrame:
    insp = tables.inspection.where(is_live() & (F.col("status") == F.lit(COMPLETED)))
    if where is not None:
        insp = insp.where(where)
    return insp


def steps_per_equipment(tables, period_start, period_end) -> DataFrame:
    """(equipment_id, inspection): live readings of live completed inspections in the period."""
    insp = completed_inspections(tables, half_open(F.col("started_at"), period_start, period_end)).select(
        F.col("id").alias("inspection_id"), "equipment_id"
    )
    per_insp = live_steps(tables, columns=[]).groupBy("inspection_id").agg(F.count("*").alias("n"))
    return (
        insp.join(per_insp, "inspection_id", "left")
        .groupBy("equipment_id")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("inspection"))
    )


def installs_per_equipment(tables, period_start, period_end) -> DataFrame:
    """(equipment_id, montage): stickers installed on live control points in the period."""
    rows = installations(tables, half_open(F.col("installed_at"), period_start, period_end))
    return rows.groupBy("equipment_id").agg(F.sum(montage_value()).cast("bigint").alias("montage"))


def installs_per_day(tables, where=None) -> DataFrame:
    """(day, full_name, montage): stickers installed per day and inspector name.

    Namesakes share a row; installations by unknown inspectors are dropped.
    """
    rows = installations(tables, where)
    names = tables.broadcast_if_small(
        tables.inspector.select(F.col("id").alias("inspector_id"), "full_name"), "inspector"
    )
    return (
        rows.join(names, "inspector_id")
        .groupBy(F.to_date("installed_at").alias("day"), "full_name")
        .agg(F.sum(montage_value()).cast("bigint").alias("montage"))
    )


def inspections_per_day(tables, where=None) -> DataFrame:
    """(day, inspector_id, completed_inspections, control_points) over live completed inspections.

    Each inspection adds its equipment's live point total again.
    """
    insp = completed_inspections(tables, where).select("equipment_id", "inspector_id", "started_at")
    points = points_per_equipment(tables)
    return (
        insp.join(points, "equipment_id", "left")
        .groupBy(F.to_date("started_at").alias("day"), "inspector_id")
        .agg(
            F.count("*").alias("completed_inspections"),
            F.coalesce(F.sum("point_count"), F.lit(0)).cast("bigint").alias("control_points"),
        )
    )


def inspected_equipment(tables, period_start, period_end) -> DataFrame:
    """Distinct equipment of live inspections started in the period, any status."""
    return (
        tables.inspection.where(is_live() & half_open(F.col("started_at"), period_start, period_end))
        .select("equipment_id")
        .distinct()
    )


def fleet_daily_totals(tables) -> DataFrame:
    """Per day: visits, completed visits, readings, stickers installed and shifts started."""
    insp = tables.inspection.where(is_live()).groupBy(F.to_date("started_at").alias("day")).agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("status") == F.lit(COMPLETED)).alias("completed"),
    )
    steps = live_steps(tables, columns=["started_at"]).groupBy(F.to_date("started_at").alias("day")).agg(F.count("*").alias("readings"))
    mont = (
        unique_by_id(tables.sticker_installation.where(F.col("kind") == F.lit(INSTALLATION)), "id")
        .groupBy(F.to_date("installed_at").alias("day"))
        .agg(F.sum("count").alias("montage"))
    )
    shifts = tables.work_log.groupBy(F.to_date("started_at").alias("day")).agg(F.count("*").alias("shifts"))
    out = insp.join(steps, "day", "full").join(mont, "day", "full").join(shifts, "day", "full")
    return out.select(
        "day",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("visits", "completed", "readings", "montage", "shifts")],
    )


def work_calendar(tables, period_start, period_end) -> DataFrame:
    """The daily totals of every day of the period, zeros on days without work."""
    days = day_spine(tables.spark, period_start, period_end)
    return days.join(fleet_daily_totals(tables), "day", "left").fillna(0)


def inspector_daily_activity(tables) -> DataFrame:
    """Per inspector and day: shifts led, hours, completed inspections, readings, stickers installed."""
    wl = tables.work_log
    shifts = wl.groupBy("inspector_id", F.to_date("started_at").alias("day")).agg(
        F.count("*").alias("shifts"),
        F.sum(hours_between(F.col("started_at"), F.col("completed_at"))).alias("hours"),
    )
    insp = completed_inspections(tables).select(F.col("id").alias("inspection_id"), "inspector_id", "started_at")
    per_insp = live_steps(tables, columns=[]).groupBy("inspection_id").agg(F.count("*").alias("n"))
    work = (
        insp.join(per_insp, "inspection_id", "left")
        .groupBy("inspector_id", F.to_date("started_at").alias("day"))
        .agg(F.count("*").alias("inspections"), F.coalesce(F.sum("n"), F.lit(0)).alias("readings"))
    )
    # Work on deleted points still makes a day of activity; only live points count as stickers installed.
    live_points = tables.control_point.where(is_live()).select(F.col("id").alias("control_point_id"), F.lit(True).alias("on_live"))
    installed = F.when((F.col("kind") == F.lit(INSTALLATION)) & F.col("on_live"), F.col("count"))
    mont = (
        unique_by_id(tables.sticker_installation, "id")
        .join(live_points, "control_point_id", "left")
        .groupBy("inspector_id", F.to_date("installed_at").alias("day"))
        .agg(F.coalesce(F.sum(installed), F.lit(0)).alias("montage"))
    )
    out = shifts.join(work, ["inspector_id", "day"], "full").join(mont, ["inspector_id", "day"], "full")
    return out.select(
        "inspector_id",
        "day",
        F.coalesce("shifts", F.lit(0)).cast("bigint").alias("shifts"),
        "hours",
        F.coalesce("inspections", F.lit(0)).cast("bigint").alias("inspections"),
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("montage", F.lit(0)).cast("bigint").alias("montage"),
    )


def _equipment_plants(tables) -> DataFrame:
    return tables.equipment_view.select(F.col("id").alias("equipment_id"), "plant_id")


def monthly_service_volume(tables) -> DataFrame:
    """Per plant and month: readings in completed inspections and stickers installed, fleet-wide."""
    insp = completed_inspections(tables).select(F.col("id").alias("inspection_id"), "equipment_id", "started_at")
    per_insp = live_steps(tables, columns=[]).groupBy("inspection_id").agg(F.count("*").alias("n"))
    plants = _equipment_plants(tables)
    readings = (
        insp.join(per_insp, "inspection_id")
        .groupBy("equipment_id", month_of(F.col("started_at")).alias("month"))
        .agg(F.sum("n").alias("inspection"))
        .join(plants, "equipment_id")
        .groupBy("plant_id", "month")
        .agg(F.sum("inspection").alias("inspection"))
    )
    mont = (
        installations(tables, F.col("kind") == F.lit(INSTALLATION))
        .groupBy("equipment_id", month_of(F.col("installed_at")).alias("month"))
        .agg(F.sum("count").alias("montage"), F.count("*").alias("rows"))
        .join(plants, "equipment_id")
        .groupBy("plant_id", "month")
        .agg(F.sum("montage").alias("montage"), F.sum("rows").alias("rows"))
    )
    out = readings.join(mont, ["plant_id", "month"], "full")
    return out.select(
        "plant_id",
        "month",
        F.coalesce("inspection", F.lit(0)).cast("bigint").alias("inspection"),
        F.coalesce("montage", F.lit(0)).cast("bigint").alias("montage"),
    )


def plant_coverage_ratio(tables, period_start, period_end) -> DataFrame:
    """Per plant: live leaves, those inspected (live, completed) in the period, and the share."""
    leaves = tables.equipment_view.where(
        (F.col("is_container") == F.lit(False)) & is_live() & F.col("plant_id").isNotNull()
    ).select(F.col("id").alias("equipment_id"), "plant_id")
    seen = completed_inspections(tables, half_open(F.col("started_at"), period_start, period_end)).select(
        "equipment_id"
    ).distinct().withColumn("seen", F.lit(1))
    return (
        leaves.join(seen, "equipment_id", "left")
        .groupBy("plant_id")
        .agg(F.count("*").alias("live_leaves"), F.count("seen").alias("inspected"))
        .withColumn("ratio", F.col("inspected") / F.col("live_leaves"))
    )


def overdue_equipment(tables, as_of, days: int = 365) -> DataFrame:
    """Live leaves of live plants whose last completed inspection is missing or older than ``days``."""
    from thermograde.functions.time import ts_lit

    live_plants = tables.plant.where(is_live()).select(F.col("id").alias("plant_id"))
    leaves = tables.equipment_view.where((F.col("is_container") == F.lit(False)) & is_live()).select(
        F.col("id").alias("equipment_id"), "plant_id"
    ).join(tables.broadcast_if_small(live_plants, "plant"), "plant_id", "left_semi")
    last = (
        completed_inspections(tables, before(F.col("started_at"), as_of, 1))
        .groupBy("equipment_id")
        .agg(F.max("started_at").alias("last_inspected_at"))
    )
    return (
        leaves.join(last, "equipment_id", "left")
        .where(F.col("last_inspected_at").isNull() | (F.col("last_inspected_at") < ts_lit(as_of, -days)))
        .select("equipment_id", "plant_id", "last_inspected_at")
    )
