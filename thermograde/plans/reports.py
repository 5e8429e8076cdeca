"""The report datasets: protocols, duplicates, service act, work log and summaries.

Every report takes a plant scope: None for the whole fleet, a list of plant
ids, or the DataFrame the access gate returns for one inspector and plant
name (an empty one denies the report). Each dataset carries ``plant_id``, so
one job can produce the reports of every plant at once; one plant is a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograde.functions import grading
from thermograde.functions.text import (
    equipment_class,
    flat_path,
    folder_name,
    zero_as_one,
)
from thermograde.functions.time import closed, end_at_midnight, half_open
from thermograde.operators import activity, documents, presentation, readings, shifts
from thermograde.operators.common import bounded_broadcast, in_plants, is_all, sorted_output, with_long_lists
from thermograde.operators.scope import resolve_scope
from thermograde.session import write_once


def scope_of(tables, plants=None, inspector_id=None, plant_name=None):
    """The plant scope: the access gate's plants when an inspector and plant name are given."""
    if inspector_id is not None or plant_name is not None:
        return resolve_scope(tables, inspector_id, plant_name)
    if plants is None:
        return tables.plant.select(F.col("id").alias("plant_id"))
    return plants


def _order_nulls_last(*cols):
    return [F.col(c).asc_nulls_last() for c in cols]


# ---------------------------------------------------------------- graded protocol

GRADED_COLUMNS = [
    "step_id", "plant_id", "full_equipment_name", "defect_type_name", "unit_name",
    "visual_image_ids", "thermal_image_ids", "is_sticker_present", "sticker_name", "t_sticker",
    "is_test_ready", "t_environment", "t_similar_unit", "t_observed", "t_max", "t_excess",
    "measured_current", "nominal_current", "equipment_type_name", "is_panel", "full_name",
    "started_at", "load_factor", "load_factor_range", "t_observed_excess", "t_sticker_min",
    "criticality_sticker_numeric", "criticality_load_numeric", "t_sticker_excess",
    "t_thermal_excess", "t_over_max_excess", "criticality_numeric", "criticality",
]

GRADED_ORDER = ["criticality_numeric", "is_panel", "full_equipment_name", "defect_type_name", "unit_name"]


def graded_protocol(tables, period_start, period_end, plants=None, include_developing: bool = False,
                    inspector_id=None, plant_name=None, ordered: bool = True) -> DataFrame:
    """Critical and emergency readings of the period (and developing ones on request).

    Readings of inspections started in ``[start, end + 1 day]`` (the next
    midnight included) on registered live defects of equipment in scope,
    graded, with photos, inspector and equipment class.
    """
    scope = scope_of(tables, plants, inspector_id, plant_name)
    insp = readings.inspections_with_equipment(tables, closed(F.col("started_at"), period_start, period_end))
    insp = in_plants(insp, scope, tables=tables)
    rows = grading.add_grades(readings.defect_readings_wide(tables, inspections=insp))
    # Filtering on the grade number keeps the pushed-down predicate small.
    rows = rows.where(F.col("criticality_numeric") <= F.lit(3 if include_developing else 2))
    rows = readings.with_images(rows, tables, insp)
    rows = readings.with_inspector_name(rows, tables, "left", "full_name")
    out = rows.withColumns(
        {"is_panel": equipment_class(F.col("equipment_type_name")), "sticker_name": F.col("sticker_type")}
    ).select(*GRADED_COLUMNS)
    if ordered:
        out = sorted_output(out, [*_order_nulls_last(*GRADED_ORDER), F.col("step_id")], "step_id")
    return out


def graded_protocol_by_access(tables, period_start, period_end, include_developing: bool = False) -> DataFrame:
    """Every inspector's graded protocols at once: one row per gate row and graded reading of its plants."""
    from thermograde.operators.scope import access_gate

    gate = access_gate(tables).select("inspector_id", "plant_name", F.explode("plant_ids").alias("plant_id"))
    rows = graded_protocol(tables, period_start, period_end, None, include_developing, ordered=False).select(
        "plant_id", "step_id", "criticality", "t_over_max_excess"
    )
    return rows.join(bounded_broadcast(gate), "plant_id").select(
        "inspector_id", "plant_name", "step_id", "criticality", "t_over_max_excess"
    )


def reading_verdicts(tables, period_start, period_end, plants=None, inspector_id=None, plant_name=None) -> DataFrame:
    """Per graded reading: the protocol's verdict and the rises it reports."""
    rows = graded_protocol(
        tables, period_start, period_end, plants, include_developing=True,
        inspector_id=inspector_id, plant_name=plant_name, ordered=False,
    )
    return with_verdicts(rows).select("step_id", "verdict", "rise", "rise_50", "rise_100")


def with_verdicts(rows: DataFrame) -> DataFrame:
    """Graded-protocol rows with the protocol's verdict and the rises it reports."""
    verdict = grading.verdict(
        F.col("t_max"), F.col("t_observed"), F.col("t_sticker"), F.col("t_over_max_excess"), F.col("criticality_numeric")
    )
    return grading.reported_rises(rows).withColumn("verdict", verdict)


# ---------------------------------------------------------------- period protocol

PERIOD_COLUMNS = [
    "step_id", "shift_id", "plant_id", "full_equipment_name", "defect_type_name", "defect_type_short_name",
    "unit_name", "visual_image_ids", "thermal_image_ids", "is_sticker_present", "sticker_name", "t_sticker",
    "is_test_ready", "t_environment", "t_similar_unit", "t_observed", "is_attention_required", "is_resolved",
    "t_max", "t_excess", "measured_current", "nominal_current", "load_factor", "t_observed_excess",
    "equipment_type_name", "is_panel", "detected_at", "resolved_at", "defect_status", "full_name_major",
    "position_major", "full_names_minor", "positions_minor", "started_at", "history_unit_name",
    "history_detected_at", "history_t_sticker", "history_t_observed", "history_t_environment",
    "history_t_excess", "t_sticker_min", "t_sticker_excess",
]


def _where_filters(insp: DataFrame, facility_name, equipment_path) -> DataFrame:
    if not is_all(facility_name):
        insp = insp.where(F.col("facility_name") == F.lit(facility_name))
    if not is_all(equipment_path):
        insp = insp.where(F.col("equipment_path").like(equipment_path + "%"))
    return insp


def period_order() -> list:
    return [*_order_nulls_last("full_equipment_name", "defect_type_name", "unit_name"), F.col("step_id"), F.col("shift_id")]


def period_readings(tables, period_start, period_end, plants=None, facility_name=None, equipment_path=None,
                    since="2026-01-01", inspector_id=None, plant_name=None) -> tuple[DataFrame, DataFrame]:
    """The rows of the period protocol without histories, and the earlier readings of their equipment.

    Both have ``equipment_id``. An earlier reading is listed once, however
    many rows of the protocol show it.
    """
    scope = scope_of(tables, plants, inspector_id, plant_name)
    insp = readings.inspections_with_equipment(tables, half_open(F.col("started_at"), period_start, period_end))
    insp = _where_filters(in_plants(insp, scope, tables=tables), facility_name, equipment_path)
    leads = tables.broadcast_if_small(
        tables.inspector.select(
            F.col("id").alias("inspector_id"),
            F.col("full_name").alias("full_name_major"),
            F.col("position").alias("position_major"),
        ),
        "inspector",
    )
    insp = insp.join(leads, "inspector_id")
    # Shifts are matched per visit, before the visit meets its readings.
    matched = shifts.match_shifts(insp.select("inspection_id", "inspector_id", "started_at"), tables.work_log)
    crew = shifts.shift_crew(tables).select("shift_id", "full_names_minor", "positions_minor")
    visit_rows = (
        insp.join(matched.select("inspection_id", "shift_id"), "inspection_id")
        .join(crew, "shift_id", "left")
    )
    rows = grading.add_grades(readings.defect_readings_wide(tables, inspections=visit_rows))
    rows = readings.with_images(rows, tables, insp).withColumns(
        {
            "is_panel": equipment_class(F.col("equipment_type_name")),
            "sticker_name": F.col("sticker_type"),
            "t_environment": zero_as_one(F.col("t_environment")),
            "t_similar_unit": zero_as_one(F.col("t_similar_unit")),
        }
    )
    earlier = readings.earlier_readings(
        tables, before=period_start, since=since, plants=scope, equipment=insp.select("equipment_id")
    )
    return rows.select("equipment_id", *[c for c in PERIOD_COLUMNS if c not in readings.HISTORY_FIELDS]), earlier


def period_protocol(tables, period_start, period_end, plants=None, facility_name=None, equipment_path=None,
                    since="2026-01-01", inspector_id=None, plant_name=None, ordered: bool = True) -> DataFrame:
    """Every defect reading of the period with its shift, crew and the equipment's earlier history.

    Inspections started in ``[start, end + 1 day)`` by a known inspector, on
    equipment in scope and under the chosen facility and folder. A visit in
    several shifts of its inspector gives one row per shift; in none, one row
    with no shift. Ambient and similar-unit temperatures of 0 are shown as 1.
    """
    rows, earlier = period_readings(
        tables, period_start, period_end, plants, facility_name, equipment_path, since, inspector_id, plant_name
    )
    history = readings.history_lists(earlier).drop("step_ids")
    order = period_order() if ordered else [F.col("step_id"), F.col("shift_id")]
    return with_long_lists(rows, history, "equipment_id", F.size("history_detected_at"), order).select(*PERIOD_COLUMNS)


def express_protocol(tables, day, plants=None, facility_name=None, equipment_path=None, since="2026-01-01",
                     inspector_id=None, plant_name=None) -> DataFrame:
    """The period protocol of a single day."""
    return period_protocol(tables, day, day, plants, facility_name, equipment_path, since, inspector_id, plant_name)


# ---------------------------------------------------------------- duplicates

DUPLICATE_COLUMNS = [
    "step_id", "defect_id", "plant_id", "full_equipment_name", "defect_type_name", "defect_type_short_name",
    "unit_name", "visual_image_ids", "thermal_image_ids", "is_sticker_present", "sticker_name", "t_sticker",
    "is_test_ready", "t_environment", "t_similar_unit", "t_observed", "is_attention_required", "t_max",
    "t_excess", "measured_current", "nominal_current", "t_observed_excess", "equipment_type_name", "is_panel",
    "inspector_name", "inspection_date",
]


def duplicate_report(tables, period_start, period_end, plants=None, facility_name=None, equipment_path=None,
                     inspector_id=None, plant_name=None, ordered: bool = True) -> DataFrame:
    """Readings of open defects registered more than once, for the period and scope.

    Duplicates are found over all time and plants first; the period
    (``[start, end + 1 day]``), scope and folder then select their readings.
    """
    scope = scope_of(tables, plants, inspector_id, plant_name)
    insp = readings.inspections_with_equipment(tables, closed(F.col("started_at"), period_start, period_end))
    insp = _where_filters(in_plants(insp, scope, tables=tables), facility_name, equipment_path)
    # Defects are chosen before they meet the readings: one join on the defect can be split where one holds many of them.
    dups = readings.live_defects(tables).join(readings.duplicate_defects(tables).select("defect_id"), "defect_id", "left_semi")
    rows = readings.defect_readings_wide(tables, inspections=insp, defects=dups)
    rows = readings.with_images(rows, tables, insp)
    rows = readings.with_inspector_name(rows, tables, "left", "inspector_name")
    out = rows.withColumns(
        {
            "is_panel": equipment_class(F.col("equipment_type_name")),
            "sticker_name": F.col("sticker_type"),
            "unit_name": F.coalesce(F.col("unit_name"), F.lit(" --- ")),
            "t_observed_excess": F.col("t_observed") - F.col("t_environment"),
            "inspection_date": F.col("started_at"),
        }
    ).select(*DUPLICATE_COLUMNS)
    if ordered:
        order = [*_order_nulls_last("full_equipment_name", "defect_type_name", "unit_name"), F.col("step_id")]
        out = sorted_output(out, order, "step_id")
    return out


# ---------------------------------------------------------------- service act


def service_act(tables, period_start, period_end, plants=None, inspector_id=None, plant_name=None) -> DataFrame:
    """Per equipment in scope: readings in completed inspections and stickers installed in the period.

    ``inspection`` is 0 when completed inspections had no live readings and
    null when there were none; ``montage`` is null when no installation adds
    a value. Equipment with neither is left out.
    """
    scope = scope_of(tables, plants, inspector_id, plant_name)
    steps = activity.steps_per_equipment(tables, period_start, period_end)
    mont = activity.installs_per_equipment(tables, period_start, period_end)
    active = steps.join(mont, "equipment_id", "full").where(
        F.col("inspection").isNotNull() | F.col("montage").isNotNull()
    )
    view = tables.equipment_view.select(
        F.col("id").alias("equipment_id"),
        "plant_id",
        "plant_name",
        flat_path(F.col("facility_name"), F.col("equipment_path")).alias("equipment_path"),
    )
    view = in_plants(view, scope, tables=tables)
    return active.join(view, "equipment_id").select(
        "equipment_id", "plant_name", "equipment_path", "inspection", "montage"
    )


# ---------------------------------------------------------------- summaries


def _leaves_in_scope(tables, scope) -> DataFrame:
    view = tables.equipment_view.where(F.col("is_container") == F.lit(False))
    return in_plants(view, scope, tables=tables).select(
        F.col("id").alias("equipment_id"),
        "plant_id",
        "facility_name",
        folder_name(F.col("equipment_path"), F.col("name")).alias("full_folder_name"),
        "total_point_count",
        "total_sticker_count",
    )


def _folder_sums(df: DataFrame) -> DataFrame:
    return df.groupBy("facility_name", "full_folder_name").agg(
        F.sum("total_point_count").alias("total_point_count"),
        F.sum("total_sticker_count").alias("total_sticker_count"),
    )


def coverage_per_visit(tables, period_start, period_end, plants=None, inspector_id=None, plant_name=None) -> DataFrame:
    """Point and sticker totals per facility and folder, counting equipment again on every visit.

    Visits are all inspection rows, deleted ones included, started in
    ``[start 00:00, end 00:00]``.
    """
    scope = scope_of(tables, plants, inspector_id, plant_name)
    weighted = _visited_leaves(tables, scope, period_start, period_end)
    return _folder_sums(weighted).orderBy(*_order_nulls_last("facility_name", "full_folder_name"))


def coverage_summary(tables, period_start, period_end, plants=None, inspector_id=None, plant_name=None) -> DataFrame:
    """Point and sticker totals per facility and folder over equipment inspected in the period, once each."""
    scope = scope_of(tables, plants, inspector_id, plant_name)
    seen = activity.inspected_equipment(tables, period_start, period_end)
    leaves = _leaves_in_scope(tables, scope).join(seen, "equipment_id", "left_semi")
    return _folder_sums(leaves).orderBy(*_order_nulls_last("facility_name", "full_folder_name"))


def inspection_dates(tables, period_start, period_end, plants=None, inspector_id=None, plant_name=None) -> DataFrame:
    """Distinct days with an inspection (deleted ones included) in ``[start 00:00, end 00:00]``."""
    scope = scope_of(tables, plants, inspector_id, plant_name)
    visits = tables.inspection.where(end_at_midnight(F.col("started_at"), period_start, period_end))
    eq = in_plants(tables.equipment_view.select(F.col("id").alias("equipment_id"), "plant_id"), scope, tables=tables)
    return (
        visits.join(eq, "equipment_id", "left_semi")
        .select(F.to_date("started_at").alias("inspection_date"))
        .distinct()
        .orderBy("inspection_date")
    )


def folder_totals(tables) -> DataFrame:
    """Fleet inventory: leaves, points and stickers per plant, facility and folder."""
    view = tables.equipment_view.where(F.col("is_container") == F.lit(False))
    return view.groupBy(
        "plant_id", "facility_name", folder_name(F.col("equipment_path"), F.col("name")).alias("full_folder_name")
    ).agg(
        F.count("*").alias("leaf_count"),
        F.sum("total_point_count").alias("total_point_count"),
        F.sum("total_sticker_count").alias("total_sticker_count"),
    )


# ---------------------------------------------------------------- work log


def work_report(tables, period_start, period_end) -> DataFrame:
    """Per worked day of the period: aligned arrays over its shifts, ordered by start and id.

    Daily totals (stickers installed by the lead's name, inspections and
    points of the lead) are aggregated per (day, name) and (day, inspector)
    before they meet the shifts, so a shift never multiplies fact rows.
    """
    window = half_open(F.col("started_at"), period_start, period_end)
    wl = tables.work_log.where(window)
    leads = tables.broadcast_if_small(
        tables.inspector.select(F.col("id").alias("inspector_id"), F.col("full_name").alias("full_name_major")), "inspector"
    )
    plants = tables.broadcast_if_small(
        tables.plant.select(F.col("id").alias("plant_id"), F.col("name").alias("plant_name")), "plant"
    )
    crew = shifts.shift_crew(tables).select("shift_id", "full_names_minor")
    day_shifts = (
        wl.select(
            F.col("id").alias("shift_id"), "inspector_id", "plant_id", "started_at",
            shifts.hours_between(F.col("started_at"), F.col("completed_at")).alias("work_hours"),
            F.col("installation_percentage").alias("work_percentage"),
        )
        .withColumn("day", F.to_date("started_at"))
        .join(leads, "inspector_id")
        .join(plants, "plant_id")
        .join(crew, "shift_id", "left")
    )
    mont = activity.installs_per_day(tables, half_open(F.col("installed_at"), period_start, period_end)).select(
        "day", F.col("full_name").alias("full_name_major"), "montage"
    )
    work = activity.inspections_per_day(tables, window)
    rows = (
        day_shifts.join(mont, ["day", "full_name_major"], "left")
        .join(work, ["day", "inspector_id"], "left")
        .withColumns(
            {
                "control_points": F.coalesce("control_points", F.lit(0)).cast("bigint"),
                "completed_inspections": F.coalesce("completed_inspections", F.lit(0)).cast("bigint"),
            }
        )
    )
    fields = ["full_name_major", "plant_name", "full_names_minor", "montage", "work_hours", "work_percentage",
              "control_points", "completed_inspections"]
    entry = F.struct(F.col("started_at").alias("k_ts"), F.col("shift_id").alias("k_id"), *fields)
    days = rows.groupBy("day").agg(F.sort_array(F.collect_list(entry)).alias("s"))
    return days.select(
        "day", F.col("s.k_id").alias("shift_ids"), *[F.col(f"s.{f}").alias(f) for f in fields]
    ).orderBy("day")


def _visited_leaves(tables, scope, period_start, period_end) -> DataFrame:
    """Leaves in scope with their folder, and their totals times their visits in ``[start 00:00, end 00:00]``."""
    visits = tables.inspection.where(end_at_midnight(F.col("started_at"), period_start, period_end))
    per_eq = visits.groupBy("equipment_id").agg(F.count("*").alias("visits"))
    totals = {c: F.col(c) * F.col("visits") for c in ("total_point_count", "total_sticker_count")}
    return _leaves_in_scope(tables, scope).join(per_eq, "equipment_id").withColumns(totals)


def protocol_headers(tables, period_start, period_end, plants=None, include_developing: bool = False,
                     inspector_id=None, plant_name=None) -> DataFrame:
    """One graded-protocol header per plant in scope: types, totals, inspectors and dates."""
    scope = scope_of(tables, plants, inspector_id, plant_name)
    graded = graded_protocol(tables, period_start, period_end, scope, include_developing, ordered=False)
    # The header reads these columns several times; the grading behind them runs once.
    columns = ["plant_id", "step_id", "is_sticker_present", "equipment_type_name", "full_name", *presentation.PROTOCOL_ORDER]
    graded = write_once(graded.select(*dict.fromkeys(columns)), "graded")
    return _headers(tables, graded, _visited_leaves(tables, scope, period_start, period_end), scope, period_start, period_end)


def _headers(tables, graded, leaves, scope, period_start, period_end) -> DataFrame:
    visits = tables.inspection.where(end_at_midnight(F.col("started_at"), period_start, period_end))
    eq = in_plants(tables.equipment_view.select(F.col("id").alias("equipment_id"), "plant_id"), scope, tables=tables)
    dates = visits.join(eq, "equipment_id").select("plant_id", F.to_date("started_at").alias("inspection_date")).distinct()
    return presentation.protocol_header(graded, leaves, dates, _plant_ids(tables, scope), period_start, period_end)


def _plant_ids(tables, scope) -> DataFrame:
    if isinstance(scope, DataFrame):
        return scope.select("plant_id").distinct()
    return tables.spark.createDataFrame([(int(p),) for p in set(scope)], "plant_id bigint")


def protocol_documents(tables, period_start, period_end, plants=None, include_developing: bool = False,
                       inspector_id=None, plant_name=None) -> DataFrame:
    """Every plant's graded protocol as a document: one row per block of HTML, in reading order.

    A document has a header, a summary line per facility and folder, the
    findings under section headings, and a line to sign for each inspector.
    Every plant in scope gets one, also without findings.
    """
    scope = scope_of(tables, plants, inspector_id, plant_name)
    graded = graded_protocol(tables, period_start, period_end, scope, include_developing, ordered=False)
    graded = write_once(with_verdicts(graded), "graded")
    leaves = write_once(_visited_leaves(tables, scope, period_start, period_end), "leaves")
    names = _plant_ids(tables, scope).join(
        tables.plant.select(F.col("id").alias("plant_id"), F.col("name").alias("plant_name")), "plant_id", "left"
    )
    header = _headers(tables, graded, leaves, scope, period_start, period_end).join(names, "plant_id")
    summary = leaves.groupBy("plant_id", "facility_name", "full_folder_name").agg(
        F.sum("total_point_count").alias("total_point_count"), F.sum("total_sticker_count").alias("total_sticker_count")
    )
    return documents.protocol_blocks(header, summary, graded, period_start, period_end)
