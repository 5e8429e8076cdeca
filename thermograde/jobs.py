"""Runnable jobs: one function per dataset, taking (spark, data_dir).

Each job opens the tables of ``data_dir`` with their declared schemas and
returns the dataset as a DataFrame; the keyword defaults are the report
parameters of a standard run (the whole recorded period for fleet reports,
one month or one day for the period and express protocols). Call them with
other keywords to choose another period, scope or filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograde.functions.time import as_date
from thermograde.operators import activity, condition, hierarchy, insight, limits, planning, presentation
from thermograde.operators import readings, risk, scope, shifts
from thermograde.plans import reports
from thermograde.plans import curate, export
from thermograde.session import new_run_dir, write_once
from thermograde.sources import Tables
from thermograde.streaming import archive
from thermograde.streaming import jobs as streams

FLEET_START = "2025-01-01"
FLEET_END = "2026-12-31"


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ---- hierarchy and inventory

def equipment_view(spark, data_dir) -> DataFrame:
    """One row per equipment node with plant, facility, path, depth and live control point totals."""
    return hierarchy.equipment_view(_tables(spark, data_dir))


def subtree_totals(spark, data_dir) -> DataFrame:
    """Per container: leaves below it at any depth and their point and sticker sums."""
    return hierarchy.subtree_totals(_tables(spark, data_dir))


def points_per_equipment(spark, data_dir) -> DataFrame:
    """Measuring points per equipment over its live control points."""
    return hierarchy.points_per_equipment(_tables(spark, data_dir))


def folder_totals(spark, data_dir) -> DataFrame:
    """Fleet inventory: leaves, points and stickers per plant, facility and folder."""
    return reports.folder_totals(_tables(spark, data_dir))


# ---- access and choices

def access_gate(spark, data_dir) -> DataFrame:
    """For every inspector and plant name, the plants of that name when the inspector holds a grant on all of them."""
    return scope.access_gate(_tables(spark, data_dir))


def plant_options(spark, data_dir) -> DataFrame:
    """Live plants each inspector holds a grant on, by name."""
    return scope.plant_options(_tables(spark, data_dir))


def facility_options(spark, data_dir, plant_name="ТЭЦ Заречная") -> DataFrame:
    """Facility choices for a plant name, plus the ALL choice."""
    return scope.facility_options(_tables(spark, data_dir), plant_name)


def folder_options(spark, data_dir, plant_name="ТЭЦ Заречная", facility_name="Блок 1") -> DataFrame:
    """Folder choices (live containers at depth 1-2) for a plant and facility, plus the ALL choice."""
    return scope.folder_options(_tables(spark, data_dir), plant_name, facility_name)


def inspector_roster(spark, data_dir) -> DataFrame:
    """Live inspectors with their positions."""
    return scope.inspector_roster(_tables(spark, data_dir))


# ---- readings

def step_images(spark, data_dir) -> DataFrame:
    """Sorted image keys per reading and image type, without deleted, unnamed or CCD files."""
    return readings.step_images(_tables(spark, data_dir))


def reading_grades(spark, data_dir) -> DataFrame:
    """Every live reading graded by load-adjusted overheating and sticker."""
    return readings.reading_grades(_tables(spark, data_dir))


def defect_readings(spark, data_dir) -> DataFrame:
    """Live readings joined to their live inspection, live defect, defect type and equipment."""
    return readings.defect_readings(_tables(spark, data_dir))


def duplicate_defects(spark, data_dir) -> DataFrame:
    """Open defects registered more than once on the same equipment unit."""
    return readings.duplicate_defects(_tables(spark, data_dir))


def defect_history(spark, data_dir, before="2026-07-01", since="2026-01-01", plants=None) -> DataFrame:
    """Earlier readings per equipment in [since, before), newest first, as aligned arrays."""
    return readings.defect_history(_tables(spark, data_dir), before=before, since=since, plants=plants)


# ---- shifts

def shift_crew(spark, data_dir) -> DataFrame:
    """Crew names and positions and hours worked of every shift."""
    return shifts.shift_crew(_tables(spark, data_dir))


def visit_shifts(spark, data_dir) -> DataFrame:
    """Each live visit with every shift of its inspector that contains its start."""
    return shifts.visit_shifts(_tables(spark, data_dir))


def unmatched_visits(spark, data_dir) -> DataFrame:
    """Live visits that fall inside no shift of their inspector."""
    return shifts.unmatched_visits(_tables(spark, data_dir))


def shift_utilisation(spark, data_dir) -> DataFrame:
    """Visits per shift and visits per hour worked."""
    return shifts.shift_utilisation(_tables(spark, data_dir))


def timesheet(spark, data_dir) -> DataFrame:
    """Hours every person worked per day, as lead or crew."""
    return shifts.timesheet(_tables(spark, data_dir))


def crew_pairs(spark, data_dir) -> DataFrame:
    """How often two inspectors share a shift."""
    return shifts.crew_pairs(_tables(spark, data_dir))


# ---- activity

def steps_per_equipment(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END) -> DataFrame:
    """Readings in live completed inspections of the period, per equipment."""
    return activity.steps_per_equipment(_tables(spark, data_dir), period_start, period_end)


def installs_per_equipment(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END) -> DataFrame:
    """Stickers installed on live control points in the period, per equipment."""
    return activity.installs_per_equipment(_tables(spark, data_dir), period_start, period_end)


def installs_per_day(spark, data_dir) -> DataFrame:
    """Stickers installed per day and inspector name."""
    return activity.installs_per_day(_tables(spark, data_dir))


def inspections_per_day(spark, data_dir) -> DataFrame:
    """Completed inspections and the points they cover, per day and inspector."""
    return activity.inspections_per_day(_tables(spark, data_dir))


def inspected_equipment(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END) -> DataFrame:
    """Equipment visited by live inspections in the period."""
    return activity.inspected_equipment(_tables(spark, data_dir), period_start, period_end)


def fleet_daily_totals(spark, data_dir) -> DataFrame:
    """Daily visits, completed visits, readings, stickers installed and shifts started."""
    return activity.fleet_daily_totals(_tables(spark, data_dir))


def work_calendar(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END) -> DataFrame:
    """Fleet workload of every day of the period, so that idle days show."""
    return activity.work_calendar(_tables(spark, data_dir), period_start, period_end)


def inspector_daily_activity(spark, data_dir) -> DataFrame:
    """Per inspector and day: shifts, hours, completed inspections, readings, stickers installed."""
    return activity.inspector_daily_activity(_tables(spark, data_dir))


def monthly_service_volume(spark, data_dir) -> DataFrame:
    """Readings in completed inspections and stickers installed, per plant and month."""
    return activity.monthly_service_volume(_tables(spark, data_dir))


def plant_coverage_ratio(spark, data_dir, period_start="2026-01-01", period_end="2026-06-30") -> DataFrame:
    """Share of each plant's live leaves inspected in the period."""
    return activity.plant_coverage_ratio(_tables(spark, data_dir), period_start, period_end)


def overdue_equipment(spark, data_dir, as_of="2026-12-31", days=365) -> DataFrame:
    """Live leaves of live plants not inspected within the given days before a date."""
    return activity.overdue_equipment(_tables(spark, data_dir), as_of, days)


def visit_plan(spark, data_dir, as_of="2026-12-31", days=365, per_day=20) -> DataFrame:
    """Which inspector visits which overdue equipment on which day."""
    return planning.visit_plan(_tables(spark, data_dir), as_of, days, per_day, new_run_dir(spark, "unreachable"))


# ---- analytics

def criticality_by_plant_month(spark, data_dir) -> DataFrame:
    """Graded readings per plant, month and criticality, with equipment touched and worst excess."""
    return insight.criticality_by_plant_month(_tables(spark, data_dir))


def defect_type_excess_stats(spark, data_dir) -> DataFrame:
    """Per defect type: readings per criticality and excess statistics."""
    return insight.defect_type_excess_stats(_tables(spark, data_dir))


def sticker_camera_disagreement(spark, data_dir) -> DataFrame:
    """Per defect type: readings where sticker and camera disagree on a reached limit."""
    return insight.sticker_camera_disagreement(_tables(spark, data_dir))


def missing_photos(spark, data_dir) -> DataFrame:
    """Per plant and month: defect readings without usable visual, thermal or any photo."""
    return insight.missing_photos(_tables(spark, data_dir))


def defect_rise_trend(spark, data_dir) -> DataFrame:
    """Per defect: first and last rise over ambient and the change."""
    return insight.defect_rise_trend(_tables(spark, data_dir))


def hottest_readings(spark, data_dir, top=10) -> DataFrame:
    """Top readings per plant by overall excess, for repair planning."""
    return insight.hottest_readings(_tables(spark, data_dir), top)


def equipment_last_grade(spark, data_dir) -> DataFrame:
    """Per graded equipment: its latest reading's criticality and excess."""
    return insight.equipment_last_grade(_tables(spark, data_dir))


def repeat_critical_equipment(spark, data_dir) -> DataFrame:
    """Equipment graded critical in two or more inspections."""
    return insight.repeat_critical_equipment(_tables(spark, data_dir))


def worsening_equipment(spark, data_dir) -> DataFrame:
    """Equipment whose latest inspection graded worse than the one before."""
    return insight.worsening_equipment(_tables(spark, data_dir))


def open_defect_age(spark, data_dir, as_of="2026-06-30") -> DataFrame:
    """Open defects as of a date: age, readings so far, latest reading time."""
    return insight.open_defect_age(_tables(spark, data_dir), as_of)


def recurring_defects(spark, data_dir) -> DataFrame:
    """Defects registered after an earlier defect of the same unit was resolved."""
    return insight.recurring_defects(_tables(spark, data_dir))


def resolution_time_by_type(spark, data_dir) -> DataFrame:
    """How long resolved defects stayed open, per defect type of their readings."""
    return insight.resolution_time_by_type(_tables(spark, data_dir))


def load_band_mix(spark, data_dir) -> DataFrame:
    """Per plant and load band: graded readings and unknown loads."""
    return insight.load_band_mix(_tables(spark, data_dir))


def rise_quantiles_approx(spark, data_dir) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile rise over ambient per defect type."""
    return insight.rise_quantiles_approx(_tables(spark, data_dir))


def distinct_units_approx(spark, data_dir) -> DataFrame:
    """Approximate distinct equipment units read per plant and month."""
    return insight.distinct_units_approx(_tables(spark, data_dir))


def defect_backlog_by_plant_month(spark, data_dir, as_of=FLEET_END) -> DataFrame:
    """Open defects per plant at each month end up to a date, by age."""
    return insight.defect_backlog_by_plant_month(_tables(spark, data_dir), as_of)


def inspector_finding_rate(spark, data_dir) -> DataFrame:
    """Severe findings per hundred graded readings, per lead inspector and month."""
    return insight.inspector_finding_rate(_tables(spark, data_dir))


def sticker_replacement_cycle(spark, data_dir) -> DataFrame:
    """Sticker events per control point and the days between them."""
    return insight.sticker_replacement_cycle(_tables(spark, data_dir))


def unit_rise_trend_by_load(spark, data_dir) -> DataFrame:
    """How each unit's rise over ambient, normalised to full load, develops over its readings."""
    return condition.unit_rise_trend_by_load(_tables(spark, data_dir))


def limit_revision_effect(spark, data_dir, shifts=range(-20, 21)) -> DataFrame:
    """Per defect type and shift of its limits: what would grade critical or emergency."""
    return limits.limit_revision_effect(_tables(spark, data_dir), shifts)


def time_to_critical(spark, data_dir) -> DataFrame:
    """How soon motors and panels turn critical after a visit without critical findings."""
    return risk.time_to_critical(_tables(spark, data_dir))


def next_visit_risk(spark, data_dir, as_of="2026-07-01") -> DataFrame:
    """The chance that each equipment's next visit brings a critical finding; the model is written beside its error."""
    return risk.next_visit_risk(_tables(spark, data_dir), as_of, new_run_dir(spark, "visit-risk"))


def repair_effect(spark, data_dir) -> DataFrame:
    """By how much each repair cooled its unit."""
    return condition.repair_effect(_tables(spark, data_dir))


def stickers_to_renew(spark, data_dir) -> DataFrame:
    """Equipment whose next visit should bring new stickers."""
    return condition.stickers_to_renew(_tables(spark, data_dir))


def plant_severity_scorecard(spark, data_dir) -> DataFrame:
    """Severe findings per hundred points and their timely repairs, per plant and quarter."""
    return condition.plant_severity_scorecard(_tables(spark, data_dir))


def orphan_references(spark, data_dir) -> DataFrame:
    """For every reference column, how many values point at no row; the rows themselves go to a quarantine folder."""
    return insight.write_orphan_report(_tables(spark, data_dir), new_run_dir(spark, "validation"))


# ---- reports
#
# Every report takes the plants it covers: ``plants`` (ids, by default all), or
# ``inspector_id`` and ``plant_name``, which pass the access gate and give no
# rows when the inspector may not see every plant of that name.


def graded_protocol(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END, include_developing=False,
                    plants=None, inspector_id=None, plant_name=None) -> DataFrame:
    """Critical and emergency (and optionally developing) readings of the period."""
    return reports.graded_protocol(
        _tables(spark, data_dir), period_start, period_end, plants, include_developing,
        inspector_id=inspector_id, plant_name=plant_name,
    )


def _graded(tables, period_start, period_end, include_developing, plants, inspector_id, plant_name) -> DataFrame:
    return reports.graded_protocol(
        tables, period_start, period_end, plants, include_developing,
        inspector_id=inspector_id, plant_name=plant_name, ordered=False,
    )


def graded_protocol_by_access(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END,
                              include_developing=False) -> DataFrame:
    """Every inspector's graded protocols, as the access gate allows them."""
    return reports.graded_protocol_by_access(_tables(spark, data_dir), period_start, period_end, include_developing)


def reading_verdicts(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END, plants=None, inspector_id=None,
                     plant_name=None) -> DataFrame:
    """Verdict and reported rises of every graded-protocol reading."""
    return reports.reading_verdicts(
        _tables(spark, data_dir), period_start, period_end, plants, inspector_id=inspector_id, plant_name=plant_name
    )


def protocol_sections(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END, include_developing=False,
                      plants=None, inspector_id=None, plant_name=None) -> DataFrame:
    """Running numbers and section headings of the graded protocol, per plant."""
    t = _tables(spark, data_dir)
    return presentation.protocol_sections(
        _graded(t, period_start, period_end, include_developing, plants, inspector_id, plant_name)
    )


def image_manifest(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END, include_developing=False,
                   plants=None, inspector_id=None, plant_name=None) -> DataFrame:
    """One row per photo the graded protocol shows, visual first."""
    t = _tables(spark, data_dir)
    return presentation.image_manifest(
        _graded(t, period_start, period_end, include_developing, plants, inspector_id, plant_name)
    )


def protocol_header(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END, include_developing=False,
                    plants=None, inspector_id=None, plant_name=None) -> DataFrame:
    """Header of each plant's graded protocol: types, totals, inspectors, dates."""
    return reports.protocol_headers(
        _tables(spark, data_dir), period_start, period_end, plants, include_developing, inspector_id, plant_name
    )


def protocol_documents(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END, include_developing=False,
                       plants=None, inspector_id=None, plant_name=None) -> DataFrame:
    """Every plant's graded protocol as a page, written to a folder per plant; return its blocks."""
    blocks = reports.protocol_documents(
        _tables(spark, data_dir), period_start, period_end, plants, include_developing, inspector_id, plant_name
    )
    return export.write_documents(blocks, new_run_dir(spark, "documents"))


def period_protocol(spark, data_dir, period_start="2026-03-01", period_end="2026-03-31", since="2026-01-01",
                    plants=None, inspector_id=None, plant_name=None, facility_name=None,
                    equipment_path=None) -> DataFrame:
    """Defect readings of the period with shift, crew and earlier history, for a facility or folder if given."""
    return reports.period_protocol(
        _tables(spark, data_dir), period_start, period_end, since=since, plants=plants, inspector_id=inspector_id,
        plant_name=plant_name, facility_name=facility_name, equipment_path=equipment_path,
    )


def express_protocol(spark, data_dir, day="2026-03-16", since="2026-01-01", plants=None, inspector_id=None,
                     plant_name=None, facility_name=None, equipment_path=None) -> DataFrame:
    """The period protocol of one day."""
    return reports.express_protocol(
        _tables(spark, data_dir), day, since=since, plants=plants, inspector_id=inspector_id,
        plant_name=plant_name, facility_name=facility_name, equipment_path=equipment_path,
    )


def duplicate_report(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END, plants=None, inspector_id=None,
                     plant_name=None, facility_name=None, equipment_path=None) -> DataFrame:
    """Readings of duplicated open defects in the period."""
    return reports.duplicate_report(
        _tables(spark, data_dir), period_start, period_end, plants=plants, inspector_id=inspector_id,
        plant_name=plant_name, facility_name=facility_name, equipment_path=equipment_path,
    )


def service_act(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END, plants=None, inspector_id=None,
                plant_name=None) -> DataFrame:
    """Per equipment: readings in completed inspections and stickers installed in the period."""
    return reports.service_act(
        _tables(spark, data_dir), period_start, period_end, plants=plants, inspector_id=inspector_id, plant_name=plant_name
    )


def act_lines(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END, service_type=presentation.ALL_SERVICES,
              plants=None, inspector_id=None, plant_name=None) -> DataFrame:
    """The service act as service lines with each plant's wording."""
    t = _tables(spark, data_dir)
    terms = presentation.plant_terms(t.plant, t.plant_reference)
    act = reports.service_act(t, period_start, period_end, plants=plants, inspector_id=inspector_id, plant_name=plant_name)
    return presentation.act_lines(act, terms, service_type)


def plant_terms(spark, data_dir) -> DataFrame:
    """Each plant's service wording and signatories, falling back to the default record."""
    t = _tables(spark, data_dir)
    return presentation.plant_terms(t.plant, t.plant_reference)


def signatory_rows(spark, data_dir) -> DataFrame:
    """One row per signatory of each plant's act, in listed order."""
    return presentation.signatory_rows(plant_terms(spark, data_dir))


def coverage_per_visit(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END, plants=None, inspector_id=None,
                       plant_name=None) -> DataFrame:
    """Point and sticker totals per facility and folder, once per visit."""
    return reports.coverage_per_visit(
        _tables(spark, data_dir), period_start, period_end, plants=plants, inspector_id=inspector_id, plant_name=plant_name
    )


def coverage_summary(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END, plants=None, inspector_id=None,
                     plant_name=None) -> DataFrame:
    """Point and sticker totals per facility and folder over equipment inspected, once each."""
    return reports.coverage_summary(
        _tables(spark, data_dir), period_start, period_end, plants=plants, inspector_id=inspector_id, plant_name=plant_name
    )


def facility_breaks(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END, plants=None, inspector_id=None,
                    plant_name=None) -> DataFrame:
    """The period summary with the first row of each facility marked."""
    return presentation.facility_breaks(
        coverage_summary(spark, data_dir, period_start, period_end, plants, inspector_id, plant_name)
    )


def inspection_dates(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END, plants=None, inspector_id=None,
                     plant_name=None) -> DataFrame:
    """Days with an inspection in the period, for the protocol header."""
    return reports.inspection_dates(
        _tables(spark, data_dir), period_start, period_end, plants=plants, inspector_id=inspector_id, plant_name=plant_name
    )


def work_report(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END) -> DataFrame:
    """Per worked day: aligned arrays over its shifts (lead, plant, crew, hours, share, stickers, points, inspections)."""
    return reports.work_report(_tables(spark, data_dir), period_start, period_end)


# ---- curated tables and exports


def _export(data_dir: str, table: str) -> str:
    """A pattern for exactly one table's file or folder, as file streams need a folder or a pattern."""
    return f"{data_dir.rstrip('/')}/{{{table}}}.parquet"


def step_merge(spark, data_dir) -> DataFrame:
    """Merge the reading export of ``data_dir`` into a fresh curated step table."""
    table = new_run_dir(spark, "curated") + "/inspection_step"
    return curate.merge_steps(spark, _export(data_dir, "inspection_step"), table)


def installation_merge(spark, data_dir) -> DataFrame:
    """Merge the installation export of ``data_dir`` into a fresh curated installation table."""
    table = new_run_dir(spark, "curated") + "/sticker_installation"
    return curate.merge_installations(spark, _export(data_dir, "sticker_installation"), table)


def curated_load(spark, data_dir) -> DataFrame:
    """Load all exports into one consistent set of tables; count what was read, copied, quarantined and loaded."""
    return curate.load_exports(_tables(spark, data_dir), new_run_dir(spark, "load"))


def defect_consolidation(spark, data_dir) -> DataFrame:
    """Merge defects registered more than once into the oldest registration."""
    return curate.consolidate_defects(_tables(spark, data_dir), new_run_dir(spark, "consolidated"))


def report_export(spark, data_dir, period_start=FLEET_START, period_end=FLEET_END) -> DataFrame:
    """Write every report dataset of the period for all plants; return the manifest of written tables.

    The period and express protocols are written in two tables each: their
    rows, and each earlier reading of the rows' equipment once. Rows that hold
    the whole history would repeat it for every reading of a motor.
    """
    t = _tables(spark, data_dir)
    out = new_run_dir(spark, "reports")
    view_path = out + "/equipment_view"
    t = t.with_table("equipment_view", hierarchy.write_equipment_view(t, view_path))
    start = as_date(period_start)
    graded = write_once(reports.graded_protocol(t, period_start, period_end, ordered=False), "graded")
    summary = reports.coverage_summary(t, period_start, period_end)
    act = reports.service_act(t, period_start, period_end)
    # Histories begin a year before the period; the year before a leap year's 29 February has no such day.
    since = start.replace(year=start.year - 1, day=min(start.day, 28 if start.month == 2 else 31))
    period, period_history = reports.period_readings(t, period_start, period_end, since=since)
    express, express_history = reports.period_readings(t, period_end, period_end, since=start)
    datasets = {
        "graded_protocol": (graded, "plant_id"),
        "graded_protocol_by_access": (reports.graded_protocol_by_access(t, period_start, period_end), "inspector_id"),
        "reading_verdicts": reports.reading_verdicts(t, period_start, period_end),
        "protocol_sections": (presentation.protocol_sections(graded), "plant_id"),
        "image_manifest": presentation.image_manifest(graded),
        "protocol_header": reports.protocol_headers(t, period_start, period_end),
        "period_protocol": (period, "plant_id"),
        "period_history": period_history,
        "express_protocol": express.orderBy(*reports.period_order()),
        "express_history": express_history,
        "duplicate_report": (reports.duplicate_report(t, period_start, period_end, ordered=False), "plant_id"),
        "service_act": act,
        "act_lines": presentation.act_lines(act, presentation.plant_terms(t.plant, t.plant_reference)),
        "coverage_per_visit": reports.coverage_per_visit(t, period_start, period_end),
        "coverage_summary": summary,
        "facility_breaks": presentation.facility_breaks(summary),
        "inspection_dates": reports.inspection_dates(t, period_start, period_end),
        "work_report": reports.work_report(t, period_start, period_end),
    }
    return export.write_report(spark, datasets, out)


# ---- streaming


def streaming_reading_grades(spark, data_dir) -> DataFrame:
    """Grade the reading export as a stream, each step once; return the landed result."""
    run, tables = new_run_dir(spark, "stream-grades"), _tables(spark, data_dir)
    streams.stream_reading_grades(
        spark, tables, _export(data_dir, "inspection_step"), run + "/out", run + "/checkpoint"
    )
    return streams.read_reading_grades(spark, tables, run + "/out")


def streaming_critical_alerts(spark, data_dir) -> DataFrame:
    """Keep one alert per defect for its earliest critical reading, as a stream."""
    run, tables = new_run_dir(spark, "stream-alerts"), _tables(spark, data_dir)
    streams.stream_critical_alerts(
        spark, tables, _export(data_dir, "inspection_step"), run + "/out", run + "/checkpoint"
    )
    return streams.read_critical_alerts(spark, tables, run + "/out")


def streaming_daily_work(spark, data_dir) -> DataFrame:
    """Keep per-day, per-inspector visit and reading counts up to date from two streams."""
    run = new_run_dir(spark, "stream-daily")
    streams.stream_daily_work(
        spark, _export(data_dir, "inspection"), _export(data_dir, "inspection_step"),
        run + "/out", run + "/checkpoint",
    )
    return streams.read_daily_work(spark, run + "/out")


def streaming_duplicate_defects(spark, data_dir) -> DataFrame:
    """Maintain the duplicate open-defect groups as registrations stream in."""
    run = new_run_dir(spark, "stream-duplicates")
    streams.stream_duplicate_defects(spark, _export(data_dir, "equipment_defect"), run + "/out", run + "/checkpoint")
    return streams.read_duplicate_defects(spark, run + "/out")


def protocol_archive(spark, data_dir) -> DataFrame:
    """Keep every plant's monthly graded protocol current as four exports stream in; return what each one holds."""
    run = new_run_dir(spark, "archive")
    exports = {name: _export(data_dir, name) for name in archive.STREAMED}
    archive.keep_protocols(spark, _tables(spark, data_dir), exports, run + "/out", run + "/checkpoint")
    return archive.current_protocols(spark, run + "/out")
