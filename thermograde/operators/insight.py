"""Fleet analytics over graded readings, defects and equipment.

Trends, rankings and data checks that a maintenance team runs across all
plants. Per-key results use partial aggregations (``min``/``max`` of a
struct picks a row by an order without sorting its group), and ranking
windows are partitioned finely enough that no key gathers its group in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from thermograde.functions.time import month_of, ts_lit
from thermograde.operators import readings
from thermograde.operators.common import is_live, running_max_before, unique_by_id


def graded_fleet(tables) -> DataFrame:
    """Graded readings of registered live defects, fleet-wide (reading grades within defect readings)."""
    return readings.graded_defect_readings(tables)


def criticality_by_plant_month(tables) -> DataFrame:
    """Graded readings per plant, month and criticality, with equipment touched and worst excess."""
    g = graded_fleet(tables)
    return g.groupBy("plant_id", month_of(F.col("started_at")).alias("month"), "criticality").agg(
        F.count("*").alias("readings"),
        F.count_distinct("equipment_id").alias("equipment"),
        F.max("t_over_max_excess").alias("max_excess"),
    )


def defect_type_excess_stats(tables) -> DataFrame:
    """Per defect type: readings, counts per criticality, mean and largest excess."""
    g = readings.reading_grades(tables, keep_step_columns=True)
    return g.groupBy("defect_type_id").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("criticality") == "CRITICAL").alias("critical"),
        F.count_if(F.col("criticality") == "EMERGENCY").alias("emergency"),
        F.count_if(F.col("criticality") == "DEVELOPING").alias("developing"),
        F.avg("t_over_max_excess").alias("mean_excess"),
        F.max("t_over_max_excess").alias("max_excess"),
    )


def sticker_camera_disagreement(tables) -> DataFrame:
    """Per defect type: readings where only the sticker, only the camera, or both reached a limit."""
    g = readings.reading_grades(tables, keep_step_columns=True)
    s, c = F.col("criticality_sticker_numeric"), F.col("criticality_load_numeric")
    return g.groupBy("defect_type_id").agg(
        F.count("*").alias("readings"),
        F.count_if((s == 2) & (c == 3)).alias("sticker_only"),
        F.count_if((c <= 2) & (s == 3) & (F.col("is_sticker_present") == F.lit(True))).alias("camera_only"),
        F.count_if((s <= 2) & (c <= 2)).alias("both"),
    )


def missing_photos(tables) -> DataFrame:
    """Per plant and month: defect readings lacking a usable visual, thermal or any photo."""
    rows = readings.defect_readings_wide(tables).select("step_id", "plant_id", "started_at")
    kinds = readings.usable_images(tables).groupBy(F.col("inspection_step_id").alias("step_id")).agg(
        F.max(F.col("image_type") == "VISUAL").alias("has_visual"),
        F.max(F.col("image_type") == "THERMAL").alias("has_thermal"),
    )
    joined = rows.join(kinds, "step_id", "left")
    hv = F.coalesce("has_visual", F.lit(False))
    ht = F.coalesce("has_thermal", F.lit(False))
    return joined.groupBy("plant_id", month_of(F.col("started_at")).alias("month")).agg(
        F.count("*").alias("readings"),
        F.count_if(~hv).alias("no_visual"),
        F.count_if(~ht).alias("no_thermal"),
        F.count_if(~hv & ~ht).alias("no_images"),
    )


def defect_rise_trend(tables) -> DataFrame:
    """Per defect with two or more readings: first and last rise over ambient and the change."""
    steps = readings.live_steps(
        tables, F.col("defect_id").isNotNull() & F.col("t_observed").isNotNull() & F.col("t_environment").isNotNull()
    ).join(readings.live_inspections(tables).select(F.col("id").alias("inspection_id")), "inspection_id", "left_semi")
    entry = F.struct("started_at", "step_id", (F.col("t_observed") - F.col("t_environment")).alias("rise"))
    per = steps.groupBy("defect_id").agg(
        F.count("*").alias("readings"), F.min(entry).alias("first"), F.max(entry).alias("last")
    )
    return per.where(F.col("readings") >= 2).select(
        "defect_id",
        "readings",
        F.col("first.started_at").alias("first_at"),
        F.col("last.started_at").alias("last_at"),
        F.col("first.rise").alias("first_rise"),
        F.col("last.rise").alias("last_rise"),
        (F.col("last.rise") - F.col("first.rise")).cast("decimal(10,2)").alias("change"),
    )


def hottest_readings(tables, top: int = 10) -> DataFrame:
    """The ``top`` readings per plant by overall excess (ties by step id), for repair planning.

    Each partition of the graded readings first keeps its own best ``top``
    per plant, so the final ranking sees at most ``top`` rows per plant and
    partition instead of a plant's whole history.
    """
    g = graded_fleet(tables).select("plant_id", "step_id", "equipment_id", "t_over_max_excess", "criticality")
    order = [F.col("t_over_max_excess").desc(), F.col("step_id").asc()]
    local = (
        g.withColumn("__pid", F.spark_partition_id())
        .withColumn("__r", F.row_number().over(Window.partitionBy("__pid", "plant_id").orderBy(*order)))
        .where(F.col("__r") <= top)
        .drop("__pid", "__r")
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("plant_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select(
        "plant_id", F.col("rank").cast("int").alias("rank"), "step_id", "equipment_id", "t_over_max_excess", "criticality"
    )


def equipment_last_grade(tables) -> DataFrame:
    """Per graded equipment: its latest reading's criticality and excess, and its reading count."""
    g = graded_fleet(tables)
    last = F.struct(
        F.col("step_started_at").alias("ts"), F.col("step_id").alias("id"), "criticality", "t_over_max_excess"
    )
    per = g.groupBy("equipment_id").agg(F.count("*").alias("readings"), F.max(last).alias("l"))
    return per.select(
        "equipment_id",
        F.col("l.id").alias("last_step_id"),
        F.col("l.ts").alias("last_read_at"),
        F.col("l.criticality").alias("criticality"),
        F.col("l.t_over_max_excess").alias("t_over_max_excess"),
        "readings",
    )


def repeat_critical_equipment(tables) -> DataFrame:
    """Equipment graded critical in two or more inspections, with first and last such visit."""
    g = graded_fleet(tables).where(F.col("criticality_numeric") == 1)
    visits = g.select("equipment_id", "inspection_id", "started_at").distinct()
    per = visits.groupBy("equipment_id").agg(
        F.count("*").alias("inspections"), F.min("started_at").alias("first_at"), F.max("started_at").alias("last_at")
    )
    return per.where(F.col("inspections") >= 2)


def worsening_equipment(tables) -> DataFrame:
    """Equipment whose latest inspection graded worse than the one before it."""
    g = graded_fleet(tables)
    per_visit = g.groupBy("equipment_id", "inspection_id", "started_at").agg(
        F.min("criticality_numeric").alias("grade")
    )
    visit = F.struct(F.col("started_at").alias("ts"), F.col("inspection_id").alias("id"), "grade")
    last = per_visit.groupBy("equipment_id").agg(F.max(visit).alias("l"), F.count("*").alias("n"))
    prev = (
        per_visit.join(last.select("equipment_id", F.col("l.id").alias("last_id")), "equipment_id")
        .where(F.col("inspection_id") != F.col("last_id"))
        .groupBy("equipment_id")
        .agg(F.max(visit).alias("p"))
    )
    return (
        last.where(F.col("n") >= 2)
        .join(prev, "equipment_id")
        .where(F.col("l.grade") < F.col("p.grade"))
        .select(
            "equipment_id",
            F.col("l.id").alias("last_inspection_id"),
            F.col("p.grade").cast("int").alias("previous_grade"),
            F.col("l.grade").cast("int").alias("last_grade"),
        )
    )


def open_defect_age(tables, as_of) -> DataFrame:
    """Open defects as of a date: age in days, readings so far and the latest reading time."""
    cutoff = ts_lit(as_of, 1)
    defects = tables.equipment_defect.where(
        is_live() & (F.col("status") == F.lit("DETECTED")) & (F.col("detected_at") < cutoff)
    ).select(F.col("id").alias("defect_id"), "equipment_id", "unit_name", "detected_at")
    steps = readings.live_steps(tables, F.col("defect_id").isNotNull() & (F.col("started_at") < cutoff)).join(
        readings.live_inspections(tables).select(F.col("id").alias("inspection_id")), "inspection_id", "left_semi"
    )
    per = steps.groupBy("defect_id").agg(F.count("*").alias("readings"), F.max("started_at").alias("last_read_at"))
    return defects.join(per, "defect_id", "left").select(
        "defect_id",
        "equipment_id",
        "unit_name",
        F.datediff(F.lit(str(as_of)).cast("date"), F.to_date("detected_at")).cast("int").alias("age_days"),
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        "last_read_at",
    )


def recurring_defects(tables) -> DataFrame:
    """Defects registered after an earlier defect of the same equipment unit was resolved.

    For each defect, the previous one is the resolved defect of the same pair
    with the latest resolution before its detection (ties: larger id).
    Resolutions and detections form one time line per pair, and each
    detection takes the largest resolution before it; the running maximum is
    computed over range partitions with a carry between them, so a pair with
    very many registrations is still spread over many tasks.
    """
    d = tables.equipment_defect.where(is_live() & F.col("unit_name").isNotNull()).select(
        F.col("id").alias("defect_id"), "equipment_id", "unit_name", "status", "detected_at", "resolved_at"
    )
    resolved = d.where((F.col("status") == F.lit("RESOLVED")) & F.col("resolved_at").isNotNull())
    res_ev = resolved.select(
        "equipment_id", "unit_name", F.col("resolved_at").alias("t"), F.lit(0).alias("kind"),
        F.col("defect_id").alias("ev_id"), F.struct(F.col("resolved_at").alias("ts"), F.col("defect_id").alias("id")).alias("res"),
    )
    det_ev = d.select(
        "equipment_id", "unit_name", F.col("detected_at").alias("t"), F.lit(1).alias("kind"),
        F.col("defect_id").alias("ev_id"), F.lit(None).cast("struct<ts:timestamp_ntz,id:bigint>").alias("res"),
    )
    # A resolution at exactly the detection time is not earlier, so detections sort first at equal times.
    order = [F.col("t").asc(), F.col("kind").desc(), F.col("ev_id").asc()]
    events = running_max_before(res_ev.unionByName(det_ev), ["equipment_id", "unit_name"], order, "res", "prev")
    hits = events.where((F.col("kind") == 1) & F.col("prev").isNotNull() & (F.col("prev.ts") < F.col("t")))
    return hits.select(
        F.col("ev_id").alias("defect_id"),
        "equipment_id",
        "unit_name",
        F.col("prev.id").alias("previous_defect_id"),
        F.floor(F.timestamp_diff("SECOND", F.col("prev.ts"), F.col("t")) / 86400).cast("int").alias("days_after"),
    )


def resolution_time_by_type(tables) -> DataFrame:
    """Per defect type of their readings: resolved defects, mean and longest time open in days."""
    d = tables.equipment_defect.where(
        is_live() & (F.col("status") == F.lit("RESOLVED")) & F.col("detected_at").isNotNull() & F.col("resolved_at").isNotNull()
    ).select(
        F.col("id").alias("defect_id"),
        (F.timestamp_diff("MICROSECOND", F.col("detected_at"), F.col("resolved_at")).cast("double") / 8.64e10).alias("days"),
    )
    types = (
        readings.live_steps(tables, F.col("defect_id").isNotNull() & F.col("defect_type_id").isNotNull())
        .join(readings.live_inspections(tables).select(F.col("id").alias("inspection_id")), "inspection_id", "left_semi")
        .select("defect_id", "defect_type_id")
        .distinct()
    )
    return types.join(d, "defect_id").groupBy("defect_type_id").agg(
        F.count("*").alias("defects"), F.avg("days").alias("mean_days"), F.max("days").alias("max_days")
    )


def load_band_mix(tables) -> DataFrame:
    """Per plant and load band: graded readings and how many had no known load."""
    g = graded_fleet(tables)
    return g.groupBy("plant_id", "load_factor_range").agg(
        F.count("*").alias("readings"), F.count_if(F.col("load_factor").isNull()).alias("unknown_load")
    )


def rise_quantiles_approx(tables, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of the rise over ambient per defect type.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries, so a type's readings are never gathered in one place;
    its rank error is at most ``1 / accuracy`` of the group.
    """
    g = readings.reading_grades(tables, keep_step_columns=True).where(F.col("t_observed_excess").isNotNull())
    q = F.percentile_approx("t_observed_excess", [0.5, 0.9, 0.99], accuracy)
    return g.groupBy("defect_type_id").agg(F.count("*").alias("n"), q.alias("q")).select(
        "defect_type_id",
        "n",
        F.col("q")[0].cast("decimal(9,2)").alias("p50"),
        F.col("q")[1].cast("decimal(9,2)").alias("p90"),
        F.col("q")[2].cast("decimal(9,2)").alias("p99"),
    )


def distinct_units_approx(tables, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct (equipment, unit) pairs read per plant and month.

    A mergeable HyperLogLog sketch per group (DataSketches, ``2**lg_config_k``
    buckets): partial sketches are built on the map side and merged, so no
    group's values are gathered. Small groups stay in the sketch's exact
    coupon mode; large ones have a relative error near ``1.04 / sqrt(2**k)``
    (about 1% at the default).
    """
    rows = readings.defect_readings_wide(tables)
    pair = F.concat_ws("\u0000", F.col("equipment_id").cast("string"), F.coalesce(F.col("unit_name"), F.lit("\u0001null")))
    return rows.groupBy("plant_id", month_of(F.col("started_at")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_config_k)).alias("units")
    )


def defect_backlog_by_plant_month(tables, as_of) -> DataFrame:
    """Open defects per plant at the end of every month up to ``as_of``, with those older than 30, 90 and 365 days.

    A defect is open at an instant when it was detected before it and is
    still DETECTED, or was resolved at or after it. Each live defect is
    expanded into the month ends it stays open (its own range, never matched
    against a calendar), and the counts are partial aggregations per plant
    and month.
    """
    last_month = F.trunc(F.lit(str(as_of)).cast("date"), "month")
    d = tables.equipment_defect.where(is_live()).select(
        "equipment_id", "detected_at", "resolved_at", "status"
    )
    first = F.trunc(F.to_date("detected_at"), "month")
    # Open at the end of month m means resolved at or after the first day of m + 1.
    until = F.when(
        F.col("resolved_at").isNotNull(), F.least(last_month, F.add_months(F.trunc(F.to_date("resolved_at"), "month"), -1))
    ).when(F.col("status") == F.lit("DETECTED"), last_month)
    months = d.select(
        "equipment_id",
        "detected_at",
        F.explode(F.when(first <= until, F.sequence(first, until, F.expr("INTERVAL 1 MONTH")))).alias("month"),
    )
    plants = tables.equipment_view.select(F.col("id").alias("equipment_id"), "plant_id")
    month_end = F.add_months(F.col("month"), 1).cast("timestamp_ntz")

    def older(days: int):
        return F.count_if(F.col("detected_at") < month_end - F.expr(f"INTERVAL {days} DAYS"))

    return (
        months.join(plants, "equipment_id", "left")
        .groupBy("plant_id", "month")
        .agg(
            F.count("*").alias("open_defects"),
            older(30).alias("older_30"),
            older(90).alias("older_90"),
            older(365).alias("older_365"),
        )
    )


def inspector_finding_rate(tables) -> DataFrame:
    """Per lead inspector and month: graded defect readings, severe ones, and severe per hundred readings."""
    g = graded_fleet(tables)
    return (
        g.groupBy("inspector_id", month_of(F.col("started_at")).alias("month"))
        .agg(F.count("*").alias("readings"), F.count_if(F.col("criticality_numeric") <= 2).alias("severe"))
        .withColumn("severe_per_100", F.col("severe") * 100.0 / F.col("readings"))
    )


def sticker_replacement_cycle(tables) -> DataFrame:
    """Per control point: sticker events (installations and replacements) and the days between successive ones.

    Events are ordered by time; the previous event's time is the largest
    time before it, taken over range partitions with a carry, so even a
    control point with very many events is spread over several tasks.
    """
    from thermograde.functions.time import hours_between

    ev = unique_by_id(
        tables.sticker_installation.where(F.col("kind").isin("INSTALLATION", "REPLACEMENT")), "id"
    ).select("id", "control_point_id", "installed_at")
    order = [F.col("installed_at").asc(), F.col("id").asc()]
    gaps = running_max_before(ev, ["control_point_id"], order, "installed_at", "previous_at").withColumn(
        "gap_days", hours_between(F.col("previous_at"), F.col("installed_at")) / 24.0
    )
    return gaps.groupBy("control_point_id").agg(
        F.count("*").alias("events"),
        F.avg("gap_days").alias("mean_days_between"),
        F.max("gap_days").alias("max_days_between"),
    )


REFERENCES = [  # (reference column, referenced table): every foreign key of the tables
    ("inspection.equipment_id", "equipment"),
    ("inspection.inspector_id", "inspector"),
    ("inspection_step.inspection_id", "inspection"),
    ("inspection_step.defect_id", "equipment_defect"),
    ("inspection_step.defect_type_id", "defect_type"),
    ("image.inspection_step_id", "inspection_step"),
    ("control_point.equipment_id", "equipment"),
    ("equipment.parent_id", "equipment"),
    ("equipment.facility_id", "facility"),
    ("facility.plant_id", "plant"),
    ("sticker_installation.control_point_id", "control_point"),
    ("sticker_installation.inspector_id", "inspector"),
    ("work_log.inspector_id", "inspector"),
    ("work_log.plant_id", "plant"),
    ("equipment_defect.equipment_id", "equipment"),
]


def references_of(table: str) -> list[tuple[str, str]]:
    """(column, referenced table) of every reference of ``table``."""
    return [(name.partition(".")[2], target) for name, target in REFERENCES if name.partition(".")[0] == table]


def with_orphans(tables, table: str) -> DataFrame:
    """All rows of ``table`` with ``orphans``, the references of the row that name no row of their table."""
    rows, found = tables.table(table), []
    for column, target in references_of(table):
        known = tables.table(target).select(F.col("id").alias(f"__{column}")).distinct()
        rows = rows.join(known, F.col(column) == F.col(f"__{column}"), "left")
        missing = F.col(column).isNotNull() & F.col(f"__{column}").isNull()
        found.append(F.when(missing, F.lit(f"{table}.{column}")))
    return rows.select(*tables.table(table).columns, F.array_compact(F.array(*found)).alias("orphans"))


def write_orphan_report(tables, out_dir: str) -> DataFrame:
    """Count every reference's orphans and write the rows to quarantine folders, one per table and one per reference.

    Each table is read and checked once: the counts are observed while its
    orphan rows are written. They are written as a validation table too,
    which is returned: ``reference``, ``refs`` and ``orphans``; repeated rows
    count again.
    """
    base, counts = out_dir.rstrip("/"), {}
    for table in dict.fromkeys(name.partition(".")[0] for name, _ in REFERENCES):
        seen = Observation()
        checked = with_orphans(tables, table)
        names = {column: f"{table}.{column}" for column, _ in references_of(table)}
        sums = [F.count(column).alias(name) for column, name in names.items()]
        sums += [F.count_if(F.array_contains("orphans", name)).alias(f"no {name}") for name in names.values()]
        orphans = checked.observe(seen, *sums).select("*", F.explode("orphans").alias("reference")).drop("orphans")
        orphans.write.partitionBy("reference").parquet(f"{base}/quarantine/{table}")
        counts |= seen.get
        found = tables.spark.read.schema(orphans.schema).parquet(f"{base}/quarantine/{table}")
        for name in names.values():
            found.where(F.col("reference") == name).drop("reference").write.parquet(f"{base}/quarantine/{name}")
    report = [(name, counts[name], counts[f"no {name}"]) for name, _ in REFERENCES]
    written = tables.spark.createDataFrame(report, "reference string, refs long, orphans long").coalesce(1)
    written.write.parquet(f"{base}/counts")
    return tables.spark.read.parquet(f"{base}/counts")
