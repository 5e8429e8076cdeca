"""Datasets without an exact reference query: approximations, wording, lines, export, quarantine."""

import math
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from thermograde import jobs
from thermograde.operators import insight, readings
from thermograde.plans import reports
from thermograde.sources import Tables


def test_distinct_units_within_five_percent(spark):
    t = Tables(spark, data_dir("odd"))
    rows = readings.defect_readings_wide(t)
    exact = rows.groupBy("plant_id", F.trunc(F.to_date("started_at"), "month").alias("month")).agg(
        F.count_distinct("equipment_id", F.coalesce("unit_name", F.lit("\u0001null"))).alias("exact")
    )
    got = insight.distinct_units_approx(t).join(exact, ["plant_id", "month"], "full").collect()
    assert got
    for r in got:
        assert r["units"] is not None and r["exact"] is not None
        assert abs(r["units"] - r["exact"]) <= 0.05 * r["exact"] + 1e-9


def test_rise_quantiles_within_rank_tolerance(spark):
    t = Tables(spark, data_dir("odd"))
    g = readings.reading_grades(t, keep_step_columns=True).where(F.col("t_observed_excess").isNotNull())
    values = {}
    for r in g.select("defect_type_id", "t_observed_excess").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in insight.rise_quantiles_approx(t).collect():
        vals = sorted(values[r["defect_type_id"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_reports_take_a_scope(spark):
    path = data_dir("sf0.001")
    t = Tables(spark, path)
    every = jobs.graded_protocol(spark, path)
    plants = [r["plant_id"] for r in every.select("plant_id").distinct().orderBy("plant_id").limit(2).collect()]
    part = jobs.graded_protocol(spark, path, plants=plants)
    assert part.count() == every.where(F.col("plant_id").isin(plants)).count() > 0
    headers = jobs.protocol_header(spark, path, plants=plants).collect()
    assert sorted(r["plant_id"] for r in headers) == plants
    # an inspector without any grant sees nothing
    nobody = t.inspector.where("plant_ids is null or size(plant_ids) = 0").first()["id"]
    name = t.plant.where(F.col("id") == plants[0]).first()["name"]
    assert jobs.graded_protocol(spark, path, inspector_id=nobody, plant_name=name).isEmpty()
    assert jobs.protocol_header(spark, path, inspector_id=nobody, plant_name=name).isEmpty()


def test_row_numbers_do_not_depend_on_a_shared_exchange(spark):
    from thermograde.operators.common import row_numbers, running_max_before

    rows = spark.range(60_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"), "id").repartition(7)
    before = spark.conf.get("spark.sql.exchange.reuse")
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            numbered = row_numbers(rows, ["g"], [F.col("v"), F.col("id")])
            per_group = numbered.groupBy("g").agg(F.count_distinct("row_number"), F.min("row_number"), F.max("row_number"))
            assert sorted(map(tuple, per_group.collect())) == [(g, 20_000, 1, 20_000) for g in range(3)]
            highest = running_max_before(rows, ["g"], [F.col("id")], "id", "m")
            assert highest.count() == 60_000
            assert highest.where("id >= 3 and m != id - 3").isEmpty()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_looping_parents_have_no_path(spark):
    from thermograde.operators.hierarchy import equipment_tree

    links = {1: None, 2: 1, 3: 2, 4: 5, 5: 6, 6: 4, 7: 6, 8: 8, 9: 99, 10: 7}
    rows = [(i, p, f"n{i}") for i, p in links.items()]
    equipment = spark.createDataFrame(rows, "id bigint, parent_id bigint, name string")
    tables = Tables(spark, "unused").with_table("equipment", equipment)
    tree = {r["id"]: (r["equipment_path"], r["equipment_depth"]) for r in equipment_tree(tables).collect()}
    assert tree[3] == ("n1 > n2 > n3", 3)
    assert all(tree[i] == (None, None) for i in (4, 5, 6, 7, 8, 9, 10))


def test_report_export_writes_every_dataset(spark):
    manifest = {r["dataset"]: r for r in jobs.report_export(spark, data_dir("sf0.001")).collect()}
    written = {"graded_protocol", "period_protocol", "express_protocol", "act_lines", "protocol_sections", "image_manifest"}
    assert written | {"reading_verdicts", "facility_breaks", "service_act", "work_report"} <= set(manifest)
    graded = jobs.graded_protocol(spark, data_dir("sf0.001")).count()
    assert manifest["graded_protocol"]["rows"] == graded
    assert manifest["graded_protocol"]["partition_by"] == "plant_id"
    assert os.path.isdir(manifest["graded_protocol"]["path"].replace("file:", ""))
    # Earlier readings have tables of their own, and no row repeats them.
    for name in ("period", "express"):
        rows, earlier = (spark.read.parquet(manifest[f"{name}_{part}"]["path"]) for part in ("protocol", "history"))
        assert set(rows.columns) | set(earlier.columns) == {"equipment_id", *reports.PERIOD_COLUMNS}
        assert set(rows.columns) & set(earlier.columns) == {"equipment_id", "step_id"}


def test_orphan_report_quarantines_rows(spark, workdir):
    t = Tables(spark, data_dir("odd"))
    counts = {r["reference"]: r for r in insight.write_orphan_report(t, workdir).collect()}
    assert len(counts) == len(insight.REFERENCES)
    for reference, _target in insight.REFERENCES:
        q = spark.read.parquet(os.path.join(workdir, "quarantine", reference))
        assert q.count() == counts[reference]["orphans"]
