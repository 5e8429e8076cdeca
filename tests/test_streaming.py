"""Streaming jobs and curated merges: stop, restart, late and repeated rows, same final result."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from thermograde import schemas
from thermograde.operators import readings
from thermograde.plans import curate
from thermograde.sources import Tables
from thermograde.streaming import jobs as streams


def split_export(spark, table, folder, parts):
    """Write ``table`` of the odd folder as ``parts`` export files, copies and late rows included."""
    df = spark.read.schema(schemas.TABLES[table]).parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
    pieces = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"part-{i:03d}")
        piece.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def stage(paths, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(folder, os.path.basename(p) + "-" + f)
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_grades_stream_restarts_without_loss_or_duplicates(spark, workdir):
    t = Tables(spark, data_dir("odd"))
    parts = split_export(spark, "inspection_step", os.path.join(workdir, "parts"), 4)
    src = os.path.join(workdir, "incoming")
    sink, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    stage(parts, src, 2)
    streams.stream_reading_grades(spark, t, src, sink, ckpt)
    stage(parts, src, 4)
    streams.stream_reading_grades(spark, t, src, sink, ckpt)  # restart from the checkpoint
    streams.stream_reading_grades(spark, t, src, sink, ckpt)  # nothing new: nothing added
    got = streams.read_reading_grades(spark, t, sink)
    want = readings.reading_grades(t).select("step_id", "criticality_numeric", "criticality", "t_over_max_excess")
    assert got.count() == got.select("step_id").distinct().count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_alerts_and_daily_work_equal_batch(spark, workdir):
    t = Tables(spark, data_dir("odd"))
    step_parts = split_export(spark, "inspection_step", os.path.join(workdir, "sp"), 3)
    visit_parts = split_export(spark, "inspection", os.path.join(workdir, "vp"), 3)
    steps_in, visits_in = os.path.join(workdir, "steps"), os.path.join(workdir, "visits")
    # readings arrive before their visits
    stage(step_parts, steps_in, 3)
    stage(visit_parts, visits_in, 1)
    streams.stream_daily_work(spark, visits_in, steps_in, os.path.join(workdir, "dw"), os.path.join(workdir, "dwc"))
    stage(visit_parts, visits_in, 3)
    streams.stream_daily_work(spark, visits_in, steps_in, os.path.join(workdir, "dw"), os.path.join(workdir, "dwc"))
    got = streams.read_daily_work(spark, os.path.join(workdir, "dw"))
    insp = t.inspection.where((F.col("is_deleted") == F.lit(False)) & (F.col("status") == "COMPLETED"))
    per = readings.live_steps(t).groupBy("inspection_id").agg(F.count("*").alias("n"))
    want = (insp.join(per, F.col("id") == F.col("inspection_id"), "left")
            .groupBy(F.to_date("started_at").alias("day"), "inspector_id")
            .agg(F.count("*").alias("inspections"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("readings")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    streams.stream_critical_alerts(spark, t, steps_in, os.path.join(workdir, "al"), os.path.join(workdir, "alc"))
    alerts = streams.read_critical_alerts(spark, t, os.path.join(workdir, "al")).select("defect_id", "step_id")
    critical = readings.reading_grades(t).where("defect_id is not null and criticality_numeric = 1")
    times = t.inspection_step.select(F.col("id").alias("step_id"), "started_at").distinct()
    first = F.min_by("step_id", F.struct("started_at", "step_id")).alias("step_id")
    earliest = critical.join(times, "step_id").groupBy("defect_id").agg(first)
    assert alerts.exceptAll(earliest).count() == 0 and earliest.exceptAll(alerts).count() == 0


def test_readings_that_come_before_their_visit_or_defect_type_are_graded_and_alerted(spark, workdir):
    t, before = Tables(spark, data_dir("odd")), os.path.join(workdir, "before")
    for name in ("plant", "facility", "inspector"):
        getattr(t, name).write.parquet(os.path.join(before, f"{name}.parquet"))
    t.defect_type.where("id % 2 = 0").write.parquet(os.path.join(before, "defect_type.parquet"))
    t.inspection.limit(0).write.parquet(os.path.join(before, "inspection.parquet"))
    early, src = Tables(spark, before), os.path.join(workdir, "incoming")
    stage(split_export(spark, "inspection_step", os.path.join(workdir, "parts"), 1), src, 1)
    grades, alerts = os.path.join(workdir, "grades"), os.path.join(workdir, "alerts")
    streams.stream_reading_grades(spark, early, src, grades, grades + "-ckpt")
    streams.stream_critical_alerts(spark, early, src, alerts, alerts + "-ckpt")
    assert streams.read_reading_grades(spark, early, grades).count() == 0
    want = readings.reading_grades(t)
    columns = ["step_id", "criticality_numeric", "t_over_max_excess"]
    graded = streams.read_reading_grades(spark, t, grades).select(columns)
    assert sorted(graded.collect(), key=str) == sorted(want.select(columns).collect(), key=str) != []
    defects = want.where("defect_id is not null and criticality_numeric = 1").select("defect_id").distinct()
    found = streams.read_critical_alerts(spark, t, alerts).select("defect_id")
    assert found.exceptAll(defects).count() == 0 and defects.exceptAll(found).count() == 0


def test_merge_is_idempotent_and_replaces_known_ids(spark, workdir):
    parts = split_export(spark, "inspection_step", os.path.join(workdir, "parts"), 3)
    table = os.path.join(workdir, "curated")
    curate.merge_steps(spark, parts[0], table)
    curate.merge_steps(spark, parts[1], table)
    first = curate.merge_steps(spark, parts[1], table).collect()  # the same export again
    again = curate.merge_steps(spark, parts[1], table).collect()
    assert sorted(first) == sorted(again)
    later = spark.read.parquet(parts[2]).withColumn("t_sticker", F.lit("changed"))
    later.write.mode("overwrite").parquet(os.path.join(workdir, "later"))
    out = curate.merge_steps(spark, os.path.join(workdir, "later"), table)
    assert out.count() == out.select("id").distinct().count()
    all_ids = spark.read.parquet(os.path.join(data_dir("odd"), "inspection_step.parquet")).select("id").distinct()
    assert out.select("id").distinct().count() == all_ids.count()
    changed = out.join(later.select("id").distinct(), "id", "left_semi")
    assert changed.where(F.col("t_sticker") != "changed").count() == 0


def _installations(spark, *rows):
    from datetime import datetime

    made_up = [(i, 1, 1, datetime(2026, month, 5), "INSTALLATION", count) for i, month, count in rows]
    return spark.createDataFrame(made_up, schemas.STICKER_INSTALLATION)


def test_merge_leaves_no_row_in_a_month_that_empties(spark, workdir):
    table = os.path.join(workdir, "curated")
    curate.merge_export(spark, _installations(spark, (1, 1, 3), (2, 2, 3)), table, "installed_at")
    merged = curate.merge_export(spark, _installations(spark, (1, 2, 4)), table, "installed_at")
    assert sorted((r["id"], r["installed_at"].month, r["count"]) for r in merged.collect()) == [(1, 2, 4), (2, 2, 3)]


def test_merge_that_stops_before_it_replaces_months_changes_nothing(spark, workdir, monkeypatch):
    table = os.path.join(workdir, "curated")
    curate.merge_export(spark, _installations(spark, (1, 1, 3), (2, 2, 3)), table, "installed_at")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(curate, "_replace_months", stop)
        with pytest.raises(KeyboardInterrupt):
            curate.merge_export(spark, _installations(spark, (2, 1, 9), (3, 3, 9)), table, "installed_at")
    kept = curate.read_curated(spark, table, schemas.STICKER_INSTALLATION)
    assert {(r["id"], r["month"]) for r in kept.collect()} == {(1, "2026-01"), (2, "2026-02")}
    assert sorted((r["id"], r["count"]) for r in kept.collect()) == [(1, 3), (2, 3)]
    again = curate.merge_export(spark, _installations(spark, (2, 1, 9), (3, 3, 9)), table, "installed_at")
    assert sorted((r["id"], r["count"]) for r in again.collect()) == [(1, 3), (2, 9), (3, 9)]


def test_an_alert_is_logged_again_only_when_it_moves_earlier(spark, workdir):
    t, src = Tables(spark, data_dir("odd")), os.path.join(workdir, "incoming")
    parts = split_export(spark, "inspection_step", os.path.join(workdir, "parts"), 2)
    stage(parts, src, 1)
    log = os.path.join(workdir, "log")
    streams.stream_critical_alerts(spark, t, src, log, log + "-ckpt")
    once = spark.read.parquet(log).count()
    # The same readings come again under another name.
    spark.read.parquet(parts[0]).write.mode("append").parquet(src)
    streams.stream_critical_alerts(spark, t, src, log, log + "-ckpt")
    assert spark.read.parquet(log).count() == once > 0


def test_duplicate_groups_stream_equals_batch(spark, workdir):
    t = Tables(spark, data_dir("odd"))
    parts = split_export(spark, "equipment_defect", os.path.join(workdir, "parts"), 3)
    src = os.path.join(workdir, "incoming")
    sink, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    stage(parts[::-1], src, 1)  # a later export first
    streams.stream_duplicate_defects(spark, src, sink, ckpt)
    stage(parts[::-1], src, 3)
    streams.stream_duplicate_defects(spark, src, sink, ckpt)
    got = sorted(tuple(r) for r in streams.read_duplicate_defects(spark, sink).collect())
    want = sorted(tuple(r) for r in readings.duplicate_defects(t).collect())
    assert got == want


def test_command_line_writes_a_dataset(spark, workdir):
    from thermograde.__main__ import main

    out = os.path.join(workdir, "roster")
    main(["inspector_roster", data_dir("sf0.001"), out, "--format", "json"])
    assert spark.read.json(out).count() == Tables(spark, data_dir("sf0.001")).inspector.where("is_deleted = false").count()
