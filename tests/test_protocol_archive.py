"""Monthly protocols from exports in any order: the same findings and photos as the batch protocol."""

import glob
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.tables import d, ts, write_tables
from tests.test_streaming import split_export, stage
from thermograde.plans.reports import GRADED_COLUMNS, graded_protocol
from thermograde.sources import Tables
from thermograde.streaming import archive


def last_issues(spark, sink):
    """The findings of every protocol's latest issue."""
    pages = spark.read.parquet(f"{sink}/protocols")
    last = pages.groupBy("plant_id", "month").agg(F.max("issue").alias("issue"))
    return pages.join(last, ["plant_id", "month", "issue"])


def test_late_and_repeated_rows_give_the_batch_protocols(spark, workdir):
    t = Tables(spark, data_dir("odd"))
    exports = {name: os.path.join(workdir, "in", name) for name in archive.STREAMED}
    parts = {name: split_export(spark, name, os.path.join(workdir, "parts", name), 3) for name in exports}
    sink, saved = os.path.join(workdir, "out"), os.path.join(workdir, "saved")
    # Readings and photos come first, most visits and defects late.
    for upto in ({"inspection": 1, "equipment_defect": 2, "inspection_step": 3, "image": 2}, dict.fromkeys(exports, 3)):
        for name, n in upto.items():
            stage(parts[name], exports[name], n)
        archive.keep_protocols(spark, t, exports, sink, saved)
    files = set(glob.glob(f"{sink}/protocols/**/*.parquet", recursive=True))
    # The same rows once more, in files of other names.
    for name in exports:
        os.link(glob.glob(f"{parts[name][0]}/*.parquet")[0], os.path.join(exports[name], "again.parquet"))
    archive.keep_protocols(spark, t, exports, sink, saved)
    assert set(glob.glob(f"{sink}/protocols/**/*.parquet", recursive=True)) == files

    got = last_issues(spark, sink)
    months = [r["month"] for r in got.select("month").distinct().collect()]
    assert len(months) > 1
    for month in sorted(months)[:3]:
        end = spark.range(1).select(F.last_day(F.lit(month))).first()[0]
        want = graded_protocol(t, month, end, ordered=False)
        have = got.where(F.col("month") == F.lit(month)).select(*GRADED_COLUMNS)
        assert have.exceptAll(want).isEmpty() and want.exceptAll(have).isEmpty()
    counts = archive.current_protocols(spark, sink)
    assert counts.where("findings != critical + emergency").isEmpty()
    assert counts.agg(F.sum("findings")).first()[0] == got.count()


def test_only_changed_protocols_are_issued_again(spark, workdir):
    """Two made-up plants; later a photo arrives for one of them."""
    step = {"inspection_id": 1, "defect_id": 1, "defect_type_id": 1, "is_deleted": False, "is_sticker_present": False,
            "is_test_ready": True, "t_environment": d(20), "t_observed": d(190), "measured_current": d(10), "nominal_current": d(10)}
    visit = {"inspector_id": 1, "status": "COMPLETED", "is_deleted": False}
    folder = write_tables(
        spark, os.path.join(workdir, "tables"),
        plant=[{"id": 1, "name": "A"}, {"id": 2, "name": "B"}],
        facility=[{"id": 1, "name": "F", "plant_id": 1}, {"id": 2, "name": "G", "plant_id": 2}],
        equipment=[{"id": i, "name": "E", "facility_id": i, "is_container": False, "is_deleted": False} for i in (1, 2)],
        defect_type=[{"id": 1, "name": "T", "short_name": "T", "t_max": d(90), "t_excess": d(50)}],
        inspection=[{"id": 1, "equipment_id": 1, "started_at": ts("2026-03-01"), **visit},
                    {"id": 2, "equipment_id": 2, "started_at": ts("2026-03-05"), **visit}],
        equipment_defect=[{"id": 1, "equipment_id": 1, "is_deleted": False, "status": "DETECTED"}],
        inspection_step=[{**step, "id": 1, "started_at": ts("2026-03-01")},
                         {**step, "id": 2, "inspection_id": 2, "started_at": ts("2026-03-05")}],
    )
    late = write_tables(spark, os.path.join(workdir, "late"), image=[
        {"id": 7, "inspection_step_id": 2, "image_type": "THERMAL", "original_file_name": "x.jpg", "is_deleted": False}
    ])
    exports = {name: os.path.join(folder, f"{name}.parquet") for name in archive.STREAMED}
    sink, saved = os.path.join(workdir, "out"), os.path.join(workdir, "saved")
    archive.keep_protocols(spark, Tables(spark, folder), exports, sink, saved)
    os.link(glob.glob(f"{late}/image.parquet/*.parquet")[0], os.path.join(exports["image"], "late.parquet"))
    archive.keep_protocols(spark, Tables(spark, folder), exports, sink, saved)
    issues = spark.read.parquet(f"{sink}/issued").orderBy("plant_id", "month", "issue")
    got = [(r["plant_id"], str(r["month"]), r["findings"], r["added"], r["changed"]) for r in issues.collect()]
    # The visit at midnight on the 1st stands in both months.
    assert got == [(1, "2026-02-01", 1, 1, 0), (1, "2026-03-01", 1, 1, 0), (2, "2026-03-01", 1, 1, 0), (2, "2026-03-01", 1, 0, 1)]
    photos = last_issues(spark, sink).where("plant_id = 2").select("thermal_image_ids", "change").collect()
    assert [tuple(r) for r in photos] == [(["7.jpg"], "CHANGED")]


def test_empty_exports_give_no_protocols(spark, workdir):
    folder = write_tables(spark, os.path.join(workdir, "tables"))
    exports = {name: os.path.join(folder, f"{name}.parquet") for name in archive.STREAMED}
    sink = os.path.join(workdir, "out")
    archive.keep_protocols(spark, Tables(spark, folder), exports, sink, os.path.join(workdir, "saved"))
    assert archive.current_protocols(spark, sink).isEmpty()


def test_no_rows_stay_in_state(spark, workdir):
    """Histories may exceed the executors' memory: what has arrived is stored in files, by one micro-batch here."""
    visit = {"id": 1, "equipment_id": 1, "inspector_id": 1, "started_at": ts("2026-03-01"), "is_deleted": False}
    folder = write_tables(spark, os.path.join(workdir, "tables"), inspection=[visit])
    exports = {name: os.path.join(folder, f"{name}.parquet") for name in archive.STREAMED}
    sink = os.path.join(workdir, "out")
    query = archive.keep_protocols(spark, Tables(spark, folder), exports, sink, os.path.join(workdir, "saved"))
    assert [len(progress.stateOperators) for progress in query.recentProgress] == [0]
    assert spark.read.parquet(f"{sink}/arrived").count() == 1
