"""Properties that hold for any data: monotone access, aligned arrays, partitioning-independent results."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from thermograde.operators import readings, scope
from thermograde.plans import reports
from thermograde.sources import Tables


def test_removing_a_grant_never_widens_access(spark):
    t = Tables(spark, data_dir("odd"))
    before = {(r[0], r[1]) for r in scope.access_gate(t).select("inspector_id", "plant_name").collect()}
    # Drop the first grant of every inspector.
    fewer = t.inspector.withColumn("plant_ids", F.slice("plant_ids", 2, 1_000_000))
    after = {(r[0], r[1]) for r in scope.access_gate(t.with_table("inspector", fewer)).select("inspector_id", "plant_name").collect()}
    assert after <= before
    assert len(after) < len(before)


def test_aligned_arrays_have_equal_length(spark):
    t = Tables(spark, data_dir("odd"))
    history = [c for c in reports.PERIOD_COLUMNS if c.startswith("history_")]
    rows = reports.period_protocol(t, "2026-03-01", "2026-03-31", ordered=False).select(*history).collect()
    assert any(r[0] is not None for r in rows)
    for r in rows:
        assert len({None if v is None else len(v) for v in r}) == 1
    days = reports.work_report(t, "2025-01-01", "2026-12-31")
    arrays = [c for c in days.columns if c != "day"]
    for r in days.select(*arrays).collect():
        assert len({len(v) for v in r}) == 1


def test_repartitioning_the_input_changes_nothing(spark):
    t = Tables(spark, data_dir("odd"))
    shuffled = t.with_table("inspection_step", t.inspection_step.repartition(13)).with_table(
        "inspection", t.inspection.repartition(5, "inspector_id")
    )
    a = sorted(tuple(r) for r in readings.reading_grades(t).collect())
    b = sorted(tuple(r) for r in readings.reading_grades(shuffled).collect())
    assert a == b
    g1 = sorted(tuple(r) for r in reports.graded_protocol(t, "2025-01-01", "2026-12-31").select("step_id", "criticality", "visual_image_ids").collect())
    g2 = sorted(tuple(r) for r in reports.graded_protocol(shuffled, "2025-01-01", "2026-12-31").select("step_id", "criticality", "visual_image_ids").collect())
    assert g1 == g2
