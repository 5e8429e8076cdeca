"""Shifted limits, visit risks and timesheets against plain restatements on made-up or odd rows."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.tables import d, ts, write_tables
from thermograde.operators import limits, readings, risk
from thermograde.sources import Tables


def test_shifted_limits_equal_grading_with_other_limits(spark):
    tables = Tables(spark, data_dir("odd"))
    found = limits.limit_revision_effect(tables, [7, -20, 0, 7]).collect()
    assert len(found) == 3 * tables.defect_type.count()
    visits = tables.inspection.select(F.col("id").alias("inspection_id"), "equipment_id")
    for shift in (-20, 7):
        moved = {c: (F.col(c) + shift).cast("decimal(8,2)") for c in ("t_max", "t_excess")}
        graded = readings.reading_grades(tables.with_table("defect_type", tables.defect_type.withColumns(moved)), keep_step_columns=True)
        number = F.col("criticality_numeric")
        counts = graded.join(visits, "inspection_id").groupBy("defect_type_id").agg(
            F.count("*"), F.count_if(number == 1), F.count_if(number == 2), F.count_distinct(F.when(number < 3, F.col("equipment_id")))
        )
        expected = {r[0]: tuple(r)[1:] for r in counts.collect()}
        assert all(tuple(r)[2:] == expected.get(r[0], (0, 0, 0, 0)) for r in found if r["shift"] == shift)


def test_equipment_that_always_was_critical_is_riskier(spark, workdir):
    leaf = lambda i: {"id": i, "facility_id": 10, "name": f"Q{i}", "is_container": False, "is_deleted": False}
    visits, steps = [], []
    for equipment in range(1, 21):
        for visit in range(5 + equipment % 3):
            number = equipment * 100 + visit
            at = ts(f"2026-01-{visit + 1:02d} 10:00:00")
            visits.append({"id": number, "equipment_id": equipment, "inspector_id": 7, "started_at": at, "status": "COMPLETED", "is_deleted": False})
            steps.append({"id": 10_000 + number, "inspection_id": number, "defect_type_id": 5, "started_at": at, "is_deleted": False,
                          "t_observed": d(200 if equipment <= 8 else 25), "t_environment": d(20)})
    # A critical visit later than the date in question, of equipment that had none.
    late = ts("2026-08-01 10:00:00")
    visits.append({"id": 1, "equipment_id": 20, "inspector_id": 7, "started_at": late, "status": "COMPLETED", "is_deleted": False})
    steps.append({**steps[0], "id": 1, "inspection_id": 1, "started_at": late})
    tables = Tables(spark, write_tables(
        spark, workdir + "/tables", plant=[{"id": 1, "name": "A"}], facility=[{"id": 10, "plant_id": 1, "name": "F"}],
        equipment=[leaf(i) for i in range(1, 22)], inspection=visits, inspection_step=steps,
        defect_type=[{"id": 5, "name": "Contact", "short_name": "C", "t_max": d(90), "t_excess": d(50)}],
    ))
    found = {r["equipment_id"]: r for r in risk.next_visit_risk(tables, "2026-07-01", workdir + "/model").collect()}
    assert min(found[i]["risk"] for i in range(1, 9)) > found[21]["risk"] > max(found[i]["risk"] for i in range(9, 21))
    assert found[21]["visits"] == 0 and found[20]["visits"] == 7 and found[20]["risk"] <= found[19]["risk"]
    error = spark.read.parquet(workdir + "/model/error").first()
    assert error["model"] < error["constant"] and spark.read.parquet(workdir + "/model/model").count() == 1
