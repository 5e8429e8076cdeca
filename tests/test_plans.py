"""Plan shape: filters reach the scans, no row-at-a-time Python, no pairwise joins between facts."""

import pytest

from tests.conftest import data_dir
from thermograde import jobs

BATCH_DATASETS = [
    "graded_protocol", "period_protocol", "express_protocol", "duplicate_report", "service_act", "work_report",
    "coverage_per_visit", "coverage_summary", "inspection_dates", "reading_grades", "defect_readings",
    "visit_shifts", "unmatched_visits", "shift_utilisation", "hottest_readings", "recurring_defects",
    "protocol_sections", "monthly_service_volume", "inspector_daily_activity", "equipment_view",
]


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", BATCH_DATASETS)
def test_no_python_and_no_pairwise_join(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_period_filter_and_columns_reach_the_scan(spark):
    df = jobs.graded_protocol(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(started_at,2025-01-01T00:00)" in line and "LessThanOrEqual(started_at,2027-01-01T00:00)" in line
               for line in pushed)
    # the image scan reads only the columns the protocol needs
    assert "ReadSchema: struct<id:bigint,inspection_step_id:bigint,image_type:string,original_file_name:string,is_deleted:boolean>" in plan


def test_step_copies_are_removed_inside_the_join_partitioning(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # plan as for large tables
    try:
        plan = plan_text(jobs.reading_grades(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    hashed = [line for line in plan.splitlines() if "Arguments: hashpartitioning(" in line]
    # One exchange of the steps on inspection_id serves both the de-duplication and the join.
    assert len(hashed) == 2
    assert all("hashpartitioning(inspection_id" in line for line in hashed)
    assert "SortAggregate" not in plan
