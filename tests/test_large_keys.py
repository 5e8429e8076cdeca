"""Keys with a large share of all rows, and rows too long to be sorted."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from thermograde import jobs
from thermograde.operators import common, condition, documents


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_a_large_key_are_dealt_over_tasks(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("k"), F.col("id").alias("n"))
    names = spark.range(4000).select(F.col("id").alias("k"), (F.col("id") * 3).alias("name"))
    joined = common.spread_join_by_sketch(rows, names.hint("merge"), "k", by="n", keys=rows)
    assert joined.count() == 4000 and joined.where("name != 3 * k").isEmpty()
    assert joined.where("k = 7").select(F.spark_partition_id()).distinct().count() > 1 or "__part" in plan_of(joined)


def test_unit_trends_do_not_sort_readings_to_aggregate_them(spark, monkeypatch):
    plans, write = [], condition.write_once
    monkeypatch.setattr(condition, "write_once", lambda df, label: plans.append(plan_of(df)) or write(df, label))
    plans.append(plan_of(jobs.unit_rise_trend_by_load(spark, data_dir("sf0.001"))))
    assert len(plans) > 1 and not any("SortAggregate" in plan for plan in plans)


def test_blocks_get_their_positions_without_their_content(spark, monkeypatch):
    numbered, number = [], documents.row_numbers
    monkeypatch.setattr(documents, "row_numbers", lambda df, *rest: numbered.append(df.columns) or number(df, *rest))
    assert jobs.protocol_documents(spark, data_dir("sf0.001")).where("position = 1").count() > 0
    assert numbered and not any("content" in columns for columns in numbered)
