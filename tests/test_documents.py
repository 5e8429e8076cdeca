"""Protocol documents, hot keys and orphan rows on small made-up tables."""

import os
from html.parser import HTMLParser

from pyspark.sql import functions as F

from tests.tables import d, ts, write_tables
from thermograde.operators import insight, readings
from thermograde.operators.common import spread_join
from thermograde.sources import Tables

MARKUP = '<b>Bolt</b> & "nut" \'1\''


def inspected_plants():
    """Two findings in plant 1, none in plant 2; names look like markup."""
    step = {"inspection_id": 50, "defect_id": 70, "defect_type_id": 5, "started_at": ts("2026-03-02 10:00:00"), "is_deleted": False,
            "is_sticker_present": True, "sticker_type": "S<1>", "t_environment": d(20), "unit_name": MARKUP}
    return {
        "plant": [{"id": 1, "name": "A & B", "is_deleted": False}, {"id": 2, "name": None, "is_deleted": False}],
        "facility": [{"id": 10, "plant_id": 1, "name": "Block"}],
        "equipment": [{"id": 100, "facility_id": 10, "name": "Q1", "is_container": False, "is_deleted": False}],
        "control_point": [{"id": 1, "equipment_id": 100, "point_count": 4, "sticker_count": 1, "is_deleted": False}],
        "inspector": [{"id": 7, "full_name": "Ann <i>", "is_deleted": False}],
        "defect_type": [{"id": 5, "name": "Contact", "short_name": "C", "t_max": d(90), "t_excess": d(50)}],
        "inspection": [{"id": 50, "equipment_id": 100, "inspector_id": 7, "started_at": ts("2026-03-02 09:00:00"),
                        "status": "COMPLETED", "is_deleted": False}],
        "equipment_defect": [{"id": 70, "equipment_id": 100, "status": "DETECTED", "detected_at": ts("2026-03-01 00:00:00"), "is_deleted": False}],
        "inspection_step": [
            {**step, "id": 900, "t_sticker": ">100", "is_test_ready": False, "t_observed": d("77.7")},
            {**step, "id": 901, "t_sticker": "<60", "is_test_ready": True, "t_observed": d(150), "measured_current": d(90), "nominal_current": d(100)},
            {**step, "id": 902, "defect_id": 71, "t_sticker": ">100"},
        ],
        "image": [{"id": 3, "inspection_step_id": 901, "image_type": "VISUAL", "original_file_name": "x.jpg", "is_deleted": False}],
    }


class Shown(HTMLParser):
    """The text that a page shows, and whether its elements are closed in order."""

    def __init__(self):
        super().__init__()
        self.text, self.open = "", []

    def handle_starttag(self, tag, attrs):
        if tag not in ("img", "meta"):
            self.open.append(tag)

    def handle_endtag(self, tag):
        assert self.open.pop() == tag

    def handle_data(self, data):
        self.text += data


def test_a_report_reads_only_its_photos(spark, workdir, monkeypatch):
    rows = inspected_plants()
    rows["image"] += [{**rows["image"][0], "id": i, "inspection_step_id": 2_000 + i} for i in range(10, 30)]
    tables = Tables(spark, write_tables(spark, workdir, **rows))
    visits = readings.inspections_with_equipment(tables)
    assert [r["id"] for r in readings.photos_of_visits(tables, visits).collect()] == [3]
    monkeypatch.setattr(readings, "BROADCAST_MAX_ROWS", 0)
    assert readings.photos_of_visits(tables, visits).count() == 21


def test_a_hot_key_is_dealt_over_several_tasks(spark):
    large = spark.range(20_000).select(F.when(F.col("id") % 10 < 9, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("row"))
    large = large.unionByName(spark.createDataFrame([(None, -1)], "k long, row long"))
    small = spark.createDataFrame([(1, "hot"), (9, "cold"), (None, "none")], "k long, name string")
    for how in ("inner", "left"):
        joined = spread_join(large, small, ["k"], by="row", how=how)
        assert joined.exceptAll(large.join(small, "k", how)).isEmpty() and joined.count() == large.join(small, "k", how).count()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        placed = spread_join(large, small, ["k"], by="row").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(placed) >= 4 and max(r["count"] for r in placed) < 10_000


def test_orphans_are_counted_and_kept(spark, workdir):
    rows = inspected_plants()
    rows["inspection_step"].append({**rows["inspection_step"][2], "id": 903, "inspection_id": 51})
    tables = Tables(spark, write_tables(spark, workdir, **rows))
    counts = {r["reference"]: (r["refs"], r["orphans"]) for r in insight.write_orphan_report(tables, workdir + "/report").collect()}
    assert counts["inspection_step.defect_id"] == (4, 2) and counts["inspection_step.inspection_id"] == (4, 1)
    assert counts["equipment.parent_id"] == (0, 0) and len(counts) == len(insight.REFERENCES)
    kept = spark.read.parquet(workdir + "/report/quarantine/inspection_step").select("reference", "id").collect()
    assert sorted(map(tuple, kept)) == [
        ("inspection_step.defect_id", 902), ("inspection_step.defect_id", 903), ("inspection_step.inspection_id", 903)
    ]
