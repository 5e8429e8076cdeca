"""Small made-up tables for the relational rules: windows, scope, shifts, crews, duplicates, trees."""

import pytest
from pyspark.sql import functions as F

from tests.tables import d, ts, write_tables
from thermograde.functions.time import closed, end_at_midnight, half_open
from thermograde.operators import activity, common, hierarchy, readings, scope
from thermograde.plans import reports
from thermograde.sources import Tables

PLANTS = [
    {"id": 1, "name": "Plant X", "is_deleted": False},
    {"id": 2, "name": "Plant X", "is_deleted": False},
    {"id": 3, "name": "Plant Y", "is_deleted": False},
]
FACILITIES = [{"id": 10, "plant_id": 1, "name": "Block", "is_deleted": False},
              {"id": 20, "plant_id": 3, "name": "Block", "is_deleted": False}]
# A tree: bays 100 and 101 (names share a prefix), panel 110, leaves 111, 112 and 120.
EQUIPMENT = [
    {"id": 100, "facility_id": 10, "parent_id": None, "name": "Bay 1", "is_container": True, "is_deleted": False},
    {"id": 101, "facility_id": 10, "parent_id": None, "name": "Bay 10", "is_container": True, "is_deleted": False},
    {"id": 110, "facility_id": 10, "parent_id": 100, "name": "Panel", "is_container": True, "is_deleted": False},
    {"id": 111, "facility_id": 10, "parent_id": 110, "name": "M1", "equipment_type_name": "Электродвигатель",
     "is_container": False, "is_deleted": False},
    {"id": 112, "facility_id": 10, "parent_id": 110, "name": "M2", "equipment_type_name": "Двигатель",
     "is_container": False, "is_deleted": False},
    {"id": 120, "facility_id": 10, "parent_id": 101, "name": "Q1", "is_container": False, "is_deleted": False},
    {"id": 130, "facility_id": 10, "parent_id": 999, "name": "Lost", "is_container": False, "is_deleted": False},
]
CONTROL_POINTS = [
    {"id": 1, "equipment_id": 111, "point_count": 4, "sticker_count": 1, "is_deleted": False},
    {"id": 2, "equipment_id": 112, "point_count": 2, "sticker_count": None, "is_deleted": False},
    {"id": 3, "equipment_id": 112, "point_count": 9, "sticker_count": 9, "is_deleted": True},
    {"id": 4, "equipment_id": 120, "point_count": 1, "sticker_count": 1, "is_deleted": False},
]
INSPECTORS = [
    {"id": 7, "full_name": "Same Name", "position": "Engineer", "is_deleted": False, "plant_ids": [1]},
    {"id": 8, "full_name": "Same Name", "position": None, "is_deleted": False, "plant_ids": [1, 2, 2]},
    {"id": 9, "full_name": "Other", "position": "Technician", "is_deleted": False, "plant_ids": None},
]


@pytest.fixture()
def tiny(spark, workdir):
    write_tables(spark, workdir, plant=PLANTS, facility=FACILITIES, equipment=EQUIPMENT,
                 control_point=CONTROL_POINTS, inspector=INSPECTORS)
    return Tables(spark, workdir)


def test_period_conventions(spark):
    df = spark.createDataFrame([(ts("2026-03-02 00:00:00"),), (ts("2026-03-02 12:00:00"),), (ts("2026-03-03 00:00:00"),)],
                               "t timestamp_ntz")
    assert df.where(half_open(F.col("t"), "2026-03-01", "2026-03-02")).count() == 2
    assert df.where(closed(F.col("t"), "2026-03-01", "2026-03-02")).count() == 3
    assert df.where(end_at_midnight(F.col("t"), "2026-03-01", "2026-03-02")).count() == 1


def test_tree_paths_depths_and_rollup(tiny):
    view = {r["id"]: r for r in hierarchy.equipment_view(tiny).collect()}
    assert view[111]["equipment_path"] == "Bay 1 > Panel > M1" and view[111]["equipment_depth"] == 3
    assert view[120]["equipment_path"] == "Bay 10 > Q1"
    assert view[130]["equipment_path"] is None and view[130]["equipment_depth"] is None
    assert view[112]["total_point_count"] == 2 and view[112]["total_sticker_count"] is None
    assert view[100]["total_point_count"] is None
    roll = {r["id"]: r for r in hierarchy.subtree_totals(tiny).collect()}
    assert (roll[100]["leaf_count"], roll[100]["point_total"], roll[100]["sticker_total"]) == (2, 6, 1)
    assert (roll[110]["leaf_count"], roll[110]["point_total"]) == (2, 6)
    assert roll[101]["leaf_count"] == 1


def test_deep_chain_resolves(spark, workdir):
    chain = [{"id": i, "facility_id": 10, "parent_id": i - 1 if i > 1 else None, "name": f"n{i}",
              "is_container": i < 40, "is_deleted": False} for i in range(1, 41)]
    t = Tables(spark, write_tables(spark, workdir, plant=PLANTS, facility=FACILITIES, equipment=chain))
    view = {r["id"]: r for r in hierarchy.equipment_view(t).collect()}
    assert view[40]["equipment_depth"] == 40
    assert view[40]["equipment_path"] == " > ".join(f"n{i}" for i in range(1, 41))
    roll = {r["id"]: r["leaf_count"] for r in hierarchy.subtree_totals(t).collect()}
    assert roll[1] == 1 and roll[39] == 1


def test_access_gate_needs_every_plant_of_the_name(tiny):
    gate = {(r["inspector_id"], r["plant_name"]): r["plant_ids"] for r in scope.access_gate(tiny).collect()}
    assert (7, "Plant X") not in gate
    assert gate[(8, "Plant X")] == [1, 2]
    assert not any(k[0] == 9 for k in gate)
    assert scope.resolve_scope(tiny, 7, "Plant X").count() == 0
    options = {(r["inspector_id"], r["plant_id"]) for r in scope.plant_options(tiny).collect()}
    assert options == {(7, 1), (8, 1), (8, 2)}


def test_facility_and_folder_options(tiny):
    assert [r["name"] for r in scope.facility_options(tiny, "Plant X").collect()] == ["-= ВСЕ =-", "Block"]
    assert [r["name"] for r in scope.facility_options(tiny, "Nowhere").collect()] == ["-= ВСЕ =-"]
    folders = [r["name"] for r in scope.folder_options(tiny, "Plant X", "Block").collect()]
    assert folders == ["-= ВСЕ =-", "Bay 1", "Bay 1 > Panel", "Bay 10"]
    assert [r["name"] for r in scope.folder_options(tiny, "Plant X", "-= ВСЕ =-").collect()] == ["-= ВСЕ =-"]


def test_duplicates_need_two_open_defects_with_a_unit(spark, workdir):
    rows = [
        {"id": 1, "equipment_id": 111, "unit_name": "A", "status": "DETECTED", "detected_at": ts("2026-01-01 00:00:00"), "is_deleted": False},
        {"id": 2, "equipment_id": 111, "unit_name": "A", "status": "DETECTED", "detected_at": ts("2026-01-02 00:00:00"), "is_deleted": False},
        {"id": 3, "equipment_id": 111, "unit_name": None, "status": "DETECTED", "detected_at": ts("2026-01-01 00:00:00"), "is_deleted": False},
        {"id": 4, "equipment_id": 111, "unit_name": None, "status": "DETECTED", "detected_at": ts("2026-01-01 00:00:00"), "is_deleted": False},
        {"id": 5, "equipment_id": 112, "unit_name": "B", "status": "DETECTED", "detected_at": ts("2026-01-01 00:00:00"), "is_deleted": False},
        {"id": 6, "equipment_id": 112, "unit_name": "B", "status": "RESOLVED", "detected_at": ts("2026-01-01 00:00:00"),
         "resolved_at": ts("2026-01-05 00:00:00"), "is_deleted": False},
        {"id": 7, "equipment_id": 112, "unit_name": "B", "status": "DETECTED", "detected_at": ts("2026-01-09 12:00:00"), "is_deleted": False},
        {"id": 8, "equipment_id": 112, "unit_name": "b", "status": "DETECTED", "detected_at": ts("2026-01-09 12:00:00"), "is_deleted": False},
    ]
    t = Tables(spark, write_tables(spark, workdir, equipment_defect=rows))
    dups = {r["defect_id"]: r["group_size"] for r in readings.duplicate_defects(t).collect()}
    assert dups == {1: 2, 2: 2, 5: 2, 7: 2}
    from thermograde.operators import insight

    rec = {r["defect_id"]: (r["previous_defect_id"], r["days_after"]) for r in insight.recurring_defects(t).collect()}
    assert rec == {7: (6, 4)}


def test_period_protocol_scope_folder_history_and_display(spark, workdir, monkeypatch):
    defects = [{"id": 50, "equipment_id": 111, "unit_name": "U", "status": "DETECTED", "detected_at": ts("2026-01-01 00:00:00"), "is_deleted": False},
               {"id": 51, "equipment_id": 120, "unit_name": "U", "status": "DETECTED", "detected_at": ts("2026-01-01 00:00:00"), "is_deleted": False}]
    visits = [{"id": 60 + k, "equipment_id": eq, "inspector_id": 7, "started_at": ts(t0), "status": "COMPLETED", "is_deleted": False}
              for k, (eq, t0) in enumerate([(111, "2026-02-01 08:00:00"), (111, "2026-02-02 08:00:00"), (111, "2026-02-03 08:00:00"),
                                            (111, "2026-03-05 08:00:00"), (120, "2026-03-05 09:00:00")])]
    steps = []
    for k, v in enumerate(visits):
        steps.append({"id": 70 + k, "inspection_id": v["id"], "defect_id": 50 if v["equipment_id"] == 111 else 51,
                      "defect_type_id": 1, "unit_name": "U", "started_at": v["started_at"], "is_sticker_present": k != 1,
                      "t_sticker": None if k == 1 else "95", "t_environment": d(0), "t_observed": d(40), "is_deleted": False})
    types = [{"id": 1, "name": "Contact", "short_name": "C", "t_max": d(90), "t_excess": d(50)}]
    t = Tables(spark, write_tables(spark, workdir, plant=PLANTS, facility=FACILITIES, equipment=EQUIPMENT, inspector=INSPECTORS,
                                   equipment_defect=defects, inspection=visits, inspection_step=steps, defect_type=types))
    rows = reports.period_protocol(t, "2026-03-01", "2026-03-31", equipment_path="Bay 1", since="2026-01-01").collect()
    assert sorted(r["step_id"] for r in rows) == [73, 74]  # the prefix also keeps Bay 10
    m1 = next(r for r in rows if r["step_id"] == 73)
    assert m1["t_environment"] == d(1) and m1["t_observed_excess"] == d(40)
    assert m1["history_t_sticker"] == ["95", None, "95"]
    assert [x.day for x in m1["history_detected_at"]] == [3, 2, 1]
    assert m1["is_panel"] == "MOTOR" and m1["shift_id"] is None and m1["full_name_major"] == "Same Name"
    # The same in ranges of one row each: still in order, and no joined row is shuffled or sorted.
    monkeypatch.setattr(common, "ITEMS_PER_TASK", 1)
    parts = reports.period_protocol(t, "2026-03-01", "2026-03-31", equipment_path="Bay 1", since="2026-01-01")
    assert parts.collect() == rows and parts.rdd.getNumPartitions() == 3
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and not any(step in plan[: plan.index("Join")] for step in ("Exchange", "Sort ["))
    apart, earlier = reports.period_readings(t, "2026-03-01", "2026-03-31", equipment_path="Bay 1", since="2026-01-01")
    assert apart.count() == 2 and sorted(r["step_id"] for r in earlier.collect()) == [70, 71, 72]
    denied = reports.period_protocol(t, "2026-03-01", "2026-03-31", inspector_id=7, plant_name="Plant X").count()
    assert denied == 0
    allowed = reports.period_protocol(t, "2026-03-01", "2026-03-31", inspector_id=8, plant_name="Plant X").count()
    assert allowed == 2


def test_one_long_list_does_not_cut_all_rows_finely(spark, monkeypatch):
    monkeypatch.setattr(common, "ITEMS_PER_TASK", 1000)
    rows = spark.range(1000).select("id", F.when(F.col("id") % 100 == 7, 1).otherwise(F.col("id") + 1).alias("key"))
    lists = spark.range(1, 3).select(F.col("id").alias("key"), F.sequence(F.lit(1), F.when(F.col("id") == 1, 100).otherwise(2)).alias("items"))
    out = common.with_long_lists(rows, lists, "key", F.size("items"), [F.col("id").desc()])
    assert out.rdd.getNumPartitions() == 3  # 11 rows with 100 items and 989 with few
    got = [(r["id"], r["items"] and len(r["items"])) for r in out.collect()]
    assert got == [(i, 100 if i % 100 == 7 or i == 0 else 2 if i == 1 else None) for i in range(999, -1, -1)]
    items = out.groupBy(F.spark_partition_id()).agg(F.sum(F.size(F.coalesce("items", F.array())))).collect()
    assert sorted(n for _, n in items) == [500, 602]


def test_rows_with_lists_stay_in_order_when_they_are_few(spark):
    rows = spark.range(50).select("id", (F.col("id") % 7).alias("key"))
    lists = spark.range(5).select(F.col("id").alias("key"), F.array("id").alias("items"))
    out = common.with_long_lists(rows, lists, "key", F.size("items"), [F.col("id").desc()]).collect()
    assert [(r["id"], r["items"]) for r in out] == [(i, [i % 7] if i % 7 < 5 else None) for i in range(49, -1, -1)]


def test_coverage_counts_visits_or_equipment(spark, workdir):
    visits = [
        {"id": 1, "equipment_id": 111, "inspector_id": 7, "started_at": ts("2026-03-01 08:00:00"), "status": "COMPLETED", "is_deleted": False},
        {"id": 2, "equipment_id": 111, "inspector_id": 7, "started_at": ts("2026-03-01 09:00:00"), "status": "COMPLETED", "is_deleted": False},
        {"id": 3, "equipment_id": 111, "inspector_id": 7, "started_at": ts("2026-03-01 10:00:00"), "status": "COMPLETED", "is_deleted": True},
    ]
    t = Tables(spark, write_tables(spark, workdir, plant=PLANTS, facility=FACILITIES, equipment=EQUIPMENT,
                                   control_point=CONTROL_POINTS, inspection=visits))
    per_visit = reports.coverage_per_visit(t, "2026-03-01", "2026-03-02").collect()
    once = reports.coverage_summary(t, "2026-03-01", "2026-03-01").collect()
    assert [(r["full_folder_name"], r["total_point_count"]) for r in per_visit] == [("Bay 1 - Panel", 12)]
    assert [(r["full_folder_name"], r["total_point_count"]) for r in once] == [("Bay 1 - Panel", 4)]
    assert activity.inspections_per_day(t).collect()[0]["control_points"] == 8


def test_images_exclusions(spark, workdir):
    imgs = [
        {"id": 1, "inspection_step_id": 5, "image_type": "VISUAL", "original_file_name": "a.jpg", "is_deleted": True},
        {"id": 2, "inspection_step_id": 5, "image_type": "VISUAL", "original_file_name": "CCD_2.jpg", "is_deleted": False},
        {"id": 3, "inspection_step_id": 5, "image_type": "THERMAL", "original_file_name": None, "is_deleted": False},
        {"id": 4, "inspection_step_id": 6, "image_type": "VISUAL", "original_file_name": "ccd_4.jpg", "is_deleted": False},
        {"id": 10, "inspection_step_id": 6, "image_type": "VISUAL", "original_file_name": "x.jpg", "is_deleted": False},
    ]
    t = Tables(spark, write_tables(spark, workdir, image=imgs))
    cols = {r["step_id"]: r for r in readings.image_columns(readings.usable_images(t)).collect()}
    assert 5 not in cols
    assert cols[6]["visual_image_ids"] == ["10.jpg", "4.jpg"] and cols[6]["thermal_image_ids"] is None


def test_work_report_namesakes_and_idle_days(spark, workdir):
    wl = [
        {"id": 1, "inspector_id": 7, "plant_id": 1, "started_at": ts("2026-03-01 08:00:00"), "completed_at": ts("2026-03-01 10:00:00"), "installation_percentage": d(50), "crew_ids": [9]},
        {"id": 2, "inspector_id": 8, "plant_id": 2, "started_at": ts("2026-03-01 09:00:00"), "completed_at": None, "crew_ids": None},
        {"id": 3, "inspector_id": 7, "plant_id": 1, "started_at": ts("2026-03-03 08:00:00"), "completed_at": ts("2026-03-03 09:30:00"), "crew_ids": []},
    ]
    inst = [
        {"id": 1, "control_point_id": 1, "inspector_id": 7, "installed_at": ts("2026-03-01 08:30:00"), "kind": "INSTALLATION", "count": 2},
        {"id": 2, "control_point_id": 1, "inspector_id": 8, "installed_at": ts("2026-03-01 09:30:00"), "kind": "INSTALLATION", "count": 3},
        {"id": 2, "control_point_id": 1, "inspector_id": 8, "installed_at": ts("2026-03-01 09:30:00"), "kind": "INSTALLATION", "count": 3},
    ]
    t = Tables(spark, write_tables(spark, workdir, plant=PLANTS, facility=FACILITIES, equipment=EQUIPMENT,
                                   control_point=CONTROL_POINTS, inspector=INSPECTORS, work_log=wl, sticker_installation=inst))
    days = reports.work_report(t, "2026-03-01", "2026-03-03").collect()
    assert [r["day"].day for r in days] == [1, 3]
    first = days[0]
    assert first["shift_ids"] == [1, 2] and first["montage"] == [5, 5]
    assert first["work_hours"] == [2.0, None] and first["full_names_minor"] == [["Other"], [None]]
    assert days[1]["montage"] == [None] and days[1]["completed_inspections"] == [0]


def test_russian_alphabetical_order(spark, workdir):
    people = [  # made-up names
        {"id": 1, "full_name": "Ёлкин А.А.", "is_deleted": False},
        {"id": 2, "full_name": "Елисеев Б.Б.", "is_deleted": False},
        {"id": 3, "full_name": "жуков В.В.", "is_deleted": False},
        {"id": 4, "full_name": "Абрамов Г.Г.", "is_deleted": False},
    ]
    t = Tables(spark, write_tables(spark, workdir, inspector=people))
    binary = [r["id"] for r in scope.inspector_roster(t).collect()]
    russian = [r["id"] for r in scope.inspector_roster(t, collation="ru").collect()]
    assert binary == [1, 4, 2, 3]
    assert russian == [4, 2, 1, 3]


def test_plant_options_under_a_collation(tiny):
    rows = scope.plant_options(tiny, collation="ru").collect()
    assert [(r["inspector_id"], r["plant_id"]) for r in rows] == [(7, 1), (8, 1), (8, 2)]


def test_protocol_header_fallbacks(spark, workdir):
    defects = [{"id": 50, "equipment_id": 120, "unit_name": "U", "status": "DETECTED", "detected_at": ts("2026-01-01 00:00:00"), "is_deleted": False}]
    visits = [{"id": 60, "equipment_id": 120, "inspector_id": 7, "started_at": ts("2026-03-05 08:00:00"), "status": "COMPLETED", "is_deleted": False}]
    steps = [{"id": 70, "inspection_id": 60, "defect_id": 50, "defect_type_id": 1, "unit_name": "U", "started_at": ts("2026-03-05 08:00:00"),
              "is_sticker_present": True, "t_sticker": "130", "t_environment": d(20), "t_observed": d(25), "is_deleted": False}]
    types = [{"id": 1, "name": "Contact", "short_name": "C", "t_max": d(90), "t_excess": d(50)}]
    t = Tables(spark, write_tables(spark, workdir, plant=PLANTS, facility=FACILITIES, equipment=EQUIPMENT, inspector=INSPECTORS,
                                   control_point=CONTROL_POINTS, equipment_defect=defects, inspection=visits,
                                   inspection_step=steps, defect_type=types))
    # The period ends on 5 March, so the 08:00 visit falls outside the end-at-midnight window:
    # no coverage and no dates, one graded row.
    head = {r["plant_id"]: r for r in reports.protocol_headers(t, "2026-03-01", "2026-03-05").collect()}
    assert set(head) == {1, 2, 3}
    assert (head[1]["total_points"], head[1]["total_stickers"], head[1]["inspectors"]) == (1, 1, "Same Name")
    assert head[1]["equipment_types"] == "" and head[1]["dates"] == "01.03.2026 - 05.03.2026"
    assert head[2]["equipment_types"] is None and head[2]["total_points"] is None and head[2]["inspectors"] is None
    later = {r["plant_id"]: r for r in reports.protocol_headers(t, "2026-03-01", "2026-03-06").collect()}
    assert later[1]["dates"] == "05.03.2026" and later[1]["total_points"] == 1
