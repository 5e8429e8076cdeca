"""Loads of all exports and merged defects, on made-up rows and on a folder with odd ones."""

from tests.conftest import data_dir
from tests.tables import ts, write_tables
from thermograde.operators import readings
from thermograde.plans import curate
from thermograde.sources import Tables


def test_rows_that_lead_nowhere_are_quarantined_at_any_depth(spark, workdir):
    node = lambda i, parent, facility=1: {"id": i, "parent_id": parent, "facility_id": facility, "name": f"n{i}"}
    chain = [node(i, i - 1) for i in range(101, 140)]
    exports = write_tables(
        spark,
        workdir + "/exports",
        plant=[{"id": 1, "name": "A"}],
        facility=[{"id": 1, "plant_id": 1, "name": "F"}, {"id": 2, "plant_id": 9, "name": "lost plant"}],
        # 1 and 2 refer to each other, 3 to itself; 100 has no parent row; 5 lies in a quarantined facility.
        equipment=[node(1, 2), node(2, 1), node(3, 3), node(4, None), node(4, None), node(5, None, 2), node(6, 5), node(100, 99), *chain],
        control_point=[{"id": 1, "equipment_id": 139}, {"id": 2, "equipment_id": 1}, {"id": 3, "equipment_id": None}],
    )
    report = curate.load_exports(Tables(spark, exports), workdir + "/load").collect()
    found = {r[0]: tuple(r)[1:] for r in report}
    assert len(found) == 12 and found["image"] == (0, 0, 0, 0)
    assert found["facility"] == (2, 0, 1, 1)
    assert found["equipment"] == (47, 1, 42, 4)
    assert found["control_point"] == (3, 0, 1, 2)
    loaded = curate.read_load(spark, workdir + "/load")
    assert sorted(r["id"] for r in loaded.equipment.collect()) == [1, 2, 3, 4]
    again = {r[0]: tuple(r)[1:] for r in curate.load_exports(loaded, workdir + "/load").collect()}
    assert again == {name: (n[3], 0, 0, n[3]) for name, n in found.items()}


def test_odd_exports_are_accounted_for(spark, workdir):
    first = curate.load_exports(Tables(spark, data_dir("odd")), workdir).collect()
    assert all(r["rows_read"] == r["copies"] + r["quarantined"] + r["loaded"] for r in first)
    second = curate.load_exports(curate.read_load(spark, workdir), workdir).collect()
    assert [(r["copies"], r["quarantined"], r["loaded"]) for r in second] == [(0, 0, r["loaded"]) for r in first]


def test_merged_defects_leave_no_duplicates(spark, workdir):
    defect = lambda i, day, status="DETECTED": {
        "id": i, "equipment_id": 1, "unit_name": "u", "status": status, "detected_at": ts(f"2026-01-{day}"), "is_deleted": False
    }
    step = lambda i, defect_id: {"id": i, "inspection_id": 1, "defect_id": defect_id, "started_at": ts("2026-02-01")}
    exports = write_tables(
        spark,
        workdir + "/exports",
        equipment_defect=[defect(1, "05"), defect(2, "03"), defect(3, "03"), defect(4, "01", "RESOLVED")],
        inspection_step=[step(1, 1), step(1, 1), step(2, 1), step(3, 2), step(4, 4), step(5, None)],
    )
    tables = Tables(spark, exports)
    merged = curate.consolidate_defects(tables, workdir + "/merged").collect()
    assert sorted(tuple(r) for r in merged) == [(1, 2, 1, "u", 2), (3, 2, 1, "u", 0)]
    written = Tables(spark, workdir + "/merged")
    assert sorted((r["id"], r["defect_id"] or 0) for r in written.inspection_step.collect()) == [(1, 2), (1, 2), (2, 2), (3, 2), (4, 4), (5, 0)]
    assert written.equipment_defect.where("is_deleted").count() == 2 and written.equipment_defect.count() == 4
    assert readings.duplicate_defects(written).isEmpty()
    assert curate.consolidate_defects(written, workdir + "/again").isEmpty()
