"""The visit plan keeps its rules and takes no more days than it must."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from tests.conftest import data_dir
from thermograde.operators import activity, condition, planning
from thermograde.sources import Tables


def fewest_days(work, able):
    """By Hall's theorem: some plants' rounds, divided by all their inspectors."""
    return max(
        (-(-sum(work[p] for p in some) // len({i for p in some for i in able[p]})) for n in range(1, len(work) + 1) for some in combinations(work, n)),
        default=0,
    )


def test_rounds_are_shared_as_evenly_as_possible():
    draw = random.Random(2)
    for _ in range(300):
        work = {p: draw.randint(1, 30) for p in range(draw.randint(0, 6))}
        able = {p: draw.sample(range(5), draw.randint(1, 4)) for p in work}
        shares, load, done = planning.share_rounds(work, able), Counter(), Counter()
        for (plant, inspector), count in shares.items():
            assert inspector in able[plant] and count > 0
            load[inspector] += count
            done[plant] += count
        assert done == Counter(work) and max(load.values(), default=0) == fewest_days(work, able)


def test_the_plan_keeps_its_rules(spark, workdir):
    tables = Tables(spark, data_dir("odd"))
    plan = planning.visit_plan(tables, "2026-12-31", 200, 3, workdir + "/unreachable").collect()
    overdue = {r["equipment_id"]: r for r in activity.overdue_equipment(tables, "2026-12-31", 200).collect()}
    grants = {r["id"]: set(r["plant_ids"] or []) for r in tables.inspector.where("is_deleted = false").collect()}
    reachable = {i for i, r in overdue.items() if any(r["plant_id"] in g for g in grants.values())}
    left = {r["equipment_id"] for r in spark.read.parquet(workdir + "/unreachable").collect()}
    assert {r["equipment_id"] for r in plan} == reachable and len(plan) == len(reachable) > 100 and left == set(overdue) - reachable
    due = {r["equipment_id"] for r in condition.stickers_to_renew(tables).collect()}
    rounds, facilities = defaultdict(list), defaultdict(list)
    for r in plan:
        assert r["plant_id"] in grants[r["inspector_id"]] and str(r["day"]) > "2026-12-31"
        assert r["bring_stickers"] == (r["equipment_id"] in due) and r["last_inspected_at"] == overdue[r["equipment_id"]]["last_inspected_at"]
        rounds[r["inspector_id"], r["day"]].append(r["facility_id"])
        facilities[r["facility_id"]].append((r["last_inspected_at"] is not None, r["last_inspected_at"], r["day"]))
    assert all(len(set(visited)) == 1 and len(visited) <= 3 for visited in rounds.values())
    for visits in facilities.values():
        by_wait = defaultdict(list)
        for known, last, day in visits:
            by_wait[known, str(last)].append(day)
        days = [by_wait[k] for k in sorted(by_wait)]
        assert all(max(a) <= min(b) for a, b in zip(days, days[1:]))
