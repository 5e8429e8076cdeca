"""Who visits which overdue equipment on which day.

A day's work of an inspector is a round through one facility. What remains
to be decided in one place is only how many rounds each inspector makes in
each plant, which depends on the fixed tables of plants and inspectors; the
rounds themselves are numbered and matched by Spark.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograde.functions.time import as_date
from thermograde.operators import activity, condition
from thermograde.operators.common import is_live, row_numbers
from thermograde.operators.scope import grants
from thermograde.session import write_once


def _shared(work: dict[int, int], able: dict[int, list[int]], limit: int) -> dict[tuple[int, int], int] | None:
    """Every plant's rounds dealt to its inspectors, none with more than ``limit``; None if that can't be done."""
    given: dict[tuple[int, int], int] = defaultdict(int)
    load: dict[int, int] = defaultdict(int)
    for plant, left in work.items():
        while left:
            # Look for an inspector with room, directly or through others who pass rounds of other plants on.
            queue, taker, giver, free = [plant], {}, {plant: None}, None
            for p in queue:
                for i in able[p]:
                    if i in taker:
                        continue
                    taker[i] = p
                    if load[i] < limit:
                        free = i
                        break
                    for q in [q for q in work if q not in giver and given[q, i]]:
                        giver[q] = i
                        queue.append(q)
                if free is not None:
                    break
            if free is None:
                return None
            path, i = [], free
            while i is not None:
                path.append((taker[i], i))
                i = giver[taker[i]]
            moved = min(left, limit - load[free], *(given[p, giver[p]] for p, _ in path[:-1]))
            for p, i in path:
                given[p, i] += moved
                if giver[p] is not None:
                    given[p, giver[p]] -= moved
            load[free] += moved
            left -= moved
    return {pair: n for pair, n in given.items() if n}


def share_rounds(work: dict[int, int], able: dict[int, list[int]]) -> dict[tuple[int, int], int]:
    """Rounds per (plant, inspector), so that the busiest inspector has as few as possible."""
    low, high = 0, sum(work.values())
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _shared(work, able, middle) is not None else (middle + 1, high)
    return _shared(work, able, high)


def visit_plan(tables, as_of, days: int, per_day: int, folder: str) -> DataFrame:
    """A day and an inspector for all overdue equipment that a live inspector may visit, longest waiting first.

    An inspector visits at most ``per_day`` equipment a day, all in one
    facility. No plan by these rules takes fewer days. Overdue equipment that
    nobody may visit is written to ``folder``.
    """
    spark = tables.spark
    live = tables.inspector.where(is_live()).select(F.col("id").alias("inspector_id"))
    # At most one row for each plant and inspector.
    allowed = grants(tables).join(live, "inspector_id").distinct().collect()
    able: dict[int, list[int]] = defaultdict(list)
    for inspector, plant in sorted((r["inspector_id"], r["plant_id"]) for r in allowed):
        able[plant].append(inspector)

    facilities = tables.equipment.select(F.col("id").alias("equipment_id"), "facility_id")
    stickers = condition.stickers_to_renew(tables).select("equipment_id", F.lit(True).alias("bring_stickers"))
    overdue = activity.overdue_equipment(tables, as_of, days).join(facilities, "equipment_id").join(stickers, "equipment_id", "left")
    overdue = write_once(overdue.fillna(False, ["bring_stickers"]), "overdue")
    reachable = F.col("plant_id").isin(list(able))
    overdue.where(~reachable).write.parquet(folder)

    waiting = [F.col("last_inspected_at").asc_nulls_first(), F.col("equipment_id").asc()]
    queue = row_numbers(overdue.where(reachable), ["facility_id"], waiting, "number")
    queue = write_once(queue.withColumn("round", F.floor((F.col("number") - 1) / per_day)).drop("number"), "queue")
    # Rounds of a plant go by their longest waiting equipment; those of a facility keep their order.
    firsts = queue.groupBy("plant_id", "facility_id", "round").agg(
        F.min(F.coalesce("last_inspected_at", F.lit("0001-01-01").cast("timestamp_ntz"))).alias("since")
    )
    rounds = row_numbers(firsts, ["plant_id"], [F.col(c).asc() for c in ("since", "facility_id", "round")], "number")

    work = {r["plant_id"]: r["count"] for r in firsts.groupBy("plant_id").count().collect()}
    shares, used = [], defaultdict(int)
    for (plant, inspector), count in sorted(share_rounds(work, able).items()):
        shares.append((plant, inspector, used[inspector] + 1, used[inspector] + count))
        used[inspector] += count
    shares = spark.createDataFrame(shares, "plant_id long, inspector_id long, first int, last int")
    slots = shares.select("plant_id", "inspector_id", F.explode(F.sequence("first", "last")).alias("after"))
    slots = row_numbers(slots, ["plant_id"], [F.col("after").asc(), F.col("inspector_id").asc()], "number")
    placed = rounds.join(slots, ["plant_id", "number"]).select("facility_id", "round", "inspector_id", "after")
    return queue.join(placed, ["facility_id", "round"]).select(
        "equipment_id", "plant_id", "facility_id", "inspector_id",
        F.date_add(F.lit(as_date(as_of)), F.col("after")).alias("day"), "last_inspected_at", "bring_stickers",
    )
