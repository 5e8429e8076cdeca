"""The equipment tree: flattened paths, depths and roll-ups.

Each node stores only its parent. The tree is resolved by pointer jumping:
every round joins each node with the node its pointer names and moves the
pointer to that node's pointer, so a chain of length d is resolved in
``ceil(log2 d)`` rounds of one self-join each, whatever the depth. The state
is written to the shared work folder after every second round, so a lost
executor costs two rounds, not the whole tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograde.functions.text import PATH_SEPARATOR
from thermograde.operators.common import is_live
from thermograde.session import write_once

ROUNDS_PER_STEP = 2


def _double(state: DataFrame) -> DataFrame:
    """One pointer-jumping round: every open chain moves to its pointer's pointer."""
    up = state.select(
        F.col("id").alias("up_id"),
        F.col("ptr").alias("up_ptr"),
        F.col("path").alias("up_path"),
        F.col("depth").alias("up_depth"),
        F.col("ancestors").alias("up_ancestors"),
    )
    pending = F.col("ptr").isNotNull()
    found = F.col("up_id").isNotNull()
    # Finished nodes get keys of their own, so that they do not all meet on one null key.
    key = F.coalesce(F.col("ptr"), -F.col("id"))
    moved = state.join(up, key == F.col("up_id"), "left").select(
        "id",
        F.when(pending & found, F.col("up_ptr")).alias("ptr"),
        F.when(~pending, F.col("path"))
        .when(found, F.concat(F.col("up_path"), F.lit(PATH_SEPARATOR), F.col("path")))
        .alias("path"),
        F.when(~pending, F.col("depth"))
        .when(found & F.col("up_path").isNotNull(), F.col("depth") + F.col("up_depth"))
        .alias("depth"),
        F.when(pending & found, F.concat("up_ancestors", F.array("ptr"), "ancestors"))
        .otherwise(F.col("ancestors"))
        .alias("ancestors"),
    )
    # A chain that meets a node twice runs in a loop; it ends here, before it grows further.
    loops = F.size(F.array_distinct(F.array_append("ancestors", F.col("id")))) <= F.size("ancestors")
    ended = {c: F.when(~loops, F.col(c)) for c in ("ptr", "path", "depth")}
    return moved.withColumns(ended)


def equipment_tree(tables) -> DataFrame:
    """(id, equipment_path, equipment_depth, ancestor_ids) for every node.

    ``equipment_path`` joins the names from the top node down with `` > `` and
    ``equipment_depth`` counts them. A node whose chain reaches an unknown
    parent, or loops, has a null path and depth. ``ancestor_ids`` lists the
    known ancestors, top first, also for such nodes.
    """
    state = tables.equipment.select(
        "id",
        F.col("parent_id").alias("ptr"),
        F.col("name").alias("path"),
        F.lit(1).alias("depth"),
        F.array().cast("array<bigint>").alias("ancestors"),
    )
    while True:
        # Two rounds run as one plan (chains up to four levels) before the state is checked.
        for _ in range(ROUNDS_PER_STEP):
            state = _double(state)
        state = write_once(state, "tree")
        if state.where(F.col("ptr").isNotNull()).isEmpty():
            break
    return state.select(
        "id",
        F.col("path").alias("equipment_path"),
        F.col("depth").alias("equipment_depth"),
        F.array_distinct("ancestors").alias("ancestor_ids"),
    )


def control_point_totals(tables) -> DataFrame:
    """(equipment_id, total_point_count, total_sticker_count) over live control points."""
    return (
        tables.control_point.where(is_live())
        .groupBy("equipment_id")
        .agg(
            F.sum("point_count").alias("total_point_count"),
            F.sum("sticker_count").alias("total_sticker_count"),
        )
    )


def equipment_view(tables, tree: DataFrame | None = None) -> DataFrame:
    """One row per equipment node with plant, facility, path, depth and point totals.

    Facility and plant come from the node's own facility, deleted ones
    included; totals are over the node's own live control points and null
    when it has none.
    """
    tree = tree if tree is not None else equipment_tree(tables)
    facility = tables.facility.select(
        F.col("id").alias("facility_id"), F.col("plant_id"), F.col("name").alias("facility_name")
    )
    plant = tables.plant.select(F.col("id").alias("plant_id"), F.col("name").alias("plant_name"))
    fac_plant = facility.join(tables.broadcast_if_small(plant, "plant"), "plant_id", "left")
    return (
        tables.equipment.join(tree.drop("ancestor_ids"), "id", "left")
        .join(tables.broadcast_if_small(fac_plant, "facility", "plant"), "facility_id", "left")
        .join(control_point_totals(tables).withColumnRenamed("equipment_id", "id"), "id", "left")
        .select(
            "id",
            "name",
            "plant_id",
            "plant_name",
            "facility_name",
            "equipment_path",
            F.col("equipment_depth").cast("int").alias("equipment_depth"),
            "equipment_type_name",
            "is_container",
            "is_deleted",
            "total_point_count",
            "total_sticker_count",
        )
    )


def write_equipment_view(tables, path: str, mode: str = "overwrite") -> DataFrame:
    """Materialise the view as a Parquet table and return a scan of it.

    The reports of one run share the written view instead of resolving the
    tree again.
    """
    equipment_view(tables).write.mode(mode).parquet(path)
    return tables.spark.read.parquet(path)


def subtree_totals(tables, tree: DataFrame | None = None) -> DataFrame:
    """Per container: non-container descendants at any depth and their point and sticker sums."""
    tree = tree if tree is not None else equipment_tree(tables)
    kept = tables.equipment.where(F.col("is_container") == F.lit(False)).select("id")
    points = control_point_totals(tables).withColumnRenamed("equipment_id", "id")
    leaves = (
        tree.join(kept, "id")
        .join(points, "id", "left")
        .select(F.explode("ancestor_ids").alias("ancestor_id"), "total_point_count", "total_sticker_count")
    )
    rolled = leaves.groupBy("ancestor_id").agg(
        F.count("*").alias("leaf_count"),
        F.sum("total_point_count").alias("point_total"),
        F.sum("total_sticker_count").alias("sticker_total"),
    )
    containers = tables.equipment.where(F.col("is_container") == F.lit(True)).select("id")
    return containers.join(rolled, F.col("id") == F.col("ancestor_id"), "left").select(
        "id",
        F.coalesce("leaf_count", F.lit(0)).cast("bigint").alias("leaf_count"),
        F.coalesce("point_total", F.lit(0)).cast("bigint").alias("point_total"),
        F.coalesce("sticker_total", F.lit(0)).cast("bigint").alias("sticker_total"),
    )


def points_per_equipment(tables) -> DataFrame:
    """(equipment_id, point_count): points over each equipment's live control points."""
    return (
        tables.control_point.where(is_live())
        .groupBy("equipment_id")
        .agg(F.sum("point_count").alias("point_count"))
    )
