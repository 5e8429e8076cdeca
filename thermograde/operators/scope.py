"""Access and choice lists: which plants an inspector may see.

An inspector's grants are the plant ids in ``inspector.plant_ids``. Plant
names are not unique, so a report chosen by name covers every plant of that
name, and the access gate admits it only when the inspector holds a grant on
all of them (relational division).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograde.functions.text import ALL_OPTION
from thermograde.operators.common import is_all, live, name_order


def grants(tables) -> DataFrame:
    """(inspector_id, plant_id), one row per distinct non-null grant."""
    return (
        tables.inspector.select(
            F.col("id").alias("inspector_id"),
            F.explode(F.array_distinct("plant_ids")).alias("plant_id"),
        )
        .where(F.col("plant_id").isNotNull())
    )


def access_gate(tables) -> DataFrame:
    """(inspector_id, plant_name, plant_ids) for every name the inspector may open.

    Over all plant rows, deleted ones included, grouped by exact name: a row
    exists only if every plant of that name is among the inspector's grants;
    ``plant_ids`` is then the ascending array of those plants.
    """
    plants = tables.plant.select("id", "name")
    by_name = plants.groupBy("name").agg(
        F.array_sort(F.collect_list("id")).alias("plant_ids"),
        F.count("*").alias("plants"),
    )
    granted = (
        grants(tables)
        .join(tables.broadcast_if_small(plants, "plant"), F.col("plant_id") == F.col("id"))
        .groupBy("inspector_id", "name")
        .agg(F.count("*").alias("granted"))
    )
    return (
        granted.join(by_name, "name")
        .where(F.col("granted") == F.col("plants"))
        .select("inspector_id", F.col("name").alias("plant_name"), "plant_ids")
    )


def resolve_scope(tables, inspector_id, plant_name) -> DataFrame:
    """The plant ids a report for (inspector, plant name) covers; no rows if denied."""
    return (
        access_gate(tables)
        .where((F.col("inspector_id") == F.lit(inspector_id)) & (F.col("plant_name") == F.lit(plant_name)))
        .select(F.explode("plant_ids").alias("plant_id"))
    )


def plant_options(tables, collation: str | None = None) -> DataFrame:
    """(inspector_id, plant_id, plant_name): live plants each inspector holds a grant on.

    Plants that share a name stay separate rows; names are exact. Ordered by
    inspector, then name (binary, or under ``collation``).
    """
    plants = live(tables.plant).select(F.col("id").alias("plant_id"), F.col("name").alias("plant_name"))
    options = (
        grants(tables)
        .join(tables.broadcast_if_small(plants, "plant"), "plant_id")
        .select("inspector_id", "plant_id", "plant_name")
    )
    return name_order(options, ["inspector_id", "plant_name"], collation, ["plant_id"])


def _with_all(df: DataFrame, collation: str | None = None) -> DataFrame:
    spark = df.sparkSession
    return name_order(df.unionByName(spark.createDataFrame([(ALL_OPTION,)], "name string")), ["name"], collation)


def facility_options(tables, plant_name: str, collation: str | None = None) -> DataFrame:
    """Names of live facilities of live plants called ``plant_name``, plus ALL."""
    plants = live(tables.plant).where(F.col("name") == F.lit(plant_name)).select(F.col("id").alias("plant_id"))
    facilities = live(tables.facility).join(tables.broadcast_if_small(plants, "plant"), "plant_id", "left_semi").select("name")
    return _with_all(facilities, collation)


def folder_options(tables, plant_name: str, facility_name: str, collation: str | None = None) -> DataFrame:
    """Paths of live containers at depth 1 or 2 of that plant and facility, plus ALL.

    With facility ALL only the ALL choice comes back.
    """
    view = tables.equipment_view
    if is_all(facility_name):
        folders = view.limit(0).select(F.col("equipment_path").alias("name"))
    else:
        folders = view.where(
            (F.col("is_container") == F.lit(True))
            & (F.col("equipment_depth") <= 2)
            & live_flag(view)
            & (F.col("plant_name") == F.lit(plant_name))
            & (F.col("facility_name") == F.lit(facility_name))
        ).select(F.col("equipment_path").alias("name"))
    return _with_all(folders, collation)


def live_flag(view: DataFrame):
    return F.col("is_deleted") == F.lit(False)


def inspector_roster(tables, collation: str | None = None) -> DataFrame:
    """Live inspectors with their positions, by name (binary, or under ``collation``)."""
    return name_order(live(tables.inspector).select("id", "full_name", "position"), ["full_name"], collation, ["id"])
