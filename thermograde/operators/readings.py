"""Readings: the fact table joined, graded and enriched.

The step table is the largest input. Its copies are removed inside the hash
partitioning on ``inspection_id`` that the join to the inspection reuses, so
the fact is shuffled once for the inspection and once for the defect. The
inspection is joined to the equipment view before it meets the steps, which
keeps the view join off the fact side. One chronic defect on one motor may
hold a large share of all readings; they are dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograde.functions import grading
from thermograde.functions.text import equipment_class, full_equipment_name, image_key
from thermograde.operators.common import BROADCAST_MAX_ROWS, is_live, spread_join_by_sketch, unique_by_id

STEP_READING_COLUMNS = [
    "sticker_type",
    "unit_name",
    "is_sticker_present",
    "t_sticker",
    "is_test_ready",
    "t_environment",
    "t_similar_unit",
    "t_observed",
    "measured_current",
    "nominal_current",
    "is_attention_required",
    "is_resolved",
]


def live_steps(tables, where=None, columns: list[str] | None = None, visits: DataFrame | None = None) -> DataFrame:
    """Live steps, one row per step id, with all columns or with the ids and ``columns``.

    ``where`` is applied before copies are removed (copies are identical),
    so it reaches the scan and shrinks the shuffle. With ``visits``
    (inspection ids), steps of other visits are dropped before the shuffle
    when the ids are few enough to broadcast; they are dropped in any case
    by the join with the visits that follows.
    """
    steps = tables.inspection_step.where(is_live())
    if where is not None:
        steps = steps.where(where)
    if columns is not None:
        steps = steps.select(*dict.fromkeys(["id", "inspection_id", *columns]))
    if visits is not None:
        ids = visits.select("inspection_id").distinct()
        if ids.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
            steps = steps.join(F.broadcast(ids), "inspection_id", "left_semi")
    return unique_by_id(steps, "id", partition_key="inspection_id").withColumnRenamed("id", "step_id")


def live_inspections(tables, where=None) -> DataFrame:
    insp = tables.inspection.where(is_live())
    if where is not None:
        insp = insp.where(where)
    return insp


def defect_types(tables) -> DataFrame:
    return tables.broadcast_if_small(
        tables.defect_type.select(
            F.col("id").alias("defect_type_id"),
            F.col("name").alias("defect_type_name"),
            F.col("short_name").alias("defect_type_short_name"),
            "t_max",
            "t_excess",
        ),
        "defect_type",
    )


def reading_grades(tables, step_where=None, inspection_where=None, keep_step_columns: bool = False) -> DataFrame:
    """Grade every live reading of a live inspection whose defect type is known.

    One row per step id with load factor and band, rise over ambient, sticker
    minimum, both grades, the excesses and the resulting criticality.
    """
    steps = live_steps(tables, step_where).join(defect_types(tables), "defect_type_id")
    insp = live_inspections(tables, inspection_where).select(F.col("id").alias("inspection_id"))
    graded = grading.add_grades(steps.join(insp, "inspection_id", "left_semi"))
    cols = [
        "step_id",
        "inspection_id",
        "defect_id",
        "load_factor",
        "load_factor_range",
        "t_observed_excess",
        "t_sticker_min",
        "criticality_sticker_numeric",
        "criticality_load_numeric",
        "t_sticker_excess",
        "t_thermal_excess",
        "t_over_max_excess",
        "criticality_numeric",
        "criticality",
    ]
    if keep_step_columns:
        return graded
    return graded.select(*cols)


def with_equipment(df: DataFrame, tables) -> DataFrame:
    """Attach the plant, names and class of ``equipment_id``; nulls where it isn't in the equipment view."""
    view = tables.equipment_view.select(
        F.col("id").alias("equipment_id"),
        "plant_id",
        full_equipment_name(F.col("facility_name"), F.col("equipment_path")).alias("full_equipment_name"),
        "facility_name",
        "equipment_path",
        "equipment_type_name",
    )
    return df.join(view, "equipment_id", "left")


def inspections_with_equipment(tables, inspection_where=None) -> DataFrame:
    """Live inspections with their equipment's plant, names and class."""
    visits = live_inspections(tables, inspection_where).select(
        F.col("id").alias("inspection_id"),
        "equipment_id",
        "inspector_id",
        "started_at",
        "status",
    )
    return with_equipment(visits, tables)


def live_defects(tables) -> DataFrame:
    return tables.equipment_defect.where(is_live()).select(
        F.col("id").alias("defect_id"),
        F.col("equipment_id").alias("defect_equipment_id"),
        F.col("unit_name").alias("defect_unit_name"),
        F.col("status").alias("defect_status"),
        "detected_at",
        "resolved_at",
    )


def defect_readings_wide(tables, step_where=None, inspection_where=None, inspections: DataFrame | None = None,
                         defects: DataFrame | None = None) -> DataFrame:
    """Live readings of live inspections with a live defect and a known type, all columns kept.

    The base of every protocol: step readings, defect type limits, the
    inspection's equipment, plant and start, and the defect's own fields.
    ``defects`` are some of the live defects, by default all.
    """
    if step_where is None:
        step_where = F.col("defect_id").isNotNull()
    else:
        step_where = step_where & F.col("defect_id").isNotNull()
    steps = live_steps(tables, step_where, visits=inspections).withColumnRenamed("started_at", "step_started_at")
    insp = inspections if inspections is not None else inspections_with_equipment(tables, inspection_where)
    rows = steps.join(defect_types(tables), "defect_type_id").join(insp, "inspection_id")
    defects = live_defects(tables) if defects is None else defects
    return spread_join_by_sketch(rows, defects, "defect_id", by="step_id", keys=tables.inspection_step)


def defect_readings(tables) -> DataFrame:
    """One row per live reading with its inspection, live defect, known type and equipment."""
    return defect_readings_wide(tables).select(
        "step_id",
        "inspection_id",
        "equipment_id",
        "plant_id",
        "defect_id",
        "defect_type_id",
        "full_equipment_name",
        "defect_type_name",
        "unit_name",
        "defect_unit_name",
        "started_at",
    )


def graded_defect_readings(tables, step_where=None, inspection_where=None) -> DataFrame:
    """Defect readings with their grades: the fleet's graded readings of registered defects."""
    return grading.add_grades(defect_readings_wide(tables, step_where, inspection_where))


def usable_images(tables) -> DataFrame:
    """Live images with a file name that does not contain ``CCD`` (case-sensitive)."""
    img = tables.image
    return img.where(
        is_live() & F.col("original_file_name").isNotNull() & ~F.col("original_file_name").contains("CCD")
    )


def step_images(tables) -> DataFrame:
    """(inspection_step_id, image_type, image_ids): sorted ``<id>.jpg`` keys of usable images."""
    return (
        usable_images(tables)
        .groupBy("inspection_step_id", "image_type")
        .agg(F.array_sort(F.collect_list(image_key(F.col("id")))).alias("image_ids"))
    )


def photos_of_visits(tables, visits: DataFrame) -> DataFrame:
    """Usable images of the readings of ``visits``, and maybe others.

    When the visits have few enough readings to broadcast their ids, as those
    of a day or a small plant, other images are dropped as they are read.
    """
    few = lambda ids: ids.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    photos = usable_images(tables)
    seen = visits.select("inspection_id").distinct()
    if not few(seen):
        return photos
    steps = tables.inspection_step.where(is_live() & F.col("defect_id").isNotNull())
    ids = steps.join(F.broadcast(seen), "inspection_id", "left_semi").select(F.col("id").alias("inspection_step_id"))
    return photos.join(F.broadcast(ids), "inspection_step_id", "left_semi") if few(ids) else photos


def image_columns(photos: DataFrame) -> DataFrame:
    """(step_id, visual_image_ids, thermal_image_ids), null arrays when a type has none.

    One aggregation serves both types, so the images are read and shuffled once.
    """
    key = image_key(F.col("id"))

    def per_type(kind: str):
        arr = F.array_sort(F.collect_list(F.when(F.col("image_type") == kind, key)))
        return F.when(F.size(arr) > 0, arr)

    return (
        photos.groupBy(F.col("inspection_step_id").alias("step_id"))
        .agg(per_type("VISUAL").alias("visual_image_ids"), per_type("THERMAL").alias("thermal_image_ids"))
    )


def with_images(df: DataFrame, tables, visits: DataFrame) -> DataFrame:
    """Attach the image arrays to readings of ``visits``; readings without images get nulls."""
    return df.join(image_columns(photos_of_visits(tables, visits)), "step_id", "left")


def with_inspector_name(df: DataFrame, tables, how: str = "left", name_col: str = "full_name") -> DataFrame:
    insp = tables.broadcast_if_small(
        tables.inspector.select(F.col("id").alias("inspector_id"), F.col("full_name").alias(name_col)), "inspector"
    )
    return df.join(insp, "inspector_id", how)


def add_equipment_class(df: DataFrame) -> DataFrame:
    return df.withColumn("is_panel", equipment_class(F.col("equipment_type_name")))


def duplicate_defects(tables) -> DataFrame:
    """Open defects whose (equipment, unit) is registered more than once, over all time.

    Groups are counted with a partial aggregation and joined back, so a
    group of any size never has to sit in one task.
    """
    open_defects = tables.equipment_defect.where(
        is_live()
        & (F.col("status") == F.lit("DETECTED"))
        & F.col("equipment_id").isNotNull()
        & F.col("unit_name").isNotNull()
    ).select(F.col("id").alias("defect_id"), "equipment_id", "unit_name")
    groups = (
        open_defects.groupBy("equipment_id", "unit_name")
        .agg(F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return open_defects.join(groups, ["equipment_id", "unit_name"]).select(
        "defect_id", "equipment_id", "unit_name", "group_size"
    )


HISTORY_FIELDS = {
    "history_unit_name": "defect_unit_name",
    "history_detected_at": "started_at",
    "history_t_sticker": "t_sticker",
    "history_t_observed": "t_observed",
    "history_t_environment": "t_environment",
    "history_t_excess": "t_excess",
}


def earlier_readings(tables, before, since="2026-01-01", plants=None, equipment: DataFrame | None = None) -> DataFrame:
    """One row per earlier reading of the equipment: ``equipment_id``, ``step_id`` and the columns of a history.

    Readings of live steps of live inspections on live defects of the
    equipment, with a known type and started in ``[since, before)``.
    ``equipment`` (a DataFrame with ``equipment_id``) restricts the result to
    that equipment.
    """
    from thermograde.functions.time import ts_lit
    from thermograde.operators.common import in_plants

    window = (F.col("started_at") >= ts_lit(since)) & (F.col("started_at") < ts_lit(before))
    steps = live_steps(tables, window & F.col("defect_id").isNotNull()).join(
        defect_types(tables).select("defect_type_id", "t_excess"), "defect_type_id"
    )
    steps = steps.join(
        live_inspections(tables).select(F.col("id").alias("inspection_id")), "inspection_id", "left_semi"
    )
    facility = tables.facility.select(F.col("id").alias("facility_id"), "plant_id")
    plant = tables.plant.select(F.col("id").alias("plant_id"))
    equip_plant = (
        tables.equipment.select(F.col("id").alias("defect_equipment_id"), "facility_id")
        .join(tables.broadcast_if_small(facility.join(plant, "plant_id"), "facility", "plant"), "facility_id")
    )
    equip_plant = in_plants(equip_plant, plants, tables=tables)
    defects = live_defects(tables).select("defect_id", "defect_equipment_id", "defect_unit_name").join(
        equip_plant.select("defect_equipment_id"), "defect_equipment_id", "left_semi"
    )
    if equipment is not None:
        wanted = equipment.select(F.col("equipment_id").alias("defect_equipment_id")).distinct()
        defects = defects.join(wanted, "defect_equipment_id", "left_semi")
    return steps.join(defects, "defect_id").select(
        F.col("defect_equipment_id").alias("equipment_id"),
        "step_id",
        *[F.col(src).alias(dst) for dst, src in HISTORY_FIELDS.items()],
    )


def history_lists(earlier: DataFrame) -> DataFrame:
    """Earlier readings as six aligned arrays per equipment, newest first; ties in time are broken by step id.

    Nulls keep their place because whole structs are collected and sorted,
    then split into arrays.
    """
    entry = F.struct(F.col("history_detected_at").alias("k_ts"), F.col("step_id").alias("k_id"), *HISTORY_FIELDS)
    hist = earlier.groupBy("equipment_id").agg(F.sort_array(F.collect_list(entry), asc=False).alias("h"))
    return hist.select(
        "equipment_id",
        F.col("h.k_id").alias("step_ids"),
        *[F.col(f"h.{name}").alias(name) for name in HISTORY_FIELDS],
    )


def defect_history(tables, before, since="2026-01-01", plants=None, equipment: DataFrame | None = None) -> DataFrame:
    """Earlier readings per equipment, as six aligned arrays, newest first."""
    return history_lists(earlier_readings(tables, before, since, plants, equipment))
