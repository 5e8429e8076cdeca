"""What shifted temperature limits would change, without grading every reading once for each shift.

A higher limit never makes a reading graver. So each reading has a highest
shift at which it still is critical, and one at which it still is critical
or an emergency, and the counts of all shifts follow from these two numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograde.functions import grading
from thermograde.operators import readings

ALWAYS = 1 << 30


def _highest_shift(estimate: Column, holds: Callable[[Column], Column]) -> Column:
    """The highest whole shift for which ``holds`` is true; ``estimate`` is the exact bound but for its rounding."""
    near = F.floor(estimate)
    return F.when(holds(near + 1), near + 1).when(holds(near), near).otherwise(near - 1)


def with_highest_shifts(graded: DataFrame, limits: grading.Limits = grading.LIMITS) -> DataFrame:
    """Add ``critical_to`` and ``severe_to`` to graded readings; null where no shift gives that grade."""
    c = F.col
    rise, t_excess = c("t_observed") - c("t_environment"), c("t_excess")
    m_sq, n_sq = c("measured_current") * c("measured_current"), c("nominal_current") * c("nominal_current")
    scaled = rise.cast("double") / (c("load_factor") * c("load_factor"))
    margin = F.lit(limits.full_load_margin)
    band, whole = c("load_factor_range"), lambda shift: shift.cast("decimal(10,0)")
    medium = (band == "MEDIUM") & c("t_similar_unit").isNull()
    camera_critical = (
        # These two don't depend on the unit's limits.
        F.when((band == "LOW") & (c("criticality_load_numeric") == 1), F.lit(ALWAYS))
        .when(
            medium,
            _highest_shift(
                rise.cast("double") / float(limits.fallback_load_sq) - t_excess.cast("double"),
                lambda s: rise > F.lit(limits.fallback_load_sq) * (t_excess + whole(s)),
            ),
        )
        .when(
            band == "HIGH",
            _highest_shift(
                scaled - t_excess.cast("double") - float(limits.full_load_margin),
                lambda s: rise * n_sq > (t_excess + whole(s) + margin) * m_sq,
            ),
        )
        .when(band == "OVERLOAD", F.ceil(rise - t_excess - margin) - 1)
    )
    camera_severe = (
        F.when((band == "MEDIUM") & (c("criticality_load_numeric") == 2), F.lit(ALWAYS))
        .when(
            band == "HIGH",
            _highest_shift(scaled - t_excess.cast("double"), lambda s: rise * n_sq >= (t_excess + whole(s)) * m_sq),
        )
        .when(band == "OVERLOAD", F.floor(rise - t_excess))
    )
    sticker = F.floor(c("t_sticker_min").cast("decimal(19,0)") - c("t_max"))
    critical = F.when(scaled.isNotNull() | (band == "OVERLOAD"), camera_critical).cast("long")
    return graded.withColumn("critical_to", critical).withColumn(
        "severe_to", F.greatest("critical_to", camera_severe.cast("long"), sticker.cast("long"))
    )


def limit_revision_effect(tables, shifts: Iterable[int]) -> DataFrame:
    """Per defect type and shift of its two limits: readings that would grade critical or emergency, and their equipment."""
    asked = F.array(*(F.lit(int(s)) for s in sorted(set(shifts))))
    visits = tables.inspection.select(F.col("id").alias("inspection_id"), "equipment_id")
    shifted = with_highest_shifts(readings.reading_grades(tables, keep_step_columns=True)).join(visits, "inspection_id")
    # Shifts beyond those asked for count alike.
    within = lambda name: F.least(F.greatest(F.col(name), F.array_min(asked) - 1), F.array_max(asked)).alias(name)
    kinds = shifted.groupBy("defect_type_id", "equipment_id", within("critical_to"), within("severe_to")).agg(F.count("*").alias("n"))
    by_equipment = kinds.groupBy("defect_type_id", "equipment_id").agg(
        F.max("severe_to").alias("severe_to"),
        F.collect_list(F.struct("critical_to", "severe_to", "n")).alias("kinds"),
    )
    each = by_equipment.select("defect_type_id", "kinds", "severe_to", F.explode(asked).alias("shift"))
    total = lambda fits: F.aggregate(
        "kinds", F.lit(0).cast("long"), lambda sum_, k: sum_ + F.when(fits(k), k["n"]).otherwise(F.lit(0).cast("long"))
    )
    counted = each.groupBy("defect_type_id", "shift").agg(
        F.sum(total(lambda k: F.lit(True))).alias("readings"),
        F.sum(total(lambda k: k["critical_to"] >= F.col("shift"))).alias("critical"),
        F.sum(total(lambda k: k["severe_to"] >= F.col("shift"))).alias("severe"),
        F.count_if(F.col("severe_to") >= F.col("shift")).alias("equipment"),
    )
    every = tables.defect_type.select(F.col("id").alias("defect_type_id"), F.explode(asked).alias("shift"))
    return every.join(counted, ["defect_type_id", "shift"], "left").fillna(0).select(
        "defect_type_id", "shift", "readings", "critical", (F.col("severe") - F.col("critical")).alias("emergency"), "equipment"
    )
