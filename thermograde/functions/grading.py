"""Load-adjusted thermal grading of a reading, as native Column expressions.

A reading is graded twice. The camera grade compares the rise over ambient
``dT = t_observed - t_environment``, scaled to the load factor
``L = measured_current / nominal_current``, with the limits of the band the
load falls in. The sticker grade compares the lowest temperature printed on
the irreversible sticker with the unit's highest allowed temperature. The
smaller grade wins: 1 CRITICAL, 2 EMERGENCY, 3 DEVELOPING.

Readings lie on a 0.1 grid, so limits are hit exactly. All threshold tests
therefore stay in exact decimals, with divisions by ``L**2`` cross-multiplied
(``dT / L**2 > x`` is ``dT * nominal**2 > x * measured**2``). Only the excess
values reported for display are doubles.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Limits:
    """Band edges and limits of the grading table."""

    low_edge: Decimal = Decimal("0.3")  # L below this is LOW
    high_edge: Decimal = Decimal("0.6")  # L from here on is HIGH
    overload_edge: Decimal = Decimal("1")  # L above this is OVERLOAD
    low_rise: Decimal = Decimal("10")  # LOW: CRITICAL when dT exceeds it
    half_load_rise: Decimal = Decimal("30")  # MEDIUM: EMERGENCY from this half-load rise
    fallback_load_sq: Decimal = Decimal("0.36")  # MEDIUM without a similar unit assumes L = 0.6
    full_load_margin: Decimal = Decimal("30")  # HIGH, OVERLOAD: CRITICAL above T + this


LIMITS = Limits()

CRITICALITY_NAMES = {1: "CRITICAL", 2: "EMERGENCY", 3: "DEVELOPING"}


def _dec(value: Decimal) -> Column:
    return F.lit(value)


def load_factor(measured: Column, nominal: Column) -> Column:
    """``L = measured / nominal`` as a double; null if either is 0 or null."""
    return F.when(
        (measured != 0) & (nominal != 0), measured.cast("double") / nominal.cast("double")
    )


def _signed_measured(measured: Column, nominal: Column) -> Column:
    # Comparing L with an edge e is comparing measured*sign(nominal) with e*|nominal|.
    return F.when(nominal > 0, measured).otherwise(-measured)


def _band_tests(measured: Column, nominal: Column, limits: Limits = LIMITS) -> dict[str, Column]:
    """One cheap, exact predicate per band (each compares decimals once or twice)."""
    known = (measured != 0) & (nominal != 0)
    signed = _signed_measured(measured, nominal)
    n_abs = F.abs(nominal)
    over = signed > _dec(limits.overload_edge) * n_abs
    low = signed < _dec(limits.low_edge) * n_abs
    below_high = signed < _dec(limits.high_edge) * n_abs
    return {
        "LOW": known & low,
        "MEDIUM": known & ~low & below_high,
        "HIGH": known & ~below_high & ~over,
        "OVERLOAD": F.coalesce(~known | over, F.lit(True)),
    }


def load_band(measured: Column, nominal: Column, limits: Limits = LIMITS) -> Column:
    """LOW, MEDIUM, HIGH or OVERLOAD; an unknown load counts as OVERLOAD."""
    tests = _band_tests(measured, nominal, limits)
    return (
        F.when(tests["LOW"], F.lit("LOW"))
        .when(tests["MEDIUM"], F.lit("MEDIUM"))
        .when(tests["HIGH"], F.lit("HIGH"))
        .otherwise(F.lit("OVERLOAD"))
    )


def temperature_rise(observed: Column, ambient: Column) -> Column:
    """``dT = t_observed - t_environment`` in exact decimals."""
    return observed - ambient


def sticker_minimum(t_sticker: Column) -> Column:
    """The first run of ASCII digits of the sticker text, as a number.

    ``>100`` and ``100-120`` give 100, ``-5.5`` gives 5; no digits give null.
    """
    return F.regexp_substr(t_sticker, F.lit("[0-9]+")).try_cast("bigint")


def sticker_grade(t_min: Column, t_max: Column) -> Column:
    """2 when the sticker shows the unit's limit was reached, otherwise 3."""
    return F.when(t_min >= t_max, F.lit(2)).otherwise(F.lit(3))


def sticker_excess(t_min: Column, t_max: Column) -> Column:
    """How far the sticker minimum passes ``t_max``; 0 when it does not or is unknown."""
    diff = (t_min.cast("decimal(19,0)") - t_max).cast("decimal(21,2)")
    return F.greatest(diff, F.lit(0).cast("decimal(21,2)"))


def camera_grade_and_excess(
    observed: Column,
    ambient: Column,
    similar: Column,
    measured: Column,
    nominal: Column,
    t_excess: Column,
    limits: Limits = LIMITS,
) -> tuple[Column, Column]:
    """The camera grade (1, 2 or 3) and its excess over the band's limit (double, >= 0).

    LOW: dT > 10 is CRITICAL. MEDIUM with a similar unit: the half-load rise
    ``(t_observed - t_similar_unit) / L**2 / 4`` from 30 on is EMERGENCY.
    MEDIUM without one: ``dT / 0.36 - T`` above 0 is CRITICAL. HIGH
    (``dT / L**2 - T``) and OVERLOAD (``dT - T``): above 30 CRITICAL, from 0 to
    30 EMERGENCY. Null operands leave grade 3 and excess 0.
    """
    d_t = observed - ambient
    d_sim = observed - similar
    n_sq = nominal * nominal
    m_sq = measured * measured
    l_f = load_factor(measured, nominal)
    l_sq = l_f * l_f
    d_t_d = d_t.cast("double")
    t_d = t_excess.cast("double")

    tests = _band_tests(measured, nominal, limits)
    low, medium, high, overload = tests["LOW"], tests["MEDIUM"], tests["HIGH"], tests["OVERLOAD"]

    low_hit = low & (d_t > _dec(limits.low_rise))
    half_hit = medium & similar.isNotNull() & (d_sim * n_sq >= _dec(limits.half_load_rise * 4) * m_sq)
    half_pos = half_hit & (d_sim * n_sq > _dec(limits.half_load_rise * 4) * m_sq)
    fb_hit = medium & similar.isNull() & (d_t > _dec(limits.fallback_load_sq) * t_excess)
    # HIGH: m = dT*n^2/meas^2 - T, compared exactly.
    high_crit = high & (d_t * n_sq > (t_excess + _dec(limits.full_load_margin)) * m_sq)
    high_emer = high & (d_t * n_sq >= t_excess * m_sq)
    high_pos = high & (d_t * n_sq > t_excess * m_sq)
    over_m = d_t - t_excess
    over_crit = overload & (over_m > _dec(limits.full_load_margin))
    over_emer = overload & (over_m >= 0)

    grade = (
        F.when(low_hit, F.lit(1))
        .when(half_hit, F.lit(2))
        .when(fb_hit, F.lit(1))
        .when(high_crit, F.lit(1))
        .when(high_emer, F.lit(2))
        .when(over_crit, F.lit(1))
        .when(over_emer, F.lit(2))
        .otherwise(F.lit(3))
    )
    excess = (
        F.when(low_hit, (d_t - _dec(limits.low_rise)).cast("double"))
        .when(half_pos, d_sim.cast("double") / l_sq / 4.0 - float(limits.half_load_rise))
        .when(fb_hit, d_t_d / float(limits.fallback_load_sq) - t_d)
        .when(high_pos, d_t_d / l_sq - t_d)
        .when(overload & (over_m > 0), over_m.cast("double"))
        .otherwise(F.lit(0.0))
    )
    return grade, excess


def criticality_name(numeric: Column) -> Column:
    """1 CRITICAL, 2 EMERGENCY, 3 DEVELOPING."""
    expr = F.when(numeric == 1, F.lit(CRITICALITY_NAMES[1]))
    for code in (2, 3):
        expr = expr.when(numeric == code, F.lit(CRITICALITY_NAMES[code]))
    return expr


def add_grades(df, limits: Limits = LIMITS):
    """Add the grading columns to a DataFrame of readings joined to their defect type.

    Needs t_observed, t_environment, t_similar_unit, measured_current,
    nominal_current, t_sticker, t_max and t_excess. Adds load_factor,
    load_factor_range, t_observed_excess, t_sticker_min,
    criticality_sticker_numeric, criticality_load_numeric, t_sticker_excess,
    t_thermal_excess, t_over_max_excess, criticality_numeric, criticality.
    All are projections, so they stay inside one generated code stage.
    """
    c = F.col
    df = df.withColumns(
        {
            "load_factor": load_factor(c("measured_current"), c("nominal_current")),
            "load_factor_range": load_band(c("measured_current"), c("nominal_current"), limits),
            "t_observed_excess": temperature_rise(c("t_observed"), c("t_environment")),
            "t_sticker_min": sticker_minimum(c("t_sticker")),
        }
    )
    grade, excess = camera_grade_and_excess(
        c("t_observed"),
        c("t_environment"),
        c("t_similar_unit"),
        c("measured_current"),
        c("nominal_current"),
        c("t_excess"),
        limits,
    )
    df = df.withColumns(
        {
            "criticality_sticker_numeric": sticker_grade(c("t_sticker_min"), c("t_max")),
            "criticality_load_numeric": grade,
            "t_sticker_excess": sticker_excess(c("t_sticker_min"), c("t_max")),
            "t_thermal_excess": excess,
        }
    )
    df = df.withColumns(
        {
            "t_over_max_excess": F.greatest(
                c("t_sticker_excess").cast("double"), c("t_thermal_excess"), F.lit(0.0)
            ),
            "criticality_numeric": F.least(
                c("criticality_sticker_numeric"), c("criticality_load_numeric")
            ),
        }
    )
    return df.withColumn("criticality", criticality_name(c("criticality_numeric")))


def _truthy_number(col: Column) -> Column:
    return col.isNotNull() & (col != 0)


def verdict(t_max: Column, t_observed: Column, t_sticker: Column, excess: Column, numeric: Column) -> Column:
    """The protocol's verdict for a graded reading.

    Null unless ``t_max`` is set and non-zero and there is a camera reading or
    sticker text. Then WITHIN_NORM when there is no excess, otherwise
    IMMEDIATE_REPAIR, REPAIR or MONITOR for CRITICAL, EMERGENCY, DEVELOPING.
    """
    has_reading = _truthy_number(t_observed) | (t_sticker.isNotNull() & (t_sticker != ""))
    return (
        F.when(~(_truthy_number(t_max) & has_reading), F.lit(None).cast("string"))
        .when(~_truthy_number(excess), F.lit("WITHIN_NORM"))
        .when(numeric == 1, F.lit("IMMEDIATE_REPAIR"))
        .when(numeric == 2, F.lit("REPAIR"))
        .otherwise(F.lit("MONITOR"))
    )


def reported_rises(df):
    """Add rise, rise_50 and rise_100 as the protocol reports them.

    Only test-ready readings report rises. ``rise`` is dT when both
    temperatures are set and non-zero; ``rise_50`` the half-load rise of a
    MEDIUM reading and ``rise_100`` the full-load rise of a HIGH one, each
    only when non-zero.
    """
    c = F.col
    ready = c("is_test_ready") == F.lit(True)
    l_f = load_factor(c("measured_current"), c("nominal_current"))
    l_sq = l_f * l_f
    rise_50 = (c("t_observed") - c("t_similar_unit")).cast("double") / l_sq / 4.0
    rise_100 = (c("t_observed") - c("t_environment")).cast("double") / l_sq
    return df.withColumns(
        {
            "rise": F.when(
                ready & _truthy_number(c("t_observed")) & _truthy_number(c("t_environment")),
                c("t_observed") - c("t_environment"),
            ),
            "rise_50": F.when(
                ready & (c("load_factor_range") == "MEDIUM") & _truthy_number(rise_50), rise_50
            ),
            "rise_100": F.when(
                ready & (c("load_factor_range") == "HIGH") & _truthy_number(rise_100), rise_100
            ),
        }
    )
