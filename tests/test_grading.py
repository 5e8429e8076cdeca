"""Grading: every edge of the decision table, and an exact brute-force check on random readings."""

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from thermograde.functions.grading import add_grades

DEC = T.DecimalType(8, 2)
SCHEMA = T.StructType(
    [
        T.StructField("case", T.StringType()),
        T.StructField("t_observed", DEC),
        T.StructField("t_environment", DEC),
        T.StructField("t_similar_unit", DEC),
        T.StructField("measured_current", DEC),
        T.StructField("nominal_current", DEC),
        T.StructField("t_sticker", T.StringType()),
        T.StructField("t_max", DEC),
        T.StructField("t_excess", DEC),
    ]
)


def dec(x):
    return None if x is None else Decimal(str(x))


# (case, observed, ambient, similar, measured, sticker, band, criticality, overall excess);
# every row has t_max 90, t_excess 50 and nominal current 100.
CASES = [
    ("LOW on the limit", 32.2, 22.2, None, 20, None, "LOW", "DEVELOPING", 0),
    ("LOW just over", 32.3, 22.2, None, 20, None, "LOW", "CRITICAL", 0.1),
    ("half-load rise exactly 30", 50.8, 20, 40, 30, None, "MEDIUM", "EMERGENCY", 0),
    ("MEDIUM just under", 50.7, 20, 40, 30, None, "MEDIUM", "DEVELOPING", 0),
    ("fallback on the limit", 38, 20, None, 50, None, "MEDIUM", "DEVELOPING", 0),
    ("fallback over", 41.6, 20, None, 50, None, "MEDIUM", "CRITICAL", 10),
    ("L = 0.6 on the limit", 38, 20, None, 60, None, "HIGH", "EMERGENCY", 0),
    ("HIGH under", 37.9, 20, None, 60, None, "HIGH", "DEVELOPING", 0),
    ("HIGH exactly 30 over", 71.2, 20, None, 80, None, "HIGH", "EMERGENCY", 30),
    ("L = 1 more than 30 over", 100.1, 20, None, 100, None, "HIGH", "CRITICAL", 30.1),
    ("OVERLOAD under", 69.9, 20, None, 120, None, "OVERLOAD", "DEVELOPING", 0),
    ("zero current", 70, 20, None, 0, None, "OVERLOAD", "EMERGENCY", 0),
    ("unknown current", 101, 20, None, None, None, "OVERLOAD", "CRITICAL", 31),
    ("no reading", None, 20, None, 80, None, "HIGH", "DEVELOPING", 0),
    ("sticker on the limit", 25, 20, None, 80, "90", "HIGH", "EMERGENCY", 0),
    ("sticker range", 25, 20, None, 80, "100-120", "HIGH", "EMERGENCY", 10),
    ("sticker without digits", 25, 20, None, 80, "n/a", "HIGH", "DEVELOPING", 0),
    ("camera grade, sticker excess", 35, 20, None, 20, ">130", "LOW", "CRITICAL", 40),
]


def test_decision_table_edges(spark):
    rows = [(c, dec(o), dec(a), dec(s), dec(m), dec(100), t, dec(90), dec(50)) for c, o, a, s, m, t, *_ in CASES]
    got = {r["case"]: r for r in add_grades(spark.createDataFrame(rows, SCHEMA)).collect()}
    for case, *_, band, crit, excess in CASES:
        r = got[case]
        assert r["load_factor_range"] == band, case
        assert r["criticality"] == crit, case
        assert r["t_over_max_excess"] == pytest.approx(excess, abs=1e-9), case
        # On a limit the excess is exactly 0, as any other number would count as exceeded.
        assert r["t_over_max_excess"] > 0 if excess else r["t_over_max_excess"] == 0


def test_sticker_parsing(spark):
    texts = ["90", ">100", "100-120", "<60", "-5.5", " 80 ", "≥110°C", "n/a", "", None, "١٢٣"]
    rows = [("s", None, None, None, None, None, t, dec(90), dec(50)) for t in texts]
    got = [r["t_sticker_min"] for r in add_grades(spark.createDataFrame(rows, SCHEMA)).orderBy("t_sticker").collect()]
    by_text = dict(zip(sorted(texts, key=lambda x: (x is not None, x)), got))
    assert by_text["90"] == 90 and by_text[">100"] == 100 and by_text["100-120"] == 100
    assert by_text["<60"] == 60 and by_text["-5.5"] == 5 and by_text[" 80 "] == 80 and by_text["≥110°C"] == 110
    assert by_text["n/a"] is None and by_text[""] is None and by_text[None] is None
    assert by_text["١٢٣"] is None  # only ASCII digits count


def _frac(x):
    return None if x is None else Fraction(str(x))


def exact_grade(obs, amb, sim, meas, nom, t_min, t_max, t_exc):
    """Brute-force grading with exact fractions."""
    obs, amb, sim, meas, nom, t_max, t_exc = map(_frac, (obs, amb, sim, meas, nom, t_max, t_exc))
    L = meas / nom if meas not in (None, 0) and nom not in (None, 0) else None
    if L is None or L > 1:
        band = "OVERLOAD"
    elif L < Fraction(3, 10):
        band = "LOW"
    elif L < Fraction(6, 10):
        band = "MEDIUM"
    else:
        band = "HIGH"
    dT = obs - amb if obs is not None and amb is not None else None
    g, e = 3, Fraction(0)
    if band == "LOW" and dT is not None and dT > 10:
        g, e = 1, dT - 10
    elif band == "MEDIUM" and sim is not None:
        if obs is not None:
            m = (obs - sim) / L**2 / 4
            if m >= 30:
                g, e = 2, m - 30
    elif band == "MEDIUM":
        if dT is not None and t_exc is not None:
            m = dT / Fraction(36, 100) - t_exc
            if m > 0:
                g, e = 1, m
    elif band in ("HIGH", "OVERLOAD") and dT is not None and t_exc is not None:
        m = (dT / L**2 if band == "HIGH" else dT) - t_exc
        if m > 30:
            g = 1
        elif m >= 0:
            g = 2
        if m > 0:
            e = m
    sg = 2 if t_min is not None and t_max is not None and t_min >= t_max else 3
    se = max(Fraction(t_min) - t_max, Fraction(0)) if t_min is not None and t_max is not None else Fraction(0)
    return band, min(g, sg), float(max(se, e, Fraction(0)))


tenth = st.integers(min_value=-200, max_value=2000).map(lambda i: Decimal(i) / 10)


def maybe(strategy):
    return st.one_of(st.none(), strategy)


reading = st.tuples(
    maybe(tenth), maybe(tenth), maybe(tenth),
    maybe(st.integers(min_value=-50, max_value=300).map(lambda i: Decimal(i) * 5)),
    maybe(st.sampled_from([Decimal(0), Decimal(100), Decimal(250), Decimal(-100)])),
    maybe(st.integers(min_value=0, max_value=200).map(str)),
    maybe(st.sampled_from([Decimal(70), Decimal(90), Decimal(120)])),
    maybe(st.sampled_from([Decimal(30), Decimal(50), Decimal("45.5")])),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=50, max_size=200))
def test_grades_equal_exact_fractions(spark, batch):
    rows = [(str(i), o, a, s, m, n, t, tm, te) for i, (o, a, s, m, n, t, tm, te) in enumerate(batch)]
    got = {r["case"]: r for r in add_grades(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (o, a, s, m, n, t, tm, te) in enumerate(batch):
        band, crit, excess = exact_grade(o, a, s, m, n, None if t is None else int(t), tm, te)
        r = got[str(i)]
        assert r["load_factor_range"] == band
        assert r["criticality_numeric"] == crit
        assert r["t_over_max_excess"] == pytest.approx(excess, rel=1e-9, abs=1e-9)


def test_hotter_reading_never_lowers_severity(spark):
    base = [("c", dec(20 + k / 10), dec(20), None, dec(80), dec(100), None, dec(90), dec(50)) for k in range(0, 1200, 7)]
    got = add_grades(spark.createDataFrame(base, SCHEMA)).orderBy("t_observed").collect()
    grades = [r["criticality_numeric"] for r in got]
    assert all(b <= a for a, b in zip(grades, grades[1:]))
