"""Display formats, day spines and text helpers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from thermograde.functions.display import format_values
from thermograde.functions.text import flat_path, folder_name, full_equipment_name
from thermograde.functions.time import day_spine


def test_format_values(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 7, 5), 1234567, Decimal("0.25"), Decimal("2.35")),
         (None, None, None, None, None)],
        "d date, t timestamp_ntz, n bigint, x decimal(8,2), y decimal(8,2)",
    )
    rows = format_values(df, {"d": "date", "t": "datetime", "n": "count", "x": "decimal1", "y": "decimal1"}).collect()
    assert tuple(rows[0]) == ("01.03.2026", "01.03.2026 07:05", "1 234 567", "0.2", "2.4")
    assert tuple(rows[1]) == ("N/A",) * 5


def test_day_spine(spark):
    assert [r.day.day for r in day_spine(spark, "2026-03-30", "2026-04-02").collect()] == [30, 31, 1, 2]
    assert day_spine(spark, "2026-03-02", "2026-03-01").count() == 0


def test_names_and_folders(spark):
    df = spark.createDataFrame(
        [("F", "a > K10 > K1", "K1"), ("F", "Top", "Top"), (None, "x", "x")], "f string, p string, n string"
    )
    got = df.select(
        full_equipment_name(F.col("f"), F.col("p")), folder_name(F.col("p"), F.col("n")), flat_path(F.col("f"), F.col("p"))
    ).collect()
    assert tuple(got[0]) == ("F > a > K10 > K1", "a0", "F a K10 K1")
    assert tuple(got[1]) == ("F > Top", "Top", "F Top")
    assert got[2][0] is None
