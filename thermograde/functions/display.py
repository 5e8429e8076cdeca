"""Display formats of report values, as Column expressions.

Protocols show dates as ``dd.mm.yyyy``, times as ``dd.mm.yyyy HH:MM``,
counts with thousands separators and temperatures with a fixed number of
decimals; a missing value is shown as ``N/A``. Rounding is half-even on the
exact decimal before formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "N/A"


def show_date(col: Column) -> Column:
    return F.coalesce(F.date_format(col, "dd.MM.yyyy"), F.lit(MISSING))


def show_datetime(col: Column) -> Column:
    return F.coalesce(F.date_format(col, "dd.MM.yyyy HH:mm"), F.lit(MISSING))


def show_count(col: Column) -> Column:
    """Thousands separated by a space: 1234567 gives ``1 234 567``."""
    return F.coalesce(F.replace(F.format_number(col.cast("bigint"), 0), F.lit(","), F.lit(" ")), F.lit(MISSING))


def show_decimal(col: Column, places: int = 1) -> Column:
    """``places`` decimals after half-even rounding of the value itself; thousands separated by a space."""
    text = F.format_number(F.bround(col, places), places)
    return F.coalesce(F.replace(text, F.lit(","), F.lit(" ")), F.lit(MISSING))


def format_values(df, formats: dict[str, str]):
    """Replace columns by their display text; ``formats`` maps a column to
    ``date``, ``datetime``, ``count`` or ``decimal1``/``decimal2``/``decimal4``."""
    exprs = {}
    for name, kind in formats.items():
        col = F.col(name)
        if kind == "date":
            exprs[name] = show_date(col)
        elif kind == "datetime":
            exprs[name] = show_datetime(col)
        elif kind == "count":
            exprs[name] = show_count(col)
        elif kind.startswith("decimal"):
            exprs[name] = show_decimal(col, int(kind[len("decimal"):]))
        else:
            raise ValueError(f"unknown display format {kind!r}")
    return df.withColumns(exprs)
