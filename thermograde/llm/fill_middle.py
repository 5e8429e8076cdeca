"""Fill-in-the-middle texts: a part of each text is moved to its end, so that models learn to fill gaps.

A text is a row of units: a run of the letters A to Z, or any other single
character. Two cuts between units part it into prefix, middle and suffix.
One match of the whole text keeps where every unit ends, which gives both the
number of units and the places of the cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograde.llm.common import rows_of, text_of

UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")
PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
# Prefix, suffix, middle; suffix, prefix, middle; or the text as it is.
PSM, SPM, PLAIN = "psm", "spm", "plain"


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4]) for at in range(0, 16, 4)]


def rearrange(text: str, first: int, second: int, form_draw: int, order_draw: int, plain: int, suffix_first: int):
    """``(units, form, prefix length, middle length, rearranged text)``; lengths are null for a plain text."""
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    if not text or form_draw % 100 >= 100 - plain or any(marker in text for marker in MARKERS):
        return n, PLAIN, None, None, text
    start, end = (ends[cut - 1] if cut else 0 for cut in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order_draw % 100 < suffix_first:
        return n, SPM, start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, PSM, start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Every document with its middle moved to the end.

    ``plain`` per cent of the texts stay as they are, and so do empty texts
    and those that hold a marker. Of the others, ``suffix_first`` per cent
    begin with the suffix. Cuts and forms depend on ``seed`` and ``doc_id``
    alone, so reruns agree.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``text``. Null texts count as empty, rows without an
    id share their draws, repeated rows give equal results, other columns are
    ignored, and an empty table gives no rows.
    """
    kind = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches, ["doc_id", "text"]):
            out = [(i, *rearrange(text, *draws(seed, i), plain, suffix_first)) for i, text in zip(ids, texts)]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*out), types)], names)

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(run, kind)


def original_text(text: Column, form: Column) -> Column:
    """The text before it was rearranged."""
    before_middle, middle = F.split_part(text, F.lit(MIDDLE), F.lit(1)), F.split_part(text, F.lit(MIDDLE), F.lit(2))

    def between(marker: str, following: str) -> Column:
        return F.split_part(F.split_part(before_middle, F.lit(marker), F.lit(2)), F.lit(following), F.lit(1))

    return F.when(form == PLAIN, text).otherwise(F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, PREFIX)))
