"""Fill-in-the-middle texts: whole units are moved, and the text can be restored."""

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.made_up import SCHEMA
from thermograde.llm import fill_middle


def test_every_text_can_be_restored(docs, rows):
    made = fill_middle.fill_in_middle(docs, plain=30, suffix_first=50)
    found = made.withColumn("restored", fill_middle.original_text(F.col("text"), F.col("form"))).collect()
    assert Counter((r["doc_id"], r["restored"]) for r in found) == Counter((r[0], r[1] or "") for r in rows)
    assert {r["form"] for r in found} == {"psm", "spm", "plain"}
    for r in found:
        ends = [0, *(m.end() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", r["restored"]))]
        assert r["n"] == len(ends) - 1
        if r["form"] == "plain":
            assert (r["prefix_chars"], r["middle_chars"], r["text"]) == (None, None, r["restored"])
            continue
        start, end = r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]
        assert start in ends and end in ends
        prefix, middle, suffix = r["restored"][:start], r["restored"][start:end], r["restored"][end:]
        orders = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        assert r["text"] == orders[r["form"]]


def test_texts_with_markers_stay_as_they_are(spark):
    texts = ["a <P> b", "<M>", "< P >", "x<S", ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in fill_middle.fill_in_middle(table, plain=0).collect()}
    assert [found[i]["form"] == "plain" for i in range(5)] == [True, True, False, False, True]


def test_cuts_depend_on_the_id_alone(docs):
    again = fill_middle.fill_in_middle(docs.repartition(7)).exceptAll(fill_middle.fill_in_middle(docs))
    assert again.count() == 0
    other = fill_middle.fill_in_middle(docs, seed=2).exceptAll(fill_middle.fill_in_middle(docs))
    assert other.count() > 0


def test_an_empty_table(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
