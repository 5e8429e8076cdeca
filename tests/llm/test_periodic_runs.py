"""Periodic runs against a search that compares all words at every distance."""

import random

from pyspark.sql import functions as F

from tests.llm.made_up import SCHEMA
from thermograde.llm import jobs, periodic_runs


def all_runs(words, min_length):
    """Every run by its definition: the smallest period of each stretch counts."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end > at and end - at + period >= max(min_length, 3 * period):
                found.setdefault((at - period, end), period)
            at = max(end, at + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive_words(draw, length):
    words = []
    while len(words) < length:
        part = [draw.randint(0, draw.choice([0, 1, 2, 9])) for _ in range(draw.randint(1, 20))]
        words += (part * draw.randint(1, 9))[: draw.randint(1, 120)]
    return words


def test_runs_equal_a_full_search():
    draw, some = random.Random(4), 0
    for _ in range(1_500):
        words, min_length = repetitive_words(draw, draw.randint(0, 200)), draw.choice([24, 24, 1, 6, 12, 40])
        expected = all_runs(words, min_length)
        assert periodic_runs.find_runs(words, min_length) == expected, (min_length, words)
        some += bool(expected)
    assert some > 500


def test_words_may_come_one_by_one():
    draw = random.Random(5)
    for portion in (1, 2, 7, 50):
        for _ in range(40):
            words = repetitive_words(draw, 150)
            assert periodic_runs.find_runs(words, 24, portion) == all_runs(words, 24), (portion, words)


def test_a_long_text_of_one_word_is_one_run():
    assert periodic_runs.find_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    assert periodic_runs.find_runs([str(i) for i in range(3_000)] + [str(i % 77_777) for i in range(250_000)])[-1][2] == 77_777


def test_repeats_are_collapsed(spark, docs, rows):
    text = "start " + "this comes again and again " * 9 + "end"
    table = spark.createDataFrame([(1, text), (2, None), (3, " \n")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in periodic_runs.collapse_repeats(table).collect()}
    assert found[1]["collapsed"] == "start this comes again and again end"
    assert [tuple(r) for r in found[1]["runs"]] == [(1, 45, 5)]
    assert (found[2]["collapsed"], found[2]["runs"], found[3]["collapsed"]) == ("", [], "")
    every = periodic_runs.collapse_repeats(docs).collect()
    assert len(every) == len(rows)
    plain = {r[0]: " ".join((r[1] or "").split()) for r in rows}
    assert all(r["collapsed"] == plain[r["doc_id"]] for r in every if not r["runs"])


def test_the_most_repetitive_run_is_reported(spark):
    words = ["a", "b", "c"] * 10 + ["x"] + ["d", "e"] * 20 + ["y"] + ["f", "g"] * 20
    table = spark.createDataFrame([(1, " ".join(words)), (2, "none")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in jobs.repeat_digests(table).collect()}
    # Of two runs with the same exponent the first one counts.
    assert tuple(found[1])[1:6] == (3, 31, 40, 2, 20_000)
    assert tuple(found[2])[1:6] == (0, None, None, None, None)
    digest = spark.range(1).select(F.sha2(F.lit("0,30,3\n31,40,2\n72,40,2\n"), 256)).first()[0]
    assert found[1]["runs_sha256"] == digest


def test_an_empty_table(spark):
    assert periodic_runs.collapse_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
