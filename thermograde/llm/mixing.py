"""Mixing of sources to target weights by pivotal rounding.

Every document of a source should appear ``rate`` times, its source's target
over its size. The whole part is certain; the fractions are settled in pairs:
words move at random from one document of a pair to the other until one of
them appears a whole number of times, so that the expected count of each stays
and the sum of words does not change. Blocks of documents settle all but one
of their own, the ones left over meet in the blocks of the next level, and
what rounding the last of each source would add or lose, smaller ones make up
for.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograde.llm.common import let, text_of, uniform, words
from thermograde.operators.common import bounded_broadcast
from thermograde.session import write_once

# Blocks sort their items by these fields, the largest documents first: these settle among themselves, and a small one is left.
ITEM = "struct<size: bigint, tie: bigint, doc_id: bigint, rows: bigint, share: double>"


def cycled_weights(sources: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    # One row for each source.
    return sources.select("source", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)).alias("weight"))


def source_targets(sources: DataFrame, cap: float = 3.0) -> DataFrame:
    """Add ``target`` to sources with ``words`` and ``weight``.

    The targets add up to all words and follow the weights, but none exceeds
    ``cap`` times its source; what is cut off goes to the others by weight,
    again and again until none is above.
    """
    limit, per_weight = F.col("words") * cap, 0.0
    while True:
        free = limit > F.col("weight") * per_weight
        row = sources.agg(
            F.sum("words").alias("all"),
            F.sum(F.when(free, 0.0).otherwise(limit)).alias("cut"),
            F.sum(F.when(free, F.col("weight"))).alias("weight"),
        ).first()
        new = ((row["all"] or 0) - (row["cut"] or 0.0)) / row["weight"] if row["weight"] else math.inf
        if new <= per_weight * (1 + 1e-12):
            break
        per_weight = new
        if math.isinf(new):
            break
    target = limit if math.isinf(per_weight) else F.least(limit, F.col("weight") * per_weight)
    return sources.withColumn("target", target)


def _settle(items: Column, seed: int) -> Column:
    """Settle all but one of the items: struct of ``done`` (items whose share is 0 or 1) and ``left``."""

    def changed(item: Column, share: Column) -> Column:
        return F.struct(item["size"], item["tie"], item["doc_id"], item["rows"], share).cast(ITEM)

    def pair(a: Column, b: Column) -> Column:
        """The settled and the open one of two items with fractional shares."""
        a_words, b_words = a["size"] * a["rows"], b["size"] * b["rows"]
        moves = F.struct(
            F.least((1 - a["share"]) * a_words, b["share"] * b_words).alias("to_a"),
            F.least(a["share"] * a_words, (1 - b["share"]) * b_words).alias("to_b"),
        )

        def moved(m: Column) -> Column:
            a_up = uniform(F.lit(seed), a["tie"], b["tie"]) * (m["to_a"] + m["to_b"]) < m["to_b"]
            a_full = m["to_a"] >= (1 - a["share"]) * a_words
            b_full = m["to_b"] < a["share"] * a_words
            return (
                F.when(a_up & a_full, _two(changed(a, F.lit(1.0)), changed(b, b["share"] - m["to_a"] / b_words)))
                .when(a_up, _two(changed(b, F.lit(0.0)), changed(a, a["share"] + m["to_a"] / a_words)))
                .when(b_full, _two(changed(b, F.lit(1.0)), changed(a, a["share"] - m["to_b"] / a_words)))
                .otherwise(_two(changed(a, F.lit(0.0)), changed(b, b["share"] + m["to_b"] / b_words)))
            )

        return let(moves, moved)

    def step(state: Column, item: Column) -> Column:
        open_ = state["left"]
        settled = lambda x: (x["share"] <= 1e-12) | (x["share"] >= 1 - 1e-12)
        two = (
            F.when(open_.isNull(), _two(F.lit(None).cast(ITEM), item))
            .when(settled(open_), _two(open_, item))
            .when(settled(item), _two(item, open_))
            .otherwise(pair(open_, item))
        )
        return let(
            two,
            lambda t: F.struct(
                F.when(t["settled"].isNull(), state["done"]).otherwise(F.array_append(state["done"], t["settled"])).alias("done"),
                t["open"].alias("left"),
            ),
        )

    start = F.struct(F.array().cast(f"array<{ITEM}>").alias("done"), F.lit(None).cast(ITEM).alias("left"))
    return F.aggregate(items, start, step)


def _even_out(settled: Column) -> Column:
    """Round the last open share up or down, and turn smaller documents of the block over to make up for it.

    Of the two ways, the one that leaves fewer words missing is taken.
    """

    def step(state: Column, item: Column) -> Column:
        count = item["size"] * item["rows"]
        # A document is turned over when it has at most the missing or surplus words.
        turn = F.when(item["share"] == 0, count <= state["missing"]).otherwise(count <= -state["missing"]) & (count > 0)
        change = F.when(~turn, 0.0).when(item["share"] == 0, 1.0).otherwise(-1.0)
        return let(
            change,
            lambda c: F.struct(
                (state["missing"] - c * count).alias("missing"),
                F.array_append(state["done"], item.withField("share", item["share"] + c)).alias("done"),
            ),
        )

    left = settled["left"]

    def ended(share: float) -> Column:
        last = F.when(left.isNull(), F.array().cast(f"array<{ITEM}>")).otherwise(F.array(left.withField("share", F.lit(share))))
        missing = F.coalesce((left["share"] - share) * left["size"] * left["rows"], F.lit(0.0))
        start = F.struct(missing.alias("missing"), F.array().cast(f"array<{ITEM}>").alias("done"))
        return F.aggregate(F.sort_array(F.concat(settled["done"], last), asc=False), start, step)

    both = F.array(ended(0.0), ended(1.0))
    return let(both, lambda x: F.when(F.abs(x[0]["missing"]) < F.abs(x[1]["missing"]), x[0]["done"]).otherwise(x[1]["done"]))


def _blocks(items: Column, block: int) -> Column:
    """How many blocks of about ``block`` items to make; at least ``block`` or one, as the last one should hold many items."""
    several = F.greatest(F.lit(block), F.ceil(items / block))
    return F.when(items <= 4 * block, 1).otherwise(several).cast("long")


def _two(settled: Column, open_: Column) -> Column:
    return F.struct(settled.alias("settled"), open_.alias("open"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), cap: float = 3.0, seed: int = 7, block: int = 128
) -> DataFrame:
    """Decide how often every document appears in a mix whose sources have target sizes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``copies`` and ``taken`` (words, repeats counted), the same
    for the same rows and ``seed``. No document appears more than ``cap``
    times, rounded up. Null texts have no words and are not taken; documents
    without a source form one source, the last; rows equal in id, source and
    size are decided together and all returned. Other columns are ignored.
    """
    size = F.size(words(text_of())).cast("long")
    sized = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"))
    sized = write_once(sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "sizes")
    sources = sized.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("words"), _blocks(F.count("*"), block).alias("blocks")
    )
    sources = write_once(sources, "sources")
    weighted = cycled_weights(sources, weights).join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    sources = write_once(source_targets(write_once(weighted, "weights"), cap), "targets")
    rate = F.when(F.col("words") > 0, F.col("target") / F.col("words")).otherwise(0.0)
    sources = sources.select(F.col("source").alias("s"), "words", "target", F.floor(rate + 1e-12).alias("whole"), rate.alias("rate"), "blocks")

    tie = F.xxhash64(F.lit(seed), "doc_id", "size")
    item = F.struct("size", tie, "doc_id", "rows", F.lit(0.0)).cast(ITEM)
    placed = sized.join(bounded_broadcast(sources), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    of_source = ["source", "words", "target", "whole"]
    grouped = placed.groupBy(*of_source, "rate", "blocks", F.pmod(tie, F.col("blocks")).alias("block")).agg(
        F.sort_array(F.collect_list(item), asc=False).alias("items")
    )
    share = F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0))
    shared = F.transform(
        "items",
        lambda x: F.struct(x["size"], x["tie"], x["doc_id"], x["rows"], F.when(x["size"] > 0, share).otherwise(0.0)).cast(ITEM),
    )
    grouped = grouped.withColumn("items", shared)
    done = []
    while True:
        settled = write_once(grouped.select(*of_source, "blocks", "block", _settle(F.col("items"), seed).alias("x")), "mix")
        last, others = settled.where("blocks = 1"), settled.where("blocks > 1")
        done.append(last.select(*of_source, F.explode(_even_out(F.col("x"))).alias("item")))
        if others.isEmpty():
            break
        done.append(others.select(*of_source, F.explode("x.done").alias("item")))
        fewer = others.withColumn("blocks", _blocks(F.col("blocks"), block))
        grouped = fewer.groupBy(*of_source, "blocks", F.pmod("block", F.col("blocks")).alias("block")).agg(
            F.sort_array(F.collect_list("x.left"), asc=False).alias("items")
        )
    mixed = done[0]
    for more in done[1:]:
        mixed = mixed.union(more)
    copies = (F.col("whole") + F.round("item.share")).cast("long")
    mixed = mixed.select(
        "item.doc_id",
        "source",
        "item.size",
        F.col("words").alias("source_size"),
        "target",
        copies.alias("copies"),
        (copies * F.col("item.size")).alias("taken"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("item.rows"))).alias("row"),
    )
    return mixed.drop("row")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns.

    Rows that share an id appear equally often, as often as the most taken.
    """
    copies = mix_sources(docs, **options).groupBy(F.col("doc_id").alias("_mixed")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies.where("_copies > 0"), docs["doc_id"].eqNullSafe(copies["_mixed"]))
    repeated = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    return repeated.select(*[docs[c] for c in docs.columns])
