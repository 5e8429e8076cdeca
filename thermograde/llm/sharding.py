"""Shuffling of a whole table into shards by two passes.

The first pass scatters the rows by a seeded hash into buckets that fit in
memory, one for each task of the second pass. That one shuffles its bucket
(Fisher-Yates) and deals the rows to the shards in turn, going on where the
bucket before it stops, so that the shards' row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograde.operators.common import bounded_broadcast
from thermograde.session import new_run_dir, write_once

MOST_BUCKETS = 4_000_000  # whose row counts are broadcast, 16 bytes each


def write_shards(
    docs: DataFrame, shards: int = 16, seed: int = 11, bucket_bytes: int = 64 << 20, folder: str | None = None
) -> DataFrame:
    """Write the rows in random order to ``shards`` folders and read them back.

    Adds ``shard`` (from 0) and ``slot`` (the place in the shard, gapless
    from 0) to the columns of ``docs``, in place of any with these names.
    ``folder`` is a new folder, by default one in the shared work folder; a
    shard is its ``shard=<number>`` folder. The same rows and ``seed`` give
    the same shards, however the rows are partitioned. Null texts and ids are
    kept like any others, repeated rows stay repeated, and an empty table
    gives no rows.
    """
    docs = docs.drop("shard", "slot")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    # The text has a say, as rows may share an id or have none.
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    total = docs.agg(F.sum(F.octet_length("text") + F.lit(64))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    number = F.pmod(key, F.lit(buckets)).cast("int").alias("bucket")
    # How many rows stand in the buckets before each; one row for each bucket.
    counts = docs.select(number).groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = write_once(counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "buckets")
    item = F.struct(key.alias("tie"), row.alias("row"))
    scattered = docs.select(number, item.alias("item")).repartitionById(buckets, "bucket")
    full = scattered.groupBy("bucket").agg(F.collect_list("item").alias("items")).join(bounded_broadcast(counts, MOST_BUCKETS), "bucket")
    # Rows arrive in any order. The shuffle depends on their order and on the task's number, which is the bucket's.
    by_tie = F.array_sort("items", lambda a, b: F.when(a["tie"] < b["tie"], -1).when(a["tie"] > b["tie"], 1).otherwise(0))
    shuffled = full.select("before", F.shuffle(by_tie, seed).alias("items"))
    dealt = shuffled.select("before", F.posexplode("items").alias("at", "item")).select(
        "item.row.*",
        F.pmod(F.col("before") + F.col("at"), F.lit(shards)).cast("int").alias("shard"),
        F.floor((F.col("before") + F.col("at")) / shards).alias("slot"),
    )
    folder = folder or new_run_dir(docs.sparkSession, "shards")
    dealt.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(dealt.schema).parquet(folder)
