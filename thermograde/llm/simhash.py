"""Near-duplicate groups by SimHash with deletion-variant signatures.

The 64 bits of a fingerprint are cut into so few segments that, of two
fingerprints within the allowed distance, one segment differs by at most one
bit. Every segment is indexed once per bit with that bit blanked out, so such
a pair meets under an equal key; a bit count of their difference then verifies
it. Distinct fingerprints are compared, not documents, and a key with many of
them yields a tree of links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograde.llm.common import rows_of, text_of
from thermograde.llm.components import components
from thermograde.operators.common import spread_join
from thermograde.session import write_once

BITS = 64
FEW = 8  # fingerprints under one key that are compared pair by pair at once


def fingerprint(text: str, shingle: int = 4) -> int:
    """SimHash of the word shingles of a text: a bit is 1 where more than half of their hashes have it.

    A-Z are lower-cased; repeated shingles count each time; a shorter text is
    one shingle, a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    digest, last = xxhash.xxh64_intdigest, max(1, len(words) - shingle + 1)
    hashes = np.fromiter((digest(b" ".join(words[i : i + shingle]), 42) for i in range(last)), np.uint64, last)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, last, 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed long, of every row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches, ["doc_id", "text"]):
            prints = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(prints)], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(run, "doc_id long, print long")


def _trees(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join those of the fingerprints which a chain of close pairs connects, each to the first of its group."""
    rest = np.sort(prints)
    while len(rest) > 1:
        root, rest, reached = rest[0], rest[1:], [rest[0]]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                yield found, np.full(len(found), root)
                reached.extend(found)


def _links(batches: Iterator[pa.RecordBatch], distance: int, block: int) -> Iterator[pa.RecordBatch]:
    """Verified links among fingerprints that stand under one key; the rows come sorted by key.

    Rows have ``wild``, ``rest`` (the key) and ``print``. A key with more
    than ``block`` fingerprints is compared block by block, and its members
    are also returned with their block's number (``part``), so that other
    tasks can compare the blocks with each other.
    """
    held = np.empty((0, 3), np.int64)
    part = 0

    def out(a, b, wild=None, rest=None, part=None):
        n = len(a)
        column = lambda v: pa.nulls(n, pa.int64()) if v is None else pa.array(np.full(n, v, np.int64))
        second = pa.nulls(n, pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.record_batch(
            [pa.array(a.view(np.int64)), second, column(wild), column(rest), column(part)],
            ["a", "b", "wild", "rest", "part"],
        )

    def work(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(rows):
            return
        prints = rows[:, 2].copy().view(np.uint64)
        new = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1), True])
        size = np.diff(new)
        few = np.repeat(size <= FEW, size)
        for d in range(1, min(FEW, int(size.max()))):
            same = few[d:] & (rows[d:, :2] == rows[:-d, :2]).all(axis=1)
            at = np.flatnonzero(same & (np.bitwise_count(prints[d:] ^ prints[:-d]) <= distance))
            if len(at):
                yield out(prints[at], prints[at + d])
        for i in np.flatnonzero(size > FEW):
            for a, b in _trees(prints[new[i] : new[i + 1]], distance):
                yield out(a, b)

    for batch in batches:
        new = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("wild", "rest", "print")])
        held = np.concatenate([held, new])
        # The last key may go on in the next batch.
        start = int(np.flatnonzero(np.r_[True, (held[1:, :2] != held[:-1, :2]).any(axis=1)])[-1]) if len(held) else 0
        if start:
            head, held = held[:start], held[start:]
            if part:
                n = int((head[:, :2] == head[0, :2]).all(axis=1).sum())
                yield out(head[:n, 2].copy().view(np.uint64), None, head[0, 0], head[0, 1], part)
                part = 0
            yield from work(head)
        while len(held) > block:
            full, held = held[:block], held[block:]
            yield from work(full)
            yield out(full[:, 2].copy().view(np.uint64), None, full[0, 0], full[0, 1], part)
            part += 1
    if part and len(held):
        yield out(held[:, 2].copy().view(np.uint64), None, held[0, 0], held[0, 1], part)
    yield from work(held)


def close_links(prints: DataFrame, distance: int = 4, block: int = 50_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``print``) within ``distance`` bits.

    The links need not be the close pairs themselves, but join the same groups.
    """
    segments = distance // 2 + 1
    edge = [BITS * i // segments for i in range(segments + 1)]
    masks = []
    for low, high in zip(edge, edge[1:]):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    keys = prints.select("print", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("wild", "mask"))
    keys = keys.select(F.col("wild").cast("long"), F.col("print").bitwiseAND(F.col("mask")).alias("rest"), "print")
    kind = "a long, b long, wild long, rest long, part long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _links(batches, distance, block)

    found = write_once(keys.repartition("wild", "rest").sortWithinPartitions("wild", "rest").mapInArrow(run, kind), "links")
    links = found.where("b is not null").select("a", "b")
    split = found.where("part is not null")
    parts = split.groupBy("wild", "rest").agg(F.max("part").alias("last"))
    # Every two blocks of a large key meet in a task of their own.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last")))
    pairs = split.join(parts, ["wild", "rest"]).withColumn("other", other).where("part != other")
    pairs = pairs.select(
        F.xxhash64("wild", "rest", F.least("part", "other"), F.greatest("part", "other")).alias("rest"),
        F.lit(0).cast("long").alias("wild"),
        F.col("a").alias("print"),
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _links(batches, distance, 2 * block)

    if split.isEmpty():
        return links
    met = pairs.repartition("rest").sortWithinPartitions("wild", "rest").mapInArrow(meet, kind)
    return links.union(met.where("b is not null").select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` of the group, one row for each row of ``docs``.
    Null texts count as empty, and texts without words form one group (with
    any fingerprint close to zero). Null ids are never the smallest; a group
    with null ids alone has a null component. Other columns are ignored.
    """
    prints = write_once(fingerprints(docs, shingle), "simhash")
    # Only groups of two or more fingerprints appear in `groups`; the others stand for themselves.
    distinct = write_once(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "prints")
    groups = components(close_links(distinct.select("print"), distance))
    member = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    member = write_once(member, "members")
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    # One row for each distinct fingerprint on this side; exact copies may make one fingerprint very common.
    named = spread_join(member, smallest, ["root"], by="print").select("print", "component_id")
    spread = 32
    named = named.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    dealt = prints.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(spread)).cast("int"))
    return dealt.join(named, ["print", "part"]).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, with all its columns.

    Of repeated rows with one id, one stays. Rows without an id cannot be
    named by a group and all stay.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), shingle, distance)
    chosen = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
