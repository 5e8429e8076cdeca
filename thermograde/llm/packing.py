"""Packing of tokenized documents into sequences of fixed length, with little room left over.

Pieces of documents are items, sequences are bins. Every partition packs its
items by best fit: the largest first, each into the fullest bin that has room
for it. Nearly full bins are finished. The others become items of the next
round, in fewer partitions, until one partition has packed what is left or
nothing fits together any more.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograde.llm.byte_tokens import byte_tokenizer
from thermograde.llm.common import rows_of, text_of
from thermograde.session import write_once

MEMBER = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64())])
BIN = pa.schema([("bin", pa.int64()), ("fill", pa.int64()), ("members", pa.list_(MEMBER))])
BIN_KIND = (
    "bin long, fill long, "
    "members array<struct<doc_id: long, piece: int, start: long, length: long, ids_crc32: long, offset: long>>"
)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Every document as one item, or as pieces of ``length`` tokens where it is longer; the first may be shorter.

    A document is the ids of its whole text and ``end_id``. Null texts count
    as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_file)
        for ids, texts in rows_of(batches, ["doc_id", "text"]):
            out = []
            for doc, tokens in zip(ids, tokenizer.encode(texts, end_id)):
                ends = range((len(tokens) - 1) % length + 1, len(tokens) + 1, length)
                for piece, end in enumerate(ends):
                    start = 0 if piece == 0 else end - length
                    crc = zlib.crc32(tokens[start:end].tobytes())
                    member = dict(doc_id=doc, piece=piece, start=start, length=end - start, ids_crc32=crc, offset=0)
                    out.append({"bin": None, "fill": end - start, "members": [member]})
            yield pa.RecordBatch.from_pylist(out, BIN)

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(run, BIN_KIND)


def best_fit(fills: list[int], length: int) -> list[list[int]]:
    """Bins as lists of item numbers; ``fills`` are the items' lengths, largest first."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(length + 1)]  # bins by the room they have
    rooms = 0  # the bits of the rooms that some bin has
    for item, fill in enumerate(fills):
        fitting = rooms >> fill
        if fitting:
            room = fill + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = length, len(bins)
            bins.append([item])
        with_room[room - fill].append(at)
        rooms |= 1 << (room - fill)
    return bins


def _pack_partition(batches: Iterator[pa.RecordBatch], length: int, round_: int) -> Iterator[pa.RecordBatch]:
    items = [item for batch in batches for item in batch.to_pylist()]
    first = lambda item: (item["members"][0]["doc_id"] or 0, item["members"][0]["piece"], item["members"][0]["ids_crc32"])
    items.sort(key=lambda item: (-item["fill"], *first(item)))
    number = (round_ << 56) + (TaskContext.get().partitionId() << 28)
    out = []
    for packed in best_fit([item["fill"] for item in items], length):
        members, fill = [], 0
        for item in (items[i] for i in packed):
            members += [{**m, "offset": m["offset"] + fill} for m in item["members"]]
            fill += item["fill"]
        out.append({"bin": number + len(out), "fill": fill, "members": members})
    for at in range(0, len(out), 10_000):
        yield pa.RecordBatch.from_pylist(out[at : at + 10_000], BIN)


def pack(items: DataFrame, length: int = 1024, slack: int = 0, per_task: int = 50_000, narrowing: int = 8) -> DataFrame:
    """One row per piece with ``sequence_id`` and ``offset``, the gapless place in its sequence.

    Bins with at most ``slack`` tokens of room are finished in their round.
    Each round starts with about ``per_task`` items in a task and goes on
    with at least ``narrowing`` times fewer tasks, or with as many as its
    items need.
    """
    left = write_once(items, "pieces")
    count = left.count()
    done, round_ = [], 0
    tasks = max(1, -(-count // per_task))
    while True:
        run = lambda batches, r=round_: _pack_partition(batches, length, r)
        key = F.xxhash64(F.lit(round_), "members.doc_id", "members.piece", "members.ids_crc32")
        bins = write_once(left.repartition(tasks, key).mapInArrow(run, BIN_KIND), "bins")
        under = bins.where(F.col("fill") < length - slack)
        rest = under.count()
        if tasks == 1 or rest == 0:
            done.append(bins)
            break
        if rest > 0.99 * count:
            # Hardly any bins fit together but those at most half full; best fit leaves at most one in each task.
            done.append(bins.where(F.col("fill") * 2 > length))
            left, count, round_, tasks = bins.where(F.col("fill") * 2 <= length), rest, round_ + 1, 1
            continue
        done.append(bins.where(F.col("fill") >= length - slack))
        left, count, round_ = under, rest, round_ + 1
        tasks = max(1, -(-tasks // narrowing), -(-rest // per_task))
    packed = done[0]
    for more in done[1:]:
        packed = packed.union(more)
    return packed.select(F.col("bin").alias("sequence_id"), F.inline("members")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize whole texts and pack them into as few sequences of ``length`` tokens as best fit finds.

    Returns per piece ``doc_id``, ``piece`` (from 0), ``start`` (its
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Null texts are packed as their end token alone; rows with
    null or repeated ids are documents of their own; other columns are
    ignored; an empty table gives no rows.
    """
    return pack(token_pieces(docs, tokenizer_file, length, end_id), length)
