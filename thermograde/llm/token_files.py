"""Token ids in binary files with as few bits per id as the vocabulary needs.

A file holds documents of successive ids. Its parts, all little-endian:

1. the token ids of all documents in blocks of ``BLOCK`` ids, each id in
   ``width`` bits, lowest bit first;
2. int64: the place of each block, in bytes from the start of the file;
3. int64: the documents' ids; null ids are the lowest number;
4. int64: the token ids before each document, and their total;
5. int64: ``width``, number of blocks, number of documents, format version.

Any id is read by its block's place alone, and numpy unpacks blocks at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograde.llm.byte_tokens import byte_tokenizer
from thermograde.llm.common import rows_of, text_of
from thermograde.session import write_once

BLOCK = 1 << 16
VERSION = 1
NO_ID = -(1 << 63)


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of every id, one after another."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_bits(data: bytes, count: int, width: int) -> np.ndarray:
    """``count`` ids from packed bits."""
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little").reshape(count, width)
    packed = np.packbits(bits, axis=1, bitorder="little")
    wide = np.zeros((count, 4), np.uint8)
    wide[:, : packed.shape[1]] = packed
    return wide.view("<u4").ravel()


class TokenFile:
    """Random access to a token file at a path or URI."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        self.width, blocks, docs, version = self._numbers(size - 32, 4)
        if version != VERSION:
            raise ValueError(f"{path} has version {version}")
        at = size - 32 - 8 * (blocks + 2 * docs + 1)
        numbers = self._numbers(at, blocks + 2 * docs + 1)
        self.blocks, self.doc_ids, self.starts = np.split(numbers, [blocks, blocks + docs])

    def _numbers(self, at: int, count: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(8 * int(count), int(at)), "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """The file's token ids from ``start`` up to ``end``."""
        found = [np.empty(0, np.uint32)]
        for block in range(start // BLOCK, -(-end // BLOCK)):
            count = min(BLOCK, int(self.starts[-1]) - block * BLOCK)
            data = self.file.read_at(-(-count * self.width // 8), int(self.blocks[block]))
            found.append(unpack_bits(data, count, int(self.width))[max(0, start - block * BLOCK) : end - block * BLOCK])
        return np.concatenate(found)

    def documents(self, about: int = 4 * BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of documents with about so many ids: their ids, their starts and end, and the token ids."""
        first = 0
        while first < len(self.doc_ids):
            last = int(np.searchsorted(self.starts, self.starts[first] + about, "right")) - 1
            last = min(max(last, first + 1), len(self.doc_ids))
            yield self.doc_ids[first:last], self.starts[first : last + 1], self.ids(self.starts[first], self.starts[last])
            first = last


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, files: int | None = None) -> DataFrame:
    """Tokenize whole texts and write them to ``folder`` in ascending ``doc_id`` order.

    ``folder`` is a path or URI that every executor can write to. Returns the
    list of files: ``path``, ``first`` (its lowest id), ``docs`` and
    ``tokens``. Only listed files count: what a lost task leaves behind is
    never read. Every document ends with ``end_id``. Null texts count as
    empty, null ids come first, and rows with one id keep their own entries,
    ordered by a hash of their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_file)
        width = max(1, (max(tokenizer.vocabulary - 1, end_id)).bit_length())
        path = f"{folder}/{uuid.uuid4().hex}.tokens"
        doc_ids, lengths, places, at, held, out = [], [], [], 0, [], None

        def put(ids: np.ndarray) -> None:
            nonlocal at
            places.append(at)
            at += out.write(pack_bits(ids, width))

        for ids, texts in rows_of(batches, ["doc_id", "text"]):
            if out is None:
                store, name = fs.FileSystem.from_uri(path)
                store.create_dir(name.rpartition("/")[0])
                out = store.open_output_stream(name)
            encoded = list(tokenizer.encode(texts, end_id))
            doc_ids += [NO_ID if i is None else i for i in ids]
            lengths += map(len, encoded)
            held = np.concatenate([*held, *encoded])
            full = len(held) // BLOCK * BLOCK
            for start in range(0, full, BLOCK):
                put(held[start : start + BLOCK])
            held = [held[full:]]
        if out is None:
            return
        if len(held[0]):
            put(held[0])
        footer = [*places, *doc_ids, 0, *np.cumsum(lengths), width, len(places), len(doc_ids), VERSION]
        out.write(np.array(footer, "<i8").tobytes())
        out.close()
        row = {"path": path, "first": doc_ids[0], "docs": len(doc_ids), "tokens": sum(lengths)}
        yield pa.RecordBatch.from_pylist([row])

    x = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), text_of().alias("text"))
    ranged = x.repartitionByRange(files, "doc_id") if files else x.repartitionByRange("doc_id")
    ordered = ranged.sortWithinPartitions("doc_id", F.xxhash64("text"))
    return write_once(ordered.mapInArrow(run, "path string, first long, docs long, tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of listed files: ``doc_id``, ``start`` (token ids of all documents before it) and ``ids``.

    ``ids`` are unsigned 32-bit numbers, little-endian.
    """
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    placed = files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths, bases in rows_of(batches, ["path", "base"]):
            for path, base in zip(paths, bases):
                for doc_ids, starts, ids in TokenFile(path).documents():
                    ends = (4 * (starts - starts[0])).astype("<i4")
                    payload = pa.Array.from_buffers(
                        pa.binary(), len(doc_ids), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())]
                    )
                    known = pa.array(doc_ids, mask=doc_ids == NO_ID)
                    yield pa.record_batch([known, pa.array(starts[:-1] + base), payload], ["doc_id", "start", "ids"])

    count = max(1, files.count())
    return placed.select("path", "base").repartition(count).mapInArrow(run, "doc_id long, start long, ids binary")
