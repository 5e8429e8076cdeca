"""Token counts by a finite-state transducer compiled from a SentencePiece BPE model.

Reading a text character by character, the transducer's state holds the tokens
that end where a longer piece may have begun; a transition emits by how many
tokens the count changes. In a BPE encoding two tokens may stand side by side
only if their joined text encodes to just these two, so the token that ends
at the next position follows from the state. States and transitions are
compiled when a text first needs them.

No piece continues from a letter into white space, so the state starts anew
there. Long texts are cut into chunks that separate tasks read: a chunk maps
the state before it to the state after it and the tokens emitted. Maps of
neighbouring chunks compose to one, in any order: first within blocks of
chunks, side by side, then over the blocks of a text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograde.llm.common import rows_of, text_of

SPACE = "▁"  # the model's sign for a blank
SEGMENT = re.compile(" *[^ ]+| +")


START = (("", "", 0),)  # the state before any character
FRESH = re.compile("[^ ] ")  # the state starts anew at the blank
CONTEXT = 128  # characters before a chunk that tell the states to try
BLOCK = 16  # neighbouring chunks whose maps one task composes at first


class ChunkMap(NamedTuple):
    """What a chunk of a text does to the transducer, as a map from the state before it to the state after it.

    ``table`` has the state after ``head`` and the tokens emitted for each
    state tried. Behind the head the state starts anew: from there ``inside``
    tokens are emitted and ``exit`` is reached, whatever came before. A chunk
    without such a place is all head, and ``exit`` is None. A state missing
    in the table is followed by reading the head.
    """

    head: str
    table: dict[str, tuple[str, int]]
    inside: int
    exit: str | None


def _written(state: tuple) -> str:
    return json.dumps(state, ensure_ascii=False)


def _last_start(text: str) -> int:
    """The last place in a text where the state starts anew; 0 if there is none."""
    return len(text[: text.rfind(" ") + 1].rstrip(" "))


class PieceTransducer:
    """Counts tokens as the model's own encoder does, without begin and end tokens."""

    def __init__(self, model_file: str, limit: int = 400_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in normal}
        self.beginnings = {piece[:n] for piece in self.rank for n in range(1, len(piece))}
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        """Keep the initial state alone; called beyond ``limit`` states, to bound the memory."""
        self.known: dict[str, int] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.number: dict[tuple, int] = {START: 0}
        self.states: list[tuple] = [START]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text: the best-ranked neighbours are joined first."""
        parts = list(text)
        while True:
            ranks = [self.rank.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
            best = min(ranks, default=float("inf"))
            if best == float("inf"):
                return parts
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``, which is empty at the start."""
        if (left, right) not in self.pairs:
            self.pairs[left, right] = self.merged(left + right) == [x for x in (left, right) if x]
        return self.pairs[left, right]

    def compile(self, at: int, char: str) -> tuple[int, int]:
        """The state that ``char`` leads to and the number of tokens the transition emits.

        A state lists the positions from which the characters read since then
        may still grow into a piece: these characters, the token that ends at
        the position, and the count up to there relative to the latest.
        """
        state = self.states[at]
        for begun, before, count in state:
            token = begun + char
            if (token in self.rank or not begun) and self.fits(before, token):
                break
        # A character without a piece is spelled in bytes.
        emitted = count + (1 if token in self.rank else len(token.encode()))
        grown = ((begun + char, before, count - emitted) for begun, before, count in state)
        after = (("", token, 0), *(x for x in grown if x[0] in self.beginnings))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
            self.moves.append({})
        self.moves[at][char] = self.number[after], emitted
        return self.moves[at][char]

    def run(self, segment: str, at: int = 0) -> tuple[int, int]:
        """Read a segment from the state ``at``: the state after it and the tokens emitted."""
        total = 0
        for char in segment.replace(" ", SPACE):
            at, emitted = self.moves[at].get(char) or self.compile(at, char)
            total += emitted
        return at, total

    def read(self, text: str, entry: str) -> tuple[str, int]:
        """Like ``run``, with states written as text, which all workers understand."""
        state = tuple(tuple(x) for x in json.loads(entry))
        if state not in self.number:
            self.number[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        at, total = self.run(text, self.number[state])
        return _written(self.states[at]), total

    def count(self, text: str) -> int:
        """Tokens of a text in which ``" "`` stands for the model's blank."""
        known, total = self.known, 0
        if len(self.states) > self.limit:
            self.forget()
            known = self.known
        if len(known) > self.limit:
            known.clear()
        for segment in SEGMENT.findall(text):
            n = known.get(segment)
            if n is None:
                n = known[segment] = self.run(segment)[1]
            total += n
        return total

    def chunk_map(self, context: str | None, chunk: str) -> ChunkMap:
        """The map of a chunk that follows ``context``, the last characters before it (None at the text's beginning).

        The states tried at the chunk's start are those after reading the
        context from each of its first positions: one in most texts, a few
        where a text repeats itself.
        """
        if len(self.states) > self.limit:
            self.forget()
        chunk = chunk.replace(SPACE, " ")
        if context is None:
            # The model puts a blank before every text that isn't empty.
            chunk, head, table = chunk and " " + chunk, "", {}
        else:
            context = context.replace(SPACE, " ")
            anew = _last_start(context)
            tried = [anew] if anew else range(min(len(context), CONTEXT // 2))
            found = FRESH.search(context[-1:] + chunk)
            head = chunk[: found.end() - 1 - len(context[-1:])] if found else chunk
            table = {e: self.read(head, e) for e in sorted({self.read(context[i:], _written(START))[0] for i in tried})}
            if not found:
                return ChunkMap(head, table, 0, None)
        last = max(_last_start(chunk), len(head))
        at, tail = self.run(chunk[last:])
        return ChunkMap(head, table, self.count(chunk[len(head) : last]) + tail, _written(self.states[at]))

    def follow(self, chunk: ChunkMap, entry: str) -> tuple[str, int]:
        """The state after a chunk entered in the state ``entry``, and the tokens it emits."""
        after, n = chunk.table.get(entry) or self.read(chunk.head, entry)
        return (after, n) if chunk.exit is None else (chunk.exit, n + chunk.inside)

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks read as one. The order of compositions does not matter."""
        if left.exit is not None:
            after, n = self.follow(right, left.exit)
            return ChunkMap(left.head, left.table, left.inside + n, after)
        table = {}
        for entry, (middle, n) in left.table.items():
            after, more = right.table.get(middle) or self.read(right.head, middle)
            table[entry] = after, n + more
        return ChunkMap(left.head + right.head, table, right.inside, right.exit)


@lru_cache(maxsize=1)
def transducer(model_file: str) -> PieceTransducer:
    """The transducer that a Python worker keeps between tasks."""
    return PieceTransducer(model_file)


KEY = {"doc_id": pa.int64(), "tie": pa.int64(), "n_bytes": pa.int32(), "no": pa.int32()}
MAPS = "doc_id long, tie long, n_bytes int, no int, copies long, map string"


def _maps(key: list[list], copies: list[int], maps: Iterable[ChunkMap]) -> pa.RecordBatch:
    columns = [pa.array(values, kind) for values, kind in zip(key, KEY.values())]
    written = pa.array([json.dumps(m) for m in maps], pa.string())
    return pa.record_batch([*columns, pa.array(copies, pa.int64()), written], [*KEY, "copies", "map"])


def count_pieces(docs: DataFrame, model_file: str, limit: int = 4096, chunk_chars: int = 1 << 16) -> DataFrame:
    """``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every whole text.

    ``model_file`` is a SentencePiece BPE model with byte fallback and
    without text normalisation, at a path that every executor has. Null texts
    count as empty and have no tokens. Every row of ``docs`` gives one row
    with its ``doc_id``; other columns are ignored.
    """
    x = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    last = F.greatest(F.ceil(F.length("text") / chunk_chars) - 1, F.lit(0)).cast("int")

    def part(i):
        before = F.least(i * chunk_chars, F.lit(CONTEXT))
        context = F.when(i > 0, F.substr("text", i * chunk_chars + 1 - before, before))
        return F.struct(context.alias("context"), F.substr("text", i * chunk_chars + 1, F.lit(chunk_chars)).alias("chunk"))

    whole = F.struct(F.lit(None).cast("string").alias("context"), F.col("text").alias("chunk"))
    parts = F.when(last == 0, F.array(whole)).otherwise(F.transform(F.sequence(F.lit(0), last), part))
    chunks = x.select(
        "doc_id", F.xxhash64("text").alias("tie"), F.octet_length("text").alias("n_bytes"), F.posexplode(parts).alias("no", "part")
    ).select("doc_id", "tie", "n_bytes", "no", "part.*")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model_file)
        for *key, contexts, texts in rows_of(batches, [*KEY, "context", "chunk"]):
            yield _maps(key, [1] * len(texts), map(machine.chunk_map, contexts, texts))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model_file)
        for *key, copies, groups in rows_of(batches, [*KEY, "copies", "maps"], rows=64):
            maps = (reduce(machine.compose, (ChunkMap(*json.loads(m["map"])) for m in group)) for group in groups)
            yield _maps(key, copies, maps)

    def neighbours(maps: DataFrame, number: Column) -> DataFrame:
        """Compose the maps that have one ``number`` in a text. Rows equal in id and text have equal maps, kept once."""
        groups = maps.groupBy("doc_id", "tie", "n_bytes", number.cast("int").alias("group")).agg(
            F.sum("copies").alias("copies"), F.sort_array(F.collect_set(F.struct("no", "map"))).alias("maps")
        )
        groups = groups.withColumn("copies", F.expr("copies div size(maps)")).withColumnRenamed("group", "no")
        return groups.mapInArrow(compose, MAPS)

    texts = neighbours(neighbours(chunks.mapInArrow(read, MAPS), F.floor(F.col("no") / BLOCK)), F.lit(0))
    # A whole text begins in the known first state, so its map is the number of its tokens.
    counted = texts.withColumn("n_tokens", F.get_json_object("map", "$[2]").cast("long")).withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    )
    return counted.select("doc_id", F.col("n_bytes").cast("long"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
