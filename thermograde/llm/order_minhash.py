"""Document fingerprints by order min-hashing.

A plain min-hash sees a text as a set. Here every k-mer (a run of ``k``
words) carries its occurrence number, the minimal ones under a hash ordering
are selected, and each two successive minimal k-mers are hashed as a tuple in
the order in which they stand in the text. Two texts share a tuple only where
they share its k-mers and their order, so the share of common tuples falls
with the edit distance, and also where words only change places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograde.llm.common import let, numbers, text_of, words

DIGITS = 6  # hex digits of one tuple hash


def signature(text: Column, k: int = 2, sample: int = 64) -> Column:
    """The fingerprint of a text: an array of at most ``sample`` tuple hashes of 24 bits.

    Texts with fewer than ``k`` words count as one k-mer; texts without
    words all have one fingerprint.
    """

    def of_words(w: Column) -> Column:
        return let(
            F.transform(
                numbers(F.greatest(F.size(w) - (k - 1), F.lit(1))),
                lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(k)]),
            ),
            of_grams,
        )

    def of_grams(grams: Column) -> Column:
        """Number the occurrences of all k-mers that can be among the minimal ones.

        These are the k-mers with the lowest hashes, and those of which a
        later occurrence has a hash as low. All occurrences of both are kept,
        so the minimal ones are the same as if the whole text were numbered.
        """

        def of_kinds(in_order: Column, kinds: Column) -> Column:
            return let(
                F.coalesce(F.get(kinds, F.lit(sample - 1)), F.element_at(kinds, -1)),
                lambda top: let(
                    F.when((F.size(kinds) == F.size(grams)) | (F.size(kinds) < sample), F.array().cast("array<bigint>"))
                    .otherwise(low_repeats(in_order, top)),
                    lambda more: let(F.filter(grams, lambda h: (h <= top) | F.array_contains(more, h)), of_candidates),
                ),
            )

        def of_candidates(q: Column) -> Column:
            repeats = F.size(F.array_distinct(q)) < F.size(q)
            return let(F.when(repeats, _numbered(q)).otherwise(F.transform(q, _entry)), tuples)

        return let(F.sort_array(grams), lambda s: let(F.array_distinct(s), lambda kinds: of_kinds(s, kinds)))

    def low_repeats(in_order: Column, top: Column) -> Column:
        """The k-mers with the lowest hashes of later occurrences, up to ``top``."""
        later = F.filter(in_order, lambda h, i: h == F.get(in_order, i - 1))
        return let(
            later,
            lambda r: F.transform(
                F.slice(F.sort_array(F.filter(_numbered(r, 1), lambda x: x["h"] <= top)), 1, sample),
                lambda x: F.get(r, x["i"]),
            ),
        )

    def tuples(numbered: Column) -> Column:
        """Hash each two successive minimal k-mers in the order in which they stand in the text."""
        minimal = F.slice(F.sort_array(numbered), 1, sample)
        return let(
            minimal,
            lambda m: F.transform(
                numbers(F.greatest(F.size(m) - 1, F.lit(1))), lambda j: _in_text_order(F.get(m, j), F.get(m, j + 1))
            ),
        )

    return let(words(text), of_words)


def _entry(hash_: Column, place: Column) -> Column:
    return F.struct(hash_.alias("h"), place.alias("i"))


def _in_text_order(a: Column, b: Column) -> Column:
    pair = F.when(a["i"] > b["i"], F.xxhash64(b["h"], a["h"])).otherwise(F.xxhash64(a["h"], b["h"]))
    return pair.bitwiseAND(F.lit((1 << 4 * DIGITS) - 1)).cast("int")


def _numbered(hashes: Column, start_at: int = 0) -> Column:
    """Entries whose hashes tell the occurrences of a k-mer apart; occurrence 0 keeps its own."""

    def runs(pairs: Column) -> Column:
        first = F.filter(
            numbers(F.size(pairs)), lambda i: (i == 0) | (F.get(pairs, i)["h"] != F.get(pairs, i - 1)["h"])
        )
        return let(
            first,
            lambda at: F.flatten(
                F.transform(
                    at,
                    lambda start, j: F.transform(
                        F.slice(pairs, start + 1, F.coalesce(F.get(at, j + 1), F.size(pairs)) - start),
                        lambda x, n: _entry(
                            F.when(n + start_at == 0, x["h"]).otherwise(F.xxhash64(x["h"], n + start_at)), x["i"]
                        ),
                    ),
                )
            ),
        )

    return let(F.sort_array(F.transform(hashes, _entry)), runs)


def as_hex(signature_: Column) -> Column:
    """A fingerprint as text: its tuple hashes in hex, six digits each."""
    return F.concat_ws("", F.transform(signature_, lambda x: F.lpad(F.lower(F.hex(x)), DIGITS, "0")))


def likeness(a: Column, b: Column) -> Column:
    """Shared tuple hashes of two fingerprints over all their tuple hashes, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)).cast("double")


def _bounds(cuts: list[int]) -> Column:
    return F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")


def _block(cuts: list[int]) -> Column:
    """The number of the block between two cuts in which ``at`` lies."""
    return F.size(F.filter(_bounds(cuts), lambda c: c <= F.col("at")))


def with_successor(docs: DataFrame, rows_per_block: int = 1000, max_blocks: int = 10_000) -> tuple[DataFrame, Window]:
    """Place every document next to its successor by ``doc_id``, without one task for the whole order.

    Returns ``doc_id``, ``text`` and ``border``, dealt into blocks of
    successive ids, and the window that runs through a block in order. A
    block's first document is repeated as the previous block's last row, and
    the first of all as the very last one; such rows have ``border`` true.
    Rows with one id follow each other by a hash of their texts.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = docs.select("doc_id", text_of().alias("text"), key.alias("at"), F.xxhash64(text_of()).alias("tie"))
    found = docs.agg(F.count("*").alias("n"), F.min("at").alias("first")).first()
    blocks = min(max_blocks, max(1, -(-found["n"] // rows_per_block)))
    cuts: list[int] = []
    if blocks > 1:
        shares = [i / blocks for i in range(1, blocks)]
        cuts = docs.agg(F.percentile_approx("at", shares, 100 * blocks).alias("c")).first()["c"]
        # Percentiles are computed in doubles, which cannot hold all large ids: each block begins at its real smallest id.
        begins = docs.groupBy(_block(sorted(set(cuts))).alias("block")).agg(F.min("at").alias("at")).collect()
        cuts = sorted(b["at"] for b in begins if b["at"] > found["first"])
    bounds = _bounds(cuts)
    copies = F.array(F.struct(F.col("block"), F.lit(False).alias("border")))
    before = F.struct((F.col("block") - 1).alias("block"), F.lit(True).alias("border"))
    last = F.struct(F.lit(len(cuts)).alias("block"), F.lit(True).alias("border"))
    placed = docs.withColumn("block", _block(cuts)).withColumn(
        "copy",
        F.explode(
            F.when(F.col("at") == F.lit(found["first"]), F.array_append(copies, last))
            .when(F.array_contains(bounds, F.col("at")), F.array_append(copies, before))
            .otherwise(copies)
        ),
    )
    placed = placed.select("doc_id", "text", "at", "tie", "copy.*")
    return placed, Window.partitionBy("block").orderBy("border", "at", "tie")


def compare_with_edits(docs: DataFrame, k: int = 2, sample: int = 64) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare them.

    The edited text has its last half replaced by the beginning, as long, of
    the next document's text (by ascending ``doc_id``; the last one takes the
    first). ``near_edited`` compares a document with its edited text,
    ``near_next`` with the next document: a fingerprint that follows edits
    puts the first well above the second.

    Null texts count as empty; null ids come first; rows with one id are
    ordered by a hash of the text; a lone document is its own successor. Other columns are
    ignored.
    """
    placed, order = with_successor(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    rows = placed.withColumn("next_text", F.lead("text").over(order)).withColumn(
        "edited",
        F.concat(
            F.substr(F.col("text"), F.lit(1), F.length("text") - half),
            F.substr(F.coalesce("next_text", F.lit("")), F.lit(1), half),
        ),
    )
    prints = rows.select(
        "doc_id",
        "block",
        "border",
        "at",
        "tie",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        signature(F.col("text"), k, sample).alias("fingerprint"),
        F.when(~F.col("border"), signature(F.col("edited"), k, sample)).alias("edited_fingerprint"),
    )
    compared = prints.withColumn("next_fingerprint", F.lead("fingerprint").over(order)).where(~F.col("border"))
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_hex(F.col("fingerprint")).alias("fingerprint"),
        as_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
