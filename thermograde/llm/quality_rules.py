"""Quality rules with verdicts on documents and on their hosts.

Every document is measured on its own. The share of failing documents of a
host, shrunk towards the corpus by a beta prior fitted to all hosts, then
decides whether the host as a whole is worth keeping: a host with few
documents needs more evidence than a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograde.llm.common import let, numbers, text_of, words
from thermograde.operators.common import bounded_broadcast
from thermograde.session import write_once

WINDOW = 5
SYMBOLS = "[#*$%&|<>]"


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a window of ``window`` words found twice or more in the array."""

    def covered(windows: Column) -> Column:
        def starts(pairs: Column) -> Column:
            twin = F.filter(
                pairs,
                lambda x, i: F.coalesce(x["h"] == F.get(pairs, i - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(pairs, i + 1)["h"], F.lit(False)),
            )
            return F.sort_array(F.transform(twin, lambda x: x["i"]))

        def total(at: Column) -> Column:
            reach = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(window)), F.lit(window)))
            return F.aggregate(reach, F.lit(0), lambda a, x: a + x)

        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(let(pairs, starts), total)
        )

    hashes = F.transform(
        numbers(F.size(tokens) - (window - 1)),
        lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(window)]),
    )
    return let(hashes, covered).cast("long")


def measures(text: Column) -> Column:
    """Struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text."""
    full_lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.concat_ws("", w)).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )


def host_verdicts(measured: DataFrame, max_failing: float = 0.5) -> DataFrame:
    """Per host: documents, failures, the shrunken failure rate and whether the host is kept.

    The prior Beta(a, b) has the mean and the variance of the failure rates
    over all hosts (method of moments), without the variance that chance
    gives to hosts of few documents; the rate of a host with f failures in n
    documents becomes (f + a) / (n + a + b). A host whose rate exceeds
    ``max_failing`` is not kept. Documents without a host form one host, null.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures")
    )
    rate = F.col("failures") / F.col("docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(1 / F.col("docs")).alias("chance")).first()
    m = prior["mean"] or 0.0
    v = (prior["var"] or 0.0) - m * (1 - m) * (prior["chance"] or 0.0)
    # Hosts that differ by chance alone give no variance; the prior then weighs as much as 1000 documents.
    weight = min(1000.0, max(1.0, m * (1 - m) / v - 1)) if v > 0 else 1000.0
    shrunk = hosts.withColumn("host_rate", (F.col("failures") + m * weight) / (F.col("docs") + weight))
    return shrunk.select("host", "docs", "failures", "host_rate", (F.col("host_rate") <= max_failing).alias("host_kept"))


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_failing: float = 0.5,
    spread: int = 32,
) -> DataFrame:
    """Measure whole texts and decide which documents are kept.

    A document fails by itself (``base_failed``) with fewer than ``min_words``
    words, or when more than ``max_repeat_percent`` of its words lie in
    repeated five-word windows. For the host's rate a document also counts as
    failing with more than one symbol for ten words or when most of its
    lines are copies. Kept documents pass by themselves and have a kept host.

    Null texts have no words and fail; documents with a null host are judged
    together; repeated rows are judged one by one. The rows come back with
    ``doc_id``, ``host``, the measures and verdicts; other columns are ignored.
    """
    docs = docs.select("doc_id", F.col(host).cast("string").alias("host"), text_of().alias("text"))
    return _judged(docs, [], min_words, max_repeat_percent, max_failing, spread)


def _judged(docs: DataFrame, kept: list[str], min_words: int, max_repeat_percent: int, max_failing: float, spread: int) -> DataFrame:
    x = docs.select("doc_id", "host", *kept, measures(F.col("text")).alias("m"))
    x = x.select("doc_id", "host", *kept, "m.*").withColumn(
        "base_failed",
        (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    )
    lines_copied = F.col("n_dup_lines") * 2 * 5 > F.col("n_words")
    x = x.withColumn("failed", F.col("base_failed") | (10 * F.col("n_symbols") > F.col("n_words")) | lines_copied)
    x = write_once(x, "quality")
    # A host may hold a third of all documents: its verdict is copied `spread` times and its documents dealt among the copies.
    hosts = write_once(host_verdicts(x, max_failing), "hosts")
    # Few hosts are broadcast, so the documents stay where they are.
    hosts = bounded_broadcast(hosts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))))
    dealt = x.withColumn("part", F.pmod(F.xxhash64("doc_id", "n_words", "word_chars"), F.lit(spread)).cast("int"))
    joined = dealt.join(hosts, dealt["host"].eqNullSafe(hosts["host"]) & (dealt["part"] == hosts["part"]))
    return joined.select(
        *[dealt[c] for c in x.columns],
        hosts["host_rate"],
        (~dealt["base_failed"] & hosts["host_kept"]).alias("kept"),
    )


def good_documents(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_failing: float = 0.5,
    spread: int = 32,
) -> DataFrame:
    """The documents that the rules of :func:`apply_quality_rules` keep, with all their columns.

    Every row goes by its own verdict, also where rows share an id or have none.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    carried = docs.select("doc_id", F.col(host).cast("string").alias("host"), text_of().alias("text"), row)
    return _judged(carried, ["row"], min_words, max_repeat_percent, max_failing, spread).where("kept").select("row.*")
