"""The order-following fingerprint against a plain restatement that numbers all k-mers of a text."""

import random
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from thermograde.llm import order_minhash


def hashed(*parts):
    """Chained XXH64 hashes as a signed number; missing parts are passed over."""
    seed = 42
    for part in parts:
        if part is not None:
            seed = xxhash.xxh64_intdigest(part, seed)
    return seed - (1 << 64) if seed >> 63 else seed


def long(number):
    return number.to_bytes(8, "little", signed=True)


def plain_signature(text, k, sample):
    words = [w.encode() for w in text.split()]
    seen, entries = Counter(), []
    for at in range(max(len(words) - k + 1, 1)):
        gram = hashed(*words[at : at + k])
        n, seen[gram] = seen[gram], seen[gram] + 1
        entries.append((hashed(long(gram), n.to_bytes(4, "little")) if n else gram, at))
    minimal = sorted(entries)[:sample]
    pairs = [sorted(pair, key=lambda e: e[1]) for pair in zip(minimal, minimal[1:])] or [minimal]
    return [hashed(*[long(h) for h, _ in pair]) & 0xFFFFFF for pair in pairs]


def test_signature_equals_its_plain_restatement(spark):
    draw = random.Random(8)
    texts = ["", "one", "one two", "same " * 50]
    texts += [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz"[:kinds], k=draw.randint(0, 150))) for kinds in (2, 5, 26) * 30]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for k, sample in ((2, 64), (3, 8)):
        found = docs.select("text", order_minhash.signature(F.col("text"), k, sample).alias("s")).collect()
        assert [r["s"] for r in found] == [plain_signature(r["text"], k, sample) for r in found]
