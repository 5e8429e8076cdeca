"""The whole way from raw documents to packed sequences, on made-up documents."""

import random

import corpus_pipeline


def test_copies_and_bad_documents_are_gone(spark, workdir):
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    texts = [" ".join(word() for _ in range(80)) for _ in range(90)]
    rows = [(i, t, "s1") for i, t in enumerate(texts)] + [(100 + i, texts[i], "s1") for i in range(20)] + [(200, "short", "s1"), (201, None, "s1")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{workdir}/documents.parquet")
    found = corpus_pipeline.run(spark, workdir).collect()
    # One source takes all its documents once.
    assert {r["doc_id"] for r in found} == set(range(90))
    fills = {}
    for r in sorted(found, key=lambda r: r["offset"]):
        assert r["offset"] == fills.get(r["sequence_id"], 0)
        fills[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(fills.values()) <= 1024
