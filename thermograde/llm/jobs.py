"""The corpus operators over the tables of a data folder.

Every job takes a session and the folder that holds the tables, reads the
whole table and returns a DataFrame. Tokenizer files lie in the folder that
the environment variable ``TOKENIZER_DIR`` names, on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograde.llm import (
    chat,
    fill_middle,
    license_scan,
    mixing,
    order_minhash,
    packing,
    passage_quality,
    periodic_runs,
    piece_counts,
    quality_rules,
    sharding,
    simhash,
    token_files,
)
from thermograde.session import new_run_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def order_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints that follow the edit distance, tried on an edited form of every document."""
    return order_minhash.compare_with_edits(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json", tokenizers))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, to plan token budgets and find overlong ones."""
    return piece_counts.count_pieces(_documents(spark, data_dir), _tokenizer("piece_bpe_32k.model", tokenizers))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every document appears in a mix with weighted sources."""
    return mixing.mix_sources(_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that no longer one continues, as one training text."""
    return chat.render_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def token_file_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as binary token files, read these back and describe what they hold."""
    folder = new_run_dir(spark, "tokens")
    files = token_files.write_token_files(_documents(spark, data_dir), folder, _tokenizer("byte_bpe_50k.json", tokenizers))
    n_tokens = F.floor(F.octet_length("ids") / 4).alias("n_tokens")
    return token_files.read_token_files(files).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards of equal row counts and describe what these hold."""
    written = sharding.write_shards(_documents(spark, data_dir).select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def fill_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, as lengths and digests of that text and of the restored one."""
    made = fill_middle.fill_in_middle(_documents(spark, data_dir))
    restored = fill_middle.original_text(F.col("text"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score from a model that never saw the labels of the held-out third."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    docs, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    model = passage_quality.fit_quality(docs, labels.where(~held_out))
    return passage_quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Every document's number of periodic runs, its most repetitive one, and digests of all runs and the collapsed text."""
    found = periodic_runs.collapse_repeats(docs)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    # Of equal exponents the first run stays.
    longer = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.reduce("runs", none, lambda best, run: F.when(longer(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
