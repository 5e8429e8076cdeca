"""Structured Streaming jobs over arriving exports.

Each job reads its exports as a file stream, keeps exact state (no
watermark drops late rows), checkpoints its progress, and lands its output
in a table whose final content equals the batch dataset over the same rows,
whatever the arrival order. Micro-batch outputs are written under a folder
per batch id, so a replayed batch overwrites its own earlier attempt.
"""
