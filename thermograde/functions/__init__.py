"""Column expressions: grading, text, time and filter helpers."""
