"""Command line: run one dataset job and write its result.

    python -m thermograde <dataset> <data_dir> <out_dir> [--format parquet|json|csv]
                          [--partition-by COLUMN] [--param NAME=VALUE ...]

Parameters are the job's keywords (for example ``--param period_start=2026-03-01``);
integers, true/false and lists like ``plants=3,7`` are converted, everything
else is passed as text.
"""

from __future__ import annotations

import argparse
import inspect

from thermograde import jobs
from thermograde.plans.export import write_dataset
from thermograde.session import build_session


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    if "," in text:
        return [_value(part) for part in text.split(",")]
    try:
        return int(text)
    except ValueError:
        return text


def available() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="thermograde", description="Run a thermal inspection dataset job.")
    parser.add_argument("dataset", choices=available())
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--partition-by", default=None)
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    df = getattr(jobs, args.dataset)(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    write_dataset(df, args.out_dir, args.format, args.partition_by)


if __name__ == "__main__":
    main()
