"""Run one job from the command line.

    python -m lakeworks lakehouse.lakehouse_zone_counts /data/raw
    python -m lakeworks houses.house_price_ols /data/raw --master local[8] --show 20

The job is named ``<plans module>.<function>`` (or ``incremental.<function>``
for the streaming ingest); its result is printed.
"""

from __future__ import annotations

import argparse
import importlib

from lakeworks.session import build_session


def resolve(name: str):
    """The job function named ``<module>.<function>``; private or unknown names exit."""
    module_name, _, func = name.rpartition(".")
    package = "lakeworks.streaming" if module_name == "incremental" else "lakeworks.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    job = getattr(module, func, None)
    if job is None or func.startswith("_"):
        raise SystemExit(f"no job {name!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job on a new session and print its result."""
    parser = argparse.ArgumentParser(prog="lakeworks", description="Run one lakeworks job and print its result.")
    parser.add_argument("job", help="module.function, e.g. lakehouse.customer_trusted")
    parser.add_argument("root", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=8)
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    job(spark, args.root).show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
