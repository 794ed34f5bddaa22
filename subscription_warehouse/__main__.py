"""Run one job from the command line.

    python -m subscription_warehouse net_revenue_by_plan /data/raw --show
    python -m subscription_warehouse fact_transactions /data/raw --out /data/out/fact

With ``--out`` the result is written as Parquet (replacing the folder);
otherwise up to ``--rows`` rows are printed. Without ``--master`` the
launcher decides (spark-submit's master, or local mode for plain python).
"""

from __future__ import annotations

import argparse
import inspect

from subscription_warehouse import jobs
from subscription_warehouse.session import build_session


def available_jobs() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="subscription_warehouse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("raw_location", help="folder holding the six raw tables as <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=50)
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"subscription-warehouse-{args.job}", args.shuffle_partitions)
    result = getattr(jobs, args.job)(spark, args.raw_location)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
