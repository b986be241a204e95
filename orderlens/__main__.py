"""Command line: run one job over a folder of Parquet tables.

    python -m orderlens late_percentage_by_country /data/orders
    spark-submit --py-files orderlens.zip orderlens/__main__.py run_all_reports /data/orders \
        --out hdfs:///results/orders --mode overwrite

Reports are shown (``--show``) or written as Parquet (``--write``); jobs that
write tables themselves take ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from orderlens import jobs

_HELPERS = {"order_records", "order_lines", "country_codes", "order_documents", "output_root",
            "ingest_order_csv_export", "ingest_order_json_lines", "run_all_reports_from"}


def available_jobs() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                  and n not in _HELPERS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("tables", help="folder holding order_records.parquet, country_codes.parquet, ...")
    parser.add_argument("--out", help="root folder for jobs that write tables")
    parser.add_argument("--mode", choices=["append", "overwrite"], help="write mode of the report runs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--write", help="write the result as Parquet to this folder instead of printing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderlens-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "out_root" in params and args.out:
        kwargs["out_root"] = args.out
    if "mode" in params and args.mode:
        kwargs["mode"] = args.mode
    result = fn(spark, args.tables, **kwargs)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
