"""Command line: run the reports over text logs, or a job over a folder of tables.

    spark-submit --py-files logtally.zip logtally/__main__.py reports --input 's3://logs/*/2026-03-07/' --out s3://reports/run-7
    python -m logtally job level_distribution_report /data/logtables --out /data/results/level_distribution

``reports`` writes the six outputs (and the quarantine) of one run over text log files.
``job`` runs any job of ``logtally.plans`` and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from logtally import DEFAULT_ERROR_LEVEL, DEFAULT_INTERVAL, DEFAULT_LEVELS

JOB_MODULES = ("line_reports", "line_jobs", "record_jobs", "runs", "synth_jobs", "ingest")


def find_job(name: str):
    """The job function of that name in ``logtally.plans``."""
    for module in JOB_MODULES:
        mod = importlib.import_module(f"logtally.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    """Parses the arguments and runs the command."""
    parser = argparse.ArgumentParser(prog="logtally")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("reports", help="the six report outputs over text log files")
    rep.add_argument("--input", action="append", required=True, help="file, folder or glob (repeatable)")
    rep.add_argument("--out", required=True, help="output folder (must not overlap the input)")
    rep.add_argument("--interval", type=int, default=DEFAULT_INTERVAL)
    rep.add_argument("--levels", default=",".join(DEFAULT_LEVELS))
    rep.add_argument("--error-level", default=DEFAULT_ERROR_LEVEL)
    rep.add_argument("--on-malformed", choices=("quarantine", "error"), default="quarantine")
    job = sub.add_parser("job", help="one job over a folder of Parquet tables")
    job.add_argument("name")
    job.add_argument("tables_dir")
    job.add_argument("--out", required=True, help="where to write the result as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"logtally-{args.command}").getOrCreate()
    if args.command == "reports":
        from logtally.plans.report_files import run_reports
        from logtally.sources.lines import read_log_text

        lines = read_log_text(spark, args.input)
        run_reports(lines, args.out, inputs=args.input, interval=args.interval,
                    levels=[v for v in args.levels.split(",") if v], error_level=args.error_level,
                    on_malformed=args.on_malformed)
    else:
        find_job(args.name)(spark, args.tables_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
