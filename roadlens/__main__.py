"""Run the crash report from the command line.

    spark-submit --py-files roadlens.zip roadlens/__main__.py all \\
        --input /data/crash --input-format csv --output /reports/2027-01 --state /shared/report-state

The choice is a number 1 to 10 (one analysis, in report order) or ``all``.
Each analysis is written to ``<output>/<analysis name>``; the headline row
counts and the lists of the ranking analyses are printed. With ``--restart``, a stopped run over the same input is
finished instead of started again. The session is the one ``spark-submit``
provides (its master, resources and ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import posixpath

from pyspark.sql import SparkSession

from roadlens.plans import reports
from roadlens.plans.summaries import HEADLINE_LISTS, headline_list
from roadlens.session import RECOMMENDED_CONF
from roadlens.sources import folder_sources

LIST_ROWS = 200  # shown of each list; the written result has them all


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="roadlens", description="Run the crash report.")
    parser.add_argument("choice", help="analysis number 1 to 10, or 'all'")
    parser.add_argument("--input", required=True, help="folder holding <table>.<format> for the four tables")
    parser.add_argument("--input-format", default="parquet", choices=["csv", "parquet"])
    parser.add_argument("--output", required=True, help="folder receiving one folder per analysis")
    parser.add_argument("--output-format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--state", default=None, help="shared folder for completion markers")
    parser.add_argument("--restart", action="store_true", help="finish a stopped run over the same input")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    names = reports.choose_analyses(args.choice)
    builder = SparkSession.builder.appName("roadlens-report")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    sources = folder_sources(args.input, args.input_format)
    destinations = reports.scratch_destinations(args.output.rstrip("/"), names)
    state = args.state or posixpath.join(args.output.rstrip("/"), "_report_state")
    if args.restart:
        result = reports.report_restart(spark, sources, destinations, state, args.output_format, names)
    else:
        result = reports.report_single(spark, args.choice, sources, destinations, args.output_format, state)
    result.show(len(names), truncate=False)
    for name in names:
        if name in HEADLINE_LISTS:
            written = spark.read.format(args.output_format).options(header="true", escape='"').load(destinations[name])
            headline_list(name, written).orderBy("position", "label").show(LIST_ROWS, truncate=False)


if __name__ == "__main__":
    main()
