"""Log every value that cleaning changes in the raw extracts, and count the repairs.

Run as ``python -m shelfcast.plans.repair_log --input DIR --output DIR``.  Writes ``repair_log`` (Parquet)
and ``repair_counts``, the number of repairs per table, column and change (Parquet and CSV), overwriting.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.repairs import repair_counts, repair_log
from shelfcast.sources.artifacts import write_artifact
from shelfcast.sources.extracts import read_extracts


def run_repair_log(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the log and its counts; return the log as stored."""
    log = write_artifact(repair_log(read_extracts(spark, input_dir)), output_dir, "repair_log", csv_copy=False)
    write_artifact(repair_counts(log), output_dir, "repair_counts")
    return log


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the raw extracts")
    parser.add_argument("--output", required=True, help="folder receiving the log and its counts")
    args = parser.parse_args(argv)
    from shelfcast.session import get_session

    run_repair_log(get_session("repair_log"), args.input, args.output)


if __name__ == "__main__":
    main()
