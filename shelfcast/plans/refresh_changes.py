"""Compare two stored risk tables and list what changed.

Run as ``python -m shelfcast.plans.refresh_changes --before DIR --now DIR --output DIR`` where both
folders hold ``risk_scores`` as the risk job writes it.  Writes ``refresh_changes`` (Parquet and CSV).
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.changes import refresh_changes
from shelfcast.sources import schemas
from shelfcast.sources.artifacts import read_artifact, write_artifact


def compare_refreshes(spark: SparkSession, before_dir: str, now_dir: str, output_dir: str) -> DataFrame:
    """SKUs that changed quadrant, appeared or vanished between two refreshes, as stored."""
    before, now = (read_artifact(spark, d, "risk_scores", schemas.RISK_SCORES) for d in (before_dir, now_dir))
    return write_artifact(refresh_changes(before, now), output_dir, "refresh_changes")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--before", required=True, help="folder holding the earlier risk table")
    parser.add_argument("--now", required=True, help="folder holding the later risk table")
    parser.add_argument("--output", required=True, help="folder receiving the list of changes")
    args = parser.parse_args(argv)
    from shelfcast.session import get_session

    compare_refreshes(get_session("refresh_changes"), args.before, args.now, args.output)


if __name__ == "__main__":
    main()
