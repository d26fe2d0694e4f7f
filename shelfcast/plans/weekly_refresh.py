"""Weekly refresh: features, forecast and risk from raw extracts, then one history record.

Run as ``python -m shelfcast.plans.weekly_refresh --input RAW_DIR --output DIR
[--history PATH] [--run-at ISO_TIME] [--dry-run]``.

The stages run in order, each handed the previous stage's result (the
forecast stage does not re-read features from disk).  After the risk stage
one accuracy record is appended to the run history (created if absent; earlier
repeats are never removed) and a status stamp is overwritten.  Every stage
output is overwritten, so a refresh stopped part-way can simply be run again;
a run stopped while its record was appended is finished under its own time, so
its record is not appended twice.  A dry run computes everything and writes nothing.  A failing stage appends
nothing and stamps the run as failed.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import features, monitoring
from shelfcast.operators.common import cut_lineage
from shelfcast.plans import feature_build
from shelfcast.plans.forecast_run import run_forecast
from shelfcast.plans.risk_run import run_risk
from shelfcast.sources.history import append_accuracy, read_accuracy, read_status, write_status
from shelfcast.sources.extracts import read_extracts
from shelfcast.operators.model import GbtSettings


def run_weekly_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_at: datetime,
    history_path: str | None = None,
    dry_run: bool = False,
    settings: GbtSettings | None = None,
) -> DataFrame:
    """Run the three stages and return the accuracy record of this run."""
    base = output_dir.rstrip("/")
    history = history_path or f"{base}/accuracy_tracking.parquet"
    out = None if dry_run else base
    try:
        if dry_run:
            weekly = feature_build.weekly_features(read_extracts(spark, input_dir))
        else:
            weekly = feature_build.run_feature_build(spark, input_dir, base)
        wide = cut_lineage(feature_build.weekly_features_with_dummies(weekly))
        fr = run_forecast(wide, out, settings)
        rr = run_risk(wide.select(*features.WEEKLY_COLUMNS, *features.FEATURE_COLUMNS), fr.forecast, out)
        record = cut_lineage(monitoring.accuracy_record(run_at, fr.forecast, wide, fr.selection, rr.table))
    except Exception as err:
        if not dry_run:
            write_status(spark, f"{base}/last_refresh.json", "failed", run_at, {"error": repr(err)}, None)
        raise
    if dry_run:
        return record
    status, summary = f"{base}/last_refresh.json", record.first().asDict()
    n_before = read_accuracy(spark, history).count()
    last = read_status(spark, status)
    # A run stopped between its append and its last stamp has left one row already.
    appended = last.get("status") == "appending" and last["run_at"] == run_at.isoformat() and last["history_rows"] == n_before - 1
    if not appended:
        write_status(spark, status, "appending", run_at, summary, n_before)
        append_accuracy(record, history)
    write_status(spark, status, "ok", run_at, summary, n_before + (not appended))
    return record


def next_run_at(spark: SparkSession, output_dir: str) -> datetime:
    """The time of a run that was stopped while its record was appended, else now."""
    last = read_status(spark, f"{output_dir.rstrip('/')}/last_refresh.json")
    return datetime.fromisoformat(last["run_at"]) if last.get("status") == "appending" else datetime.now(timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the raw extracts")
    parser.add_argument("--output", required=True, help="folder receiving every stage output")
    parser.add_argument("--history", default=None, help="run history table (default: inside --output)")
    parser.add_argument("--run-at", default=None, help="run time, ISO 8601 (default: now, UTC)")
    parser.add_argument("--dry-run", action="store_true", help="compute everything, write nothing")
    args = parser.parse_args(argv)
    from shelfcast.session import get_session

    spark = get_session("weekly_refresh")
    run_at = datetime.fromisoformat(args.run_at) if args.run_at else next_run_at(spark, args.output)
    run_weekly_refresh(spark, args.input, args.output, run_at, args.history, args.dry_run)


if __name__ == "__main__":
    main()
