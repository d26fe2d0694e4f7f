"""Feature job: raw extracts -> quality report and weekly feature table.

Run as ``python -m shelfcast.plans.feature_build --input DIR --output DIR``.
The job profiles the raw tables (never failing on findings), cleans them,
rolls sales up to (SKU, week), adds the model features and writes:

* ``weekly_features`` (Parquet, overwritten) with its ``cat_*`` indicators,
  plus a CSV copy;
* ``dq_report`` (Parquet, overwritten), the long quality-report table.
"""

from __future__ import annotations

import argparse
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, enrich, features, quality
from shelfcast.operators.common import cut_lineage
from shelfcast.sources.artifacts import write_artifact
from shelfcast.sources.extracts import Extracts, read_extracts


@dataclass(frozen=True)
class CleanTables:
    sales: DataFrame
    sku_master: DataFrame
    calendar: DataFrame
    inventory: DataFrame


def clean_extracts(extracts: Extracts) -> CleanTables:
    return CleanTables(
        sales=cleaning.clean_sales_by_week(extracts.sales),
        sku_master=cleaning.clean_sku_master(extracts.sku_master),
        calendar=cleaning.clean_calendar(extracts.calendar),
        inventory=cleaning.clean_inventory(extracts.inventory),
    )


def weekly_demand(clean: CleanTables) -> DataFrame:
    return enrich.weekly_demand(
        clean.sales, clean.sku_master, clean.calendar, enrich.weekly_snapshot(clean.inventory)
    )


def enriched_daily(clean: CleanTables) -> DataFrame:
    return enrich.enrich_daily(clean.sales, clean.sku_master, clean.calendar, enrich.weekly_snapshot(clean.inventory))


def weekly_features(extracts: Extracts) -> DataFrame:
    """The 32-column weekly feature table (without category indicators)."""
    return features.add_features(weekly_demand(clean_extracts(extracts)))


def weekly_features_with_dummies(weekly: DataFrame) -> DataFrame:
    return features.add_category_dummies(weekly, features.category_labels(weekly))


def run_feature_build(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Profile, clean, roll up and featurise; write the tables and return the features as stored."""
    extracts = read_extracts(spark, input_dir)
    with ThreadPoolExecutor(max_workers=1) as pool:
        # The raw-table checks do not depend on the features, so they run
        # alongside the feature build; the output profile is added after.
        raw_checks = pool.submit(lambda: cut_lineage(quality.dq_report(extracts)))
        weekly = weekly_features(extracts)
        stored = write_artifact(weekly_features_with_dummies(weekly), output_dir, "weekly_features")
        profile = quality.dq_output_profile(stored, features.WEEKLY_COLUMNS + features.FEATURE_COLUMNS)
        report = raw_checks.result().unionByName(quality.profile_report_rows(profile))
    write_artifact(report, output_dir, "dq_report", csv_copy=False)
    return stored.select(*features.WEEKLY_COLUMNS, *features.FEATURE_COLUMNS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the raw extracts")
    parser.add_argument("--output", required=True, help="folder receiving the processed tables")
    args = parser.parse_args(argv)
    from shelfcast.session import get_session

    run_feature_build(get_session("feature_build"), args.input, args.output)


if __name__ == "__main__":
    main()
