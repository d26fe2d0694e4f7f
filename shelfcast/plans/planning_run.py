"""Planning job: the lists planners work from, out of the stored tables of a finished refresh.

Run as ``python -m shelfcast.plans.planning_run --features DIR --risk DIR --output DIR``.
``--category`` and ``--quadrant`` (each may repeat) restrict the lists.  Writes one
CSV table with a header per list, overwriting earlier ones.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import planning
from shelfcast.sources import schemas
from shelfcast.sources.artifacts import read_artifact, read_weekly_features

ITEM = ["sku_id", "category", "subcategory"]
# Exported columns of each list, after those of ``ITEM``.
LISTS = {
    "priority_actions": ["recommended_action", "sales_at_risk", "stockout_risk"],
    "reorder_plan": ["on_hand_units", "suggested_reorder_qty", "unit_cost", "po_value", "lead_time_days"],
    "stockout_alerts": ["stockout_risk", "stockout_cover_weeks", "avg_weekly_demand", "sales_at_risk", "trend_pct"],
    "markdown_plan": ["overstock_risk", "excess_units", "list_price", "discount", "new_price", "locked_capital"],
}
# Quotes are doubled and white space is kept, so texts come back as they were.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_list(rows: DataFrame, name: str, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir/name.csv`` with the exported columns of a list; return what the files hold."""
    chosen = rows.select(*ITEM, *LISTS[name])
    path = f"{output_dir.rstrip('/')}/{name}.csv"
    chosen.write.mode("overwrite").options(**CSV).csv(path)
    # Nothing between commas is null and "" an empty text; the marker for null only has to differ from any text.
    return rows.sparkSession.read.schema(chosen.schema).options(**CSV, multiLine=True, nullValue="\0").csv(path)


def run_planning(
    weekly: DataFrame, risk: DataFrame, output_dir: str, categories: list[str] | None = None, quadrants: list[str] | None = None
) -> DataFrame:
    """Export the four lists; return their lines under ``list_name``, with null where a list lacks a column."""
    rows = planning.filter_risk(risk, categories, quadrants)
    lists = {
        "priority_actions": planning.priority_actions(rows),
        "reorder_plan": planning.reorder_plan(rows),
        "stockout_alerts": planning.stockout_alerts(rows, planning.demand_trend(weekly)),
        "markdown_plan": planning.markdown_plan(rows),
    }
    out = None
    for name, content in lists.items():
        lines = export_list(content, name, output_dir).select(F.lit(name).alias("list_name"), "*")
        out = lines if out is None else out.unionByName(lines, allowMissingColumns=True)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--features", required=True, help="folder holding weekly_features")
    parser.add_argument("--risk", required=True, help="folder holding risk_scores")
    parser.add_argument("--output", required=True, help="folder receiving the lists")
    parser.add_argument("--category", action="append", help="keep this category (default: all)")
    parser.add_argument("--quadrant", action="append", help="keep this quadrant (default: all)")
    args = parser.parse_args(argv)
    from shelfcast.session import get_session

    spark: SparkSession = get_session("planning_run")
    weekly = read_weekly_features(spark, args.features)
    risk = read_artifact(spark, args.risk, "risk_scores", schemas.RISK_SCORES)
    run_planning(weekly, risk, args.output, args.category, args.quadrant)


if __name__ == "__main__":
    main()
