"""Spark-native demand forecasting and inventory planning.

The package turns raw retail extracts (daily sales, a product master, a retail
calendar and stock snapshots) into a weekly per-SKU feature table, backtests a
gradient-boosted model against a seasonal baseline, forecasts eight weeks ahead,
scores every SKU for stockout and overstock risk, and derives reorder, alert and
markdown plans from the scores.  Every step is a ``DataFrame -> DataFrame``
function so the steps compose into one lazy Spark plan.
"""

__version__ = "0.1.0"
