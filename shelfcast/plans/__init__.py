"""Jobs and report tables.

``feature_build``, ``forecast_run``, ``risk_run`` and ``weekly_refresh`` are the
end-to-end jobs (each runnable with ``python -m``); ``reports`` holds one
function of (spark, folder of raw tables) per report table; ``equivalent_sql``
restates the deterministic reports in DuckDB SQL for the tests.
"""
