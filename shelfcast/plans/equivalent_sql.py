"""DuckDB statements that compute the same tables as the report functions.

Each ``*_SQL`` constant is a self-contained statement over the raw tables
registered as views under their own names (``sales_daily``, ``sku_master``,
``retail_calendar``, ``inventory_snapshots``, ``promo_windows``,
``holiday_dates``, ``sku_requests``, ``accuracy_tracking``).  They are written
independently of the Spark code, row by row as the planning rules read, and
serve as a second implementation for the tests to compare against.  Only
tables whose values are fully determined by the rules have a statement; model
outputs have none.

The statements share named stages (``WITH`` clauses) built up below, from the
raw rows to cleaned tables, weekly features, the seasonal baseline and the
risk table.
"""

from __future__ import annotations

# Leading or trailing white space of any kind: ASCII controls, every Unicode
# separator (no-break spaces included) and NEXT LINE.
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\p{Z}\x{85}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(expr: str) -> str:
    runs = rf"regexp_extract_all({expr}, '(\p{{L}}+|\P{{L}}+)', 1)"
    cased = f"array_to_string(list_transform({runs}, lambda x: upper(x[1]) || lower(x[2:])), '')"
    return f"CASE WHEN {expr} IS NULL THEN NULL ELSE {cased} END"


def _label(expr: str) -> str:
    return _title(_strip(expr))


def _rnd(expr: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def _nan(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def _with(stages: list[str], body: str) -> str:
    return "WITH " + ",\n".join(stages) + "\n" + body


# ---------------------------------------------------------------- raw and cleaned tables

RAW_SALES = f"""raw_sales AS (
  SELECT date, sku_id, {_nan('units_sold')} AS units_sold, {_nan('revenue')} AS revenue,
         {_nan('unit_price')} AS unit_price, promo_flag, exported_at
  FROM sales_daily)"""

RAW_MASTER = f"""raw_master AS (
  SELECT row_number() OVER () - 1 AS ordinal, sku_id, category, subcategory, launch_date,
         {_nan('unit_cost')} AS unit_cost, {_nan('list_price')} AS list_price
  FROM sku_master)"""

RAW_CALENDAR = """raw_calendar AS (
  SELECT row_number() OVER () - 1 AS ordinal, date, week, month, year, day_of_week, season, is_holiday, promo_event
  FROM retail_calendar)"""

DEDUP = """dedup AS (
  SELECT DISTINCT date, sku_id, units_sold, revenue, unit_price, promo_flag FROM raw_sales)"""

CLEAN_SALES = f"""repaired AS (
  SELECT date, sku_id, units_sold AS u_raw, revenue AS r_raw, abs(unit_price) AS unit_price, promo_flag,
         coalesce(units_sold, 0) AS u0
  FROM dedup),
clean_sales AS (
  SELECT date, {_strip('sku_id')} AS sku_id,
         CAST(trunc(CASE WHEN u0 < 0 THEN 0 ELSE u0 END) AS BIGINT) AS units_sold,
         CAST(CASE WHEN coalesce(r_raw, u0 * unit_price, 0) < 0 THEN 0
                   ELSE coalesce(r_raw, u0 * unit_price, 0) END AS DOUBLE) AS revenue,
         unit_price, CAST(coalesce(promo_flag, 0) AS INTEGER) AS promo_flag
  FROM repaired)"""

CLEAN_MASTER = f"""first_master AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY ordinal) AS rn FROM raw_master),
clean_master AS (
  SELECT ordinal, {_strip('sku_id')} AS sku_id, {_label('category')} AS category,
         {_label('subcategory')} AS subcategory, launch_date, unit_cost, list_price
  FROM first_master WHERE rn = 1)"""

CLEAN_CALENDAR = f"""clean_calendar AS (
  SELECT ordinal, date, week, month, year, day_of_week, {_label('season')} AS season,
         CAST(coalesce(is_holiday, 0) AS INTEGER) AS is_holiday, coalesce(promo_event, 'None') AS promo_event
  FROM raw_calendar)"""

CLEAN_INVENTORY = f"""inv_medians AS (
  SELECT quantile_cont(lead_time_days, 0.5) AS lead_m, quantile_cont(reorder_point, 0.5) AS rop_m
  FROM inventory_snapshots),
clean_inventory AS (
  SELECT date, {_strip('sku_id')} AS sku_id,
         CAST(CASE WHEN on_hand_units IS NULL OR on_hand_units < 0 THEN 0 ELSE on_hand_units END AS BIGINT) AS on_hand_units,
         CAST(CASE WHEN on_order_units IS NULL OR on_order_units < 0 THEN 0 ELSE on_order_units END AS BIGINT) AS on_order_units,
         CAST(coalesce(lead_time_days, CAST(trunc(lead_m) AS BIGINT)) AS BIGINT) AS lead_time_days,
         CAST(coalesce(reorder_point, CAST(trunc(rop_m) AS BIGINT)) AS BIGINT) AS reorder_point
  FROM inventory_snapshots, inv_medians)"""

WEEKLY_SNAPSHOT = """snap_ranked AS (
  SELECT sku_id, CAST(date_trunc('week', date) AS DATE) AS week_start, date AS snapshot_date,
         on_hand_units, on_order_units, lead_time_days, reorder_point,
         row_number() OVER (PARTITION BY sku_id, CAST(date_trunc('week', date) AS DATE)
                            ORDER BY date DESC, on_hand_units DESC NULLS LAST, on_order_units DESC NULLS LAST,
                                     lead_time_days DESC NULLS LAST, reorder_point DESC NULLS LAST) AS rn
  FROM clean_inventory),
weekly_snapshot AS (
  SELECT sku_id, week_start, snapshot_date, on_hand_units, on_order_units, lead_time_days, reorder_point
  FROM snap_ranked WHERE rn = 1)"""

# Stock per (sku, week) that has sales: the week's snapshot, else the latest
# earlier one, else the earliest later one, else the defaults.
WEEK_STOCK = """sales_weeks AS (
  SELECT DISTINCT sku_id, CAST(date_trunc('week', date) AS DATE) AS week_start FROM clean_sales),
week_stock_raw AS (
  SELECT w.sku_id, w.week_start, s.on_hand_units, s.on_order_units, s.lead_time_days, s.reorder_point
  FROM sales_weeks w LEFT JOIN weekly_snapshot s ON w.sku_id = s.sku_id AND w.week_start = s.week_start),
week_stock AS (
  SELECT sku_id, week_start,
    coalesce(last_value(on_hand_units IGNORE NULLS) OVER wu, first_value(on_hand_units IGNORE NULLS) OVER wa, 0) AS on_hand_units,
    coalesce(last_value(on_order_units IGNORE NULLS) OVER wu, first_value(on_order_units IGNORE NULLS) OVER wa, 0) AS on_order_units,
    coalesce(last_value(lead_time_days IGNORE NULLS) OVER wu, first_value(lead_time_days IGNORE NULLS) OVER wa, 14) AS lead_time_days,
    coalesce(last_value(reorder_point IGNORE NULLS) OVER wu, first_value(reorder_point IGNORE NULLS) OVER wa, 30) AS reorder_point
  FROM week_stock_raw
  WINDOW wu AS (PARTITION BY sku_id ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wa AS (PARTITION BY sku_id ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"""

ENRICHED = """enriched AS (
  SELECT s.date, s.sku_id, s.units_sold, s.revenue, s.unit_price, s.promo_flag,
         m.category, m.subcategory, m.launch_date, m.unit_cost, m.list_price, m.ordinal AS m_ord,
         c.week, c.month, c.year, c.day_of_week, c.season, c.is_holiday, c.promo_event, c.ordinal AS c_ord,
         st.on_hand_units, st.on_order_units, st.lead_time_days, st.reorder_point,
         CAST(date_trunc('week', s.date) AS DATE) AS week_start
  FROM clean_sales s
  LEFT JOIN clean_master m ON s.sku_id = m.sku_id
  LEFT JOIN clean_calendar c ON s.date = c.date
  LEFT JOIN week_stock st ON s.sku_id = st.sku_id AND CAST(date_trunc('week', s.date) AS DATE) = st.week_start)"""


def _latest(col: str, tie: str) -> str:
    # the non-null value on the latest date having one; same-date ties go to the later file row
    return (
        f"arg_max({col}, CAST(date_diff('day', DATE '1970-01-01', date) AS BIGINT) * 100000000 + coalesce({tie}, 0)) "
        f"FILTER (WHERE {col} IS NOT NULL)"
    )


WEEKLY_DEMAND = f"""weekly_demand AS (
  SELECT week_start, sku_id,
         CAST(sum(units_sold) AS BIGINT) AS units_sold,
         CAST(sum(CAST(revenue AS DECIMAL(38, 9))) AS DOUBLE) AS revenue,
         CAST(sum(CAST(unit_price AS DECIMAL(38, 9))) AS DOUBLE) / nullif(count(unit_price), 0) AS avg_unit_price,
         CAST(max(promo_flag) AS INTEGER) AS promo_weeks,
         CAST(max(is_holiday) AS INTEGER) AS is_holiday_week,
         {_latest('season', 'c_ord')} AS season,
         {_latest('category', 'm_ord')} AS category,
         {_latest('subcategory', 'm_ord')} AS subcategory,
         CAST(max(on_hand_units) AS BIGINT) AS on_hand_units,
         CAST(max(on_order_units) AS BIGINT) AS on_order_units,
         CAST(max(lead_time_days) AS BIGINT) AS lead_time_days,
         CAST(max(reorder_point) AS BIGINT) AS reorder_point,
         {_latest('unit_cost', 'm_ord')} AS unit_cost,
         {_latest('list_price', 'm_ord')} AS list_price,
         {_latest('launch_date', 'm_ord')} AS launch_date
  FROM enriched GROUP BY week_start, sku_id)"""

WEEKLY_FEATURES = """wf_windows AS (
  SELECT *,
    CAST(lag(units_sold, 1) OVER w AS DOUBLE) AS lag_1w,
    CAST(lag(units_sold, 2) OVER w AS DOUBLE) AS lag_2w,
    CAST(lag(units_sold, 4) OVER w AS DOUBLE) AS lag_4w,
    CAST(lag(units_sold, 52) OVER w AS DOUBLE) AS lag_52w,
    avg(CAST(units_sold AS DOUBLE)) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll_mean_4w,
    coalesce(stddev_samp(CAST(units_sold AS DOUBLE)) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) AS roll_std_4w,
    avg(CAST(units_sold AS DOUBLE)) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS roll_mean_8w
  FROM weekly_demand
  WINDOW w AS (PARTITION BY sku_id ORDER BY week_start)),
weekly_features AS (
  SELECT week_start, sku_id, units_sold, revenue, avg_unit_price, promo_weeks, is_holiday_week, season, category,
         subcategory, on_hand_units, on_order_units, lead_time_days, reorder_point, unit_cost, list_price, launch_date,
         lag_1w, lag_2w, lag_4w, lag_52w, roll_mean_4w, roll_std_4w, roll_mean_8w,
         CAST(weekofyear(week_start) AS INTEGER) AS week_of_year,
         CAST(month(week_start) AS INTEGER) AS month,
         CAST(CASE WHEN month(week_start) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS is_q4,
         CAST(CASE season WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 WHEN 'Monsoon' THEN 2 WHEN 'Autumn' THEN 3
                          WHEN 'Winter' THEN 4 ELSE 2 END AS INTEGER) AS season_encoded,
         CASE WHEN avg_unit_price IS NULL OR list_price IS NULL OR list_price = 0 THEN 1.0
              WHEN avg_unit_price / list_price < 0.5 THEN 0.5
              WHEN avg_unit_price / list_price > 1.5 THEN 1.5
              ELSE avg_unit_price / list_price END AS price_ratio,
         CAST(on_hand_units + on_order_units AS BIGINT) AS available_stock,
         CASE WHEN on_hand_units IS NULL OR roll_mean_4w IS NULL OR roll_mean_4w = 0 THEN 0.0
              ELSE least(on_hand_units / roll_mean_4w, 52.0) END AS stock_cover_weeks,
         CAST(CASE WHEN launch_date IS NULL OR floor(date_diff('day', launch_date, week_start) / 7.0) < 0 THEN 0
                   ELSE floor(date_diff('day', launch_date, week_start) / 7.0) END AS BIGINT) AS sku_age_weeks
  FROM wf_windows)"""

FEATURE_STAGES = [
    RAW_SALES, RAW_MASTER, RAW_CALENDAR, DEDUP, CLEAN_SALES, CLEAN_MASTER, CLEAN_CALENDAR, CLEAN_INVENTORY,
    WEEKLY_SNAPSHOT, WEEK_STOCK, ENRICHED, WEEKLY_DEMAND, WEEKLY_FEATURES,
]

# ---------------------------------------------------------------- seasonal baseline and delivered forecast

SEASONAL_NAIVE = """sku_last AS (
  SELECT sku_id, max(week_start) AS last_week, avg(CAST(units_sold AS DOUBLE)) AS mean_units
  FROM weekly_features GROUP BY sku_id),
future AS (
  SELECT l.sku_id, h.step, CAST(l.last_week + CAST(7 * h.step AS INTEGER) AS DATE) AS week_start, l.mean_units
  FROM sku_last l CROSS JOIN (SELECT unnest(range(1, 9)) AS step) h),
same_week AS (
  SELECT sku_id, weekofyear(week_start) AS woy, arg_max(units_sold, week_start) AS units
  FROM weekly_features GROUP BY sku_id, weekofyear(week_start)),
seasonal_naive AS (
  SELECT f.sku_id, f.week_start, greatest(coalesce(CAST(s.units AS DOUBLE), f.mean_units), 0) AS baseline_forecast
  FROM future f LEFT JOIN same_week s ON f.sku_id = s.sku_id AND s.woy = weekofyear(f.week_start))"""

FIXED_BAND = """fixed_band AS (
  SELECT sku_id, week_start, baseline_forecast AS forecast,
         greatest(0.75 * baseline_forecast, 0) AS forecast_lo, 1.25 * baseline_forecast AS forecast_hi
  FROM seasonal_naive)"""

FORWARD_FORECAST = f"""last_attrs AS (
  SELECT sku_id, arg_max(category, week_start) FILTER (WHERE category IS NOT NULL) AS category,
         arg_max(list_price, week_start) FILTER (WHERE list_price IS NOT NULL) AS list_price
  FROM weekly_features GROUP BY sku_id),
forward_forecast AS (
  SELECT b.sku_id, b.week_start, {_rnd('b.forecast', 2)} AS forecast, {_rnd('b.forecast_lo', 2)} AS forecast_lo,
         {_rnd('b.forecast_hi', 2)} AS forecast_hi, 'seasonal_naive' AS model_type, a.category, a.list_price
  FROM fixed_band b LEFT JOIN last_attrs a ON b.sku_id = a.sku_id)"""

BASELINE_STAGES = FEATURE_STAGES + [SEASONAL_NAIVE, FIXED_BAND, FORWARD_FORECAST]

# ---------------------------------------------------------------- backtest folds

ROLLING_FOLDS = """week_ix AS (
  SELECT week_start, CAST(row_number() OVER (ORDER BY week_start) - 1 AS INTEGER) AS ix
  FROM (SELECT DISTINCT week_start FROM weekly_features)),
n_weeks AS (SELECT count(*) AS n FROM week_ix),
fold_starts AS (
  SELECT CAST(f AS INTEGER) AS fold, CAST(n - (5 - f + 1) * 4 AS INTEGER) AS start_index
  FROM n_weeks CROSS JOIN (SELECT unnest(range(1, 6)) AS f)),
rolling_folds AS (
  SELECT s.fold, s.start_index,
         (SELECT week_start FROM week_ix WHERE ix = s.start_index - 1) AS train_cutoff,
         (SELECT week_start FROM week_ix WHERE ix = s.start_index) AS test_start,
         (SELECT week_start FROM week_ix WHERE ix = s.start_index + 3) AS test_end,
         s.start_index > 52 AS baseline_ok, s.start_index >= 8 AS model_ok
  FROM fold_starts s WHERE s.start_index >= 1)"""

BASELINE_BACKTEST = """wf_ix AS (
  SELECT f.sku_id, f.week_start, f.units_sold, w.ix FROM weekly_features f JOIN week_ix w USING (week_start)),
bt_train AS (
  SELECT r.fold, x.sku_id, x.week_start, x.units_sold
  FROM rolling_folds r JOIN wf_ix x ON x.ix < r.start_index WHERE r.baseline_ok),
bt_test AS (
  SELECT r.fold, x.sku_id, x.week_start, x.units_sold
  FROM rolling_folds r JOIN wf_ix x ON x.ix >= r.start_index AND x.ix <= r.start_index + 3 WHERE r.baseline_ok),
bt_mean AS (
  SELECT fold, sku_id, avg(CAST(units_sold AS DOUBLE)) AS mean_units FROM bt_train GROUP BY fold, sku_id),
bt_same AS (
  SELECT fold, sku_id, weekofyear(week_start) AS woy, arg_max(units_sold, week_start) AS units
  FROM bt_train GROUP BY fold, sku_id, weekofyear(week_start)),
baseline_backtest AS (
  SELECT t.fold, t.sku_id, t.week_start, CAST(t.units_sold AS BIGINT) AS actual,
         greatest(coalesce(CAST(s.units AS DOUBLE), m.mean_units), 0) AS baseline_forecast
  FROM bt_test t JOIN bt_mean m ON t.fold = m.fold AND t.sku_id = m.sku_id
  LEFT JOIN bt_same s ON t.fold = s.fold AND t.sku_id = s.sku_id AND s.woy = weekofyear(t.week_start))"""

# ---------------------------------------------------------------- risk

LATEST_INVENTORY = """latest_inventory AS (
  SELECT sku_id,
    arg_max(on_hand_units, week_start) FILTER (WHERE on_hand_units IS NOT NULL) AS on_hand_units,
    arg_max(on_order_units, week_start) FILTER (WHERE on_order_units IS NOT NULL) AS on_order_units,
    arg_max(lead_time_days, week_start) FILTER (WHERE lead_time_days IS NOT NULL) AS lead_time_days,
    arg_max(reorder_point, week_start) FILTER (WHERE reorder_point IS NOT NULL) AS reorder_point,
    arg_max(available_stock, week_start) FILTER (WHERE available_stock IS NOT NULL) AS available_stock,
    arg_max(unit_cost, week_start) FILTER (WHERE unit_cost IS NOT NULL) AS unit_cost,
    arg_max(list_price, week_start) FILTER (WHERE list_price IS NOT NULL) AS list_price,
    arg_max(category, week_start) FILTER (WHERE category IS NOT NULL) AS category,
    arg_max(subcategory, week_start) FILTER (WHERE subcategory IS NOT NULL) AS subcategory
  FROM weekly_features GROUP BY sku_id)"""

DEMAND_WINDOWS = """horizon AS (
  SELECT CAST(coalesce(max(n), 8) AS BIGINT) AS h FROM (SELECT count(*) AS n FROM forward_forecast GROUP BY sku_id)),
ff_ranked AS (
  SELECT f.*, row_number() OVER (PARTITION BY sku_id ORDER BY week_start) AS rn FROM forward_forecast f),
demand_windows AS (
  SELECT r.sku_id,
         CAST(greatest(1, ceil(coalesce(li.lead_time_days, 14) / 7.0)) AS BIGINT) AS lead_weeks,
         sum(CASE WHEN r.rn <= greatest(1, ceil(coalesce(li.lead_time_days, 14) / 7.0)) THEN r.forecast END) AS demand_over_lead,
         sum(CASE WHEN r.rn <= hz.h THEN r.forecast END) AS demand_over_horizon,
         avg(CASE WHEN r.rn <= hz.h THEN r.forecast END) AS avg_weekly_demand
  FROM ff_ranked r CROSS JOIN horizon hz LEFT JOIN latest_inventory li ON r.sku_id = li.sku_id
  GROUP BY r.sku_id, li.lead_time_days)"""

RISK_TABLE = f"""scored_base AS (
  SELECT li.sku_id, li.category, li.subcategory, li.on_hand_units, li.on_order_units, li.lead_time_days,
         li.reorder_point, li.list_price, li.unit_cost,
         dw.lead_weeks, dw.demand_over_lead, dw.demand_over_horizon,
         greatest(coalesce(dw.avg_weekly_demand, 0.01), 0.01) AS d,
         li.on_hand_units + li.on_order_units AS projected_stock
  FROM latest_inventory li LEFT JOIN demand_windows dw ON li.sku_id = dw.sku_id),
covers AS (
  SELECT *,
    CASE WHEN projected_stock / d < 0 THEN 0 WHEN projected_stock / d > 16 THEN 16 ELSE projected_stock / d END AS so_cover,
    CASE WHEN on_hand_units / d < 0 THEN 0 WHEN on_hand_units / d > 16 THEN 16 ELSE on_hand_units / d END AS os_cover
  FROM scored_base),
scores AS (
  SELECT *,
    {_rnd('1 - coalesce(so_cover, 0) / 16.0', 4)} AS stockout_risk,
    {_rnd('coalesce(os_cover, 0) / 16.0', 4)} AS overstock_risk
  FROM covers),
quadrants AS (
  SELECT *,
    CASE WHEN stockout_risk >= 0.5 AND overstock_risk >= 0.5 THEN 'WATCH / VOLATILE'
         WHEN stockout_risk >= 0.5 THEN 'REORDER NOW'
         WHEN overstock_risk >= 0.5 THEN 'MARKDOWN / CLEAR'
         ELSE 'HEALTHY' END AS quadrant
  FROM scores),
money AS (
  SELECT *,
    CASE WHEN demand_over_lead - projected_stock < 0 THEN 0 ELSE demand_over_lead - projected_stock END AS shortfall_units,
    CASE WHEN on_hand_units - demand_over_horizon < 0 THEN 0 ELSE on_hand_units - demand_over_horizon END AS excess_units
  FROM quadrants),
money2 AS (
  SELECT *, {_rnd('shortfall_units * list_price', 2)} AS sales_at_risk,
         {_rnd('excess_units * unit_cost', 2)} AS locked_capital
  FROM money),
risk_table AS (
  SELECT sku_id, category, subcategory, stockout_risk, overstock_risk, quadrant,
    CASE quadrant WHEN 'REORDER NOW' THEN 'Raise a replenishment order before stock runs out.'
                  WHEN 'MARKDOWN / CLEAR' THEN 'Promote or discount to free up working capital.'
                  WHEN 'WATCH / VOLATILE' THEN 'Investigate — demand is erratic. Review manually.'
                  ELSE 'No action needed. Leave as is.' END AS recommended_action,
    on_hand_units, on_order_units, CAST(projected_stock AS BIGINT) AS projected_stock,
    demand_over_lead, demand_over_horizon, d AS avg_weekly_demand, CAST(shortfall_units AS DOUBLE) AS shortfall_units,
    CAST(excess_units AS DOUBLE) AS excess_units, sales_at_risk, locked_capital,
    sales_at_risk + locked_capital AS value_at_stake,
    CAST(CASE WHEN quadrant = 'REORDER NOW' AND demand_over_horizon IS NOT NULL AND projected_stock IS NOT NULL
                   AND lead_weeks IS NOT NULL
              THEN greatest(round_even(demand_over_horizon - projected_stock + greatest(d * lead_weeks, 0), 0), 0)
              ELSE 0 END AS BIGINT) AS suggested_reorder_qty,
    list_price, unit_cost, CAST(so_cover AS DOUBLE) AS stockout_cover_weeks, CAST(os_cover AS DOUBLE) AS overstock_cover_weeks,
    lead_time_days, reorder_point
  FROM money2)"""

RISK_STAGES = BASELINE_STAGES + [LATEST_INVENTORY, DEMAND_WINDOWS, RISK_TABLE]

FILTERED = """filtered AS (
  SELECT * FROM risk_table
  WHERE category IN (SELECT category FROM risk_table WHERE category IS NOT NULL)
    AND quadrant IN (SELECT quadrant FROM risk_table WHERE quadrant IS NOT NULL))"""

DEMAND_TREND = """trend_ranked AS (
  SELECT sku_id, units_sold, row_number() OVER (PARTITION BY sku_id ORDER BY week_start DESC) AS rn FROM weekly_features),
demand_trend AS (
  SELECT sku_id,
    CASE WHEN coalesce(sum(CASE WHEN rn BETWEEN 5 AND 8 THEN units_sold END), 0) = 0 THEN 0.0
         ELSE (sum(CASE WHEN rn <= 4 THEN units_sold END) - sum(CASE WHEN rn BETWEEN 5 AND 8 THEN units_sold END)) * 100.0
              / sum(CASE WHEN rn BETWEEN 5 AND 8 THEN units_sold END) END AS trend_pct
  FROM trend_ranked GROUP BY sku_id)"""

_URGENCY = """CASE WHEN stockout_risk >= 0.9 THEN 'Critical' WHEN stockout_risk >= 0.75 THEN 'High'
            WHEN stockout_risk >= 0.5 THEN 'Medium' ELSE 'Low' END"""

ALERTS = f"""alerts AS (
  SELECT f.sku_id, f.category, f.subcategory, f.stockout_risk, f.stockout_cover_weeks,
         f.stockout_cover_weeks * 7 AS days_cover, f.avg_weekly_demand, f.sales_at_risk, t.trend_pct,
         {_URGENCY} AS urgency
  FROM filtered f LEFT JOIN demand_trend t ON f.sku_id = t.sku_id
  WHERE f.stockout_risk >= 0.5)"""

REORDER_PLAN = """reorder_plan AS (
  SELECT sku_id, category, subcategory, on_hand_units, suggested_reorder_qty, unit_cost,
         suggested_reorder_qty * unit_cost AS po_value, lead_time_days, stockout_cover_weeks * 7 AS days_left,
         stockout_risk, CASE WHEN stockout_risk >= 0.8 THEN 'Raise Now' ELSE 'Scheduled' END AS status,
         value_at_stake
  FROM filtered WHERE quadrant = 'REORDER NOW')"""

MARKDOWN_PLAN = """md_disc AS (
  SELECT *, CASE WHEN overstock_risk >= 0.9 THEN 0.25 WHEN overstock_risk >= 0.75 THEN 0.20
                 WHEN overstock_risk >= 0.6 THEN 0.15 ELSE 0.10 END AS discount
  FROM filtered WHERE quadrant = 'MARKDOWN / CLEAR'),
markdown_plan AS (
  SELECT sku_id, category, subcategory, overstock_risk, excess_units, list_price, CAST(discount AS DOUBLE) AS discount,
         list_price * (1 - discount) AS new_price,
         CASE WHEN discount >= 0.2 THEN 'Markdown' WHEN discount >= 0.15 THEN 'Flash Sale' ELSE 'Monitor' END AS action,
         locked_capital, overstock_cover_weeks
  FROM md_disc)"""

# ---------------------------------------------------------------- statements

READ_EXTRACTS_SQL = """
SELECT 'sales_daily' AS table_name, count(*) AS row_count, 6 AS column_count FROM sales_daily
UNION ALL SELECT 'sku_master', count(*), 6 FROM sku_master
UNION ALL SELECT 'retail_calendar', count(*), 8 FROM retail_calendar
UNION ALL SELECT 'inventory_snapshots', count(*), 6 FROM inventory_snapshots
"""


def _null_rows(table: str, view: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({_nan(c) if c in _FLOATS else c}) AS null_count FROM {view}"
        for c in columns
    ]
    return "\nUNION ALL ".join(parts)


_FLOATS = {"units_sold", "revenue", "unit_price", "unit_cost", "list_price"}
_SALES_COLS = ["date", "sku_id", "units_sold", "revenue", "unit_price", "promo_flag"]
_MASTER_COLS = ["sku_id", "category", "subcategory", "launch_date", "unit_cost", "list_price"]
_CAL_COLS = ["date", "week", "month", "year", "day_of_week", "season", "is_holiday", "promo_event"]
_INV_COLS = ["date", "sku_id", "on_hand_units", "on_order_units", "lead_time_days", "reorder_point"]

DQ_NULLS_SQL = "\nUNION ALL ".join(
    [
        _null_rows("sales", "sales_daily", _SALES_COLS),
        _null_rows("sku_master", "sku_master", _MASTER_COLS),
        _null_rows("calendar", "retail_calendar", _CAL_COLS),
        _null_rows("inventory", "inventory_snapshots", _INV_COLS),
    ]
)


def _dup(table: str, view: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return (
        f"SELECT '{table}' AS table_name, CAST((SELECT count(*) FROM {view}) - "
        f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {view})) AS BIGINT) AS duplicate_rows"
    )


DQ_DUPLICATES_SQL = "\nUNION ALL ".join(
    [
        _dup("sales", "raw_sales_v", _SALES_COLS),
        _dup("sku_master", "raw_master_v", _MASTER_COLS),
        _dup("calendar", "retail_calendar", _CAL_COLS),
        _dup("inventory", "inventory_snapshots", _INV_COLS),
    ]
)
DQ_DUPLICATES_SQL = _with(
    [
        f"raw_sales_v AS (SELECT date, sku_id, {_nan('units_sold')} AS units_sold, {_nan('revenue')} AS revenue, "
        f"{_nan('unit_price')} AS unit_price, promo_flag FROM sales_daily)",
        f"raw_master_v AS (SELECT sku_id, category, subcategory, launch_date, {_nan('unit_cost')} AS unit_cost, "
        f"{_nan('list_price')} AS list_price FROM sku_master)",
    ],
    DQ_DUPLICATES_SQL,
)

DQ_NEGATIVES_SQL = """
SELECT 'sales' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price < 0) AS negative_count FROM sales_daily
UNION ALL SELECT 'sales', 'units_sold', count(*) FILTER (WHERE units_sold < 0) FROM sales_daily
UNION ALL SELECT 'inventory', 'on_hand_units', count(*) FILTER (WHERE on_hand_units < 0) FROM inventory_snapshots
"""

DQ_DATE_RANGE_SQL = """
SELECT 'sales' AS table_name, min(date) AS min_date, max(date) AS max_date FROM sales_daily
UNION ALL SELECT 'calendar', min(date), max(date) FROM retail_calendar
"""

DQ_ORPHANS_SQL = """
SELECT 'sales' AS table_name, sku_id, count(*) AS row_count FROM sales_daily
WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL) GROUP BY sku_id
UNION ALL
SELECT 'inventory', sku_id, count(*) FROM inventory_snapshots
WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM sku_master WHERE sku_id IS NOT NULL) GROUP BY sku_id
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(date_trunc('week', CAST(timezone('UTC', exported_at) AS DATE)) AS DATE) AS export_week,
       CAST(date_diff('day', CAST(date_trunc('week', date) AS DATE),
                      CAST(date_trunc('week', CAST(timezone('UTC', exported_at) AS DATE)) AS DATE)) / 7 - 1 AS INTEGER) AS lag_weeks,
       count(*) AS rows, sum(CASE WHEN isnan(units_sold) THEN NULL ELSE units_sold END) AS units_sold
FROM sales_daily WHERE date IS NOT NULL AND exported_at IS NOT NULL
GROUP BY 1, 2
"""

DEDUP_SALES_SQL = _with([RAW_SALES, DEDUP], "SELECT * FROM dedup")

CLEAN_SALES_SQL = _with([RAW_SALES, DEDUP, CLEAN_SALES], "SELECT * FROM clean_sales")

NORMALIZE_LABELS_SQL = f"""
SELECT source, raw_label, {_label('raw_label')} AS label FROM (
  SELECT DISTINCT 'category' AS source, category AS raw_label FROM sku_master WHERE category IS NOT NULL
  UNION SELECT DISTINCT 'subcategory', subcategory FROM sku_master WHERE subcategory IS NOT NULL
  UNION SELECT DISTINCT 'season', season FROM retail_calendar WHERE season IS NOT NULL)
"""

CLEAN_SKU_MASTER_SQL = _with([RAW_MASTER, CLEAN_MASTER], "SELECT * FROM clean_master")

CLEAN_CALENDAR_SQL = _with(
    [RAW_CALENDAR, CLEAN_CALENDAR],
    "SELECT date, week, month, year, day_of_week, season, is_holiday, promo_event FROM clean_calendar",
)

CLEAN_INVENTORY_SQL = _with([CLEAN_INVENTORY], "SELECT * FROM clean_inventory")

TAG_CALENDAR_SQL = """
SELECT d.date, CAST(weekofyear(d.date) AS INTEGER) AS week, CAST(month(d.date) AS INTEGER) AS month,
       CAST(year(d.date) AS INTEGER) AS year, CAST(isodow(d.date) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN month(d.date) IN (12, 1, 2) THEN 'Winter' WHEN month(d.date) IN (3, 4) THEN 'Spring'
            WHEN month(d.date) IN (5, 6) THEN 'Summer' WHEN month(d.date) IN (7, 8, 9) THEN 'Monsoon'
            ELSE 'Autumn' END AS season,
       CAST(CASE WHEN d.date IN (SELECT holiday_date FROM holiday_dates) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday
FROM (SELECT DISTINCT date FROM sales_daily WHERE date IS NOT NULL) d
"""

TAG_PROMOTIONS_SQL = """
SELECT d.date, arg_max(w.promo_event, w.window_no) AS promo_event, max(w.window_no) AS window_no
FROM (SELECT DISTINCT date FROM retail_calendar) d
LEFT JOIN promo_windows w ON w.start_date IS NOT NULL AND w.end_date IS NOT NULL AND w.start_date <= w.end_date
     AND d.date BETWEEN w.start_date AND w.end_date
GROUP BY d.date
"""

WEEKLY_SNAPSHOT_SQL = _with([CLEAN_INVENTORY, WEEKLY_SNAPSHOT], "SELECT * FROM weekly_snapshot")

ENRICH_DAILY_SQL = _with(
    FEATURE_STAGES[:11],
    """SELECT date, sku_id, units_sold, revenue, unit_price, promo_flag, category, subcategory, launch_date, unit_cost,
       list_price, week, month, year, day_of_week, season, is_holiday, promo_event, on_hand_units, on_order_units,
       lead_time_days, reorder_point FROM enriched""",
)

WEEKLY_DEMAND_SQL = _with(FEATURE_STAGES[:12], "SELECT * FROM weekly_demand")

WEEKLY_FEATURES_SQL = _with(FEATURE_STAGES, "SELECT * FROM weekly_features")

LAG_FEATURES_SQL = _with(FEATURE_STAGES, "SELECT sku_id, week_start, lag_1w, lag_2w, lag_4w, lag_52w FROM weekly_features")

ROLLING_STATS_SQL = _with(
    FEATURE_STAGES, "SELECT sku_id, week_start, roll_mean_4w, roll_std_4w, roll_mean_8w FROM weekly_features"
)

CALENDAR_FEATURES_SQL = _with(FEATURE_STAGES, "SELECT sku_id, week_start, week_of_year, month, is_q4 FROM weekly_features")

SEASON_CODE_SQL = _with(FEATURE_STAGES, "SELECT sku_id, week_start, season_encoded FROM weekly_features")

PRICE_RATIO_SQL = _with(FEATURE_STAGES, "SELECT sku_id, week_start, price_ratio FROM weekly_features")

STOCK_FEATURES_SQL = _with(
    FEATURE_STAGES, "SELECT sku_id, week_start, available_stock, stock_cover_weeks FROM weekly_features"
)

SKU_AGE_SQL = _with(FEATURE_STAGES, "SELECT sku_id, week_start, sku_age_weeks FROM weekly_features")

CATEGORY_DUMMIES_SQL = _with(
    FEATURE_STAGES,
    """SELECT f.sku_id, f.week_start, 'cat_' || l.category AS column_name,
       CAST(CASE WHEN f.category IS NOT DISTINCT FROM l.category THEN 1 ELSE 0 END AS INTEGER) AS value
FROM weekly_features f CROSS JOIN (SELECT DISTINCT category FROM weekly_features WHERE category IS NOT NULL) l""",
)

IMPUTE_FEATURES_SQL = _with(
    FEATURE_STAGES,
    "SELECT sku_id, week_start, "
    + ", ".join(
        f"coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM weekly_features)) AS {c}"
        for c in [
            "lag_1w", "lag_2w", "lag_4w", "roll_mean_4w", "roll_std_4w", "roll_mean_8w", "week_of_year", "month",
            "is_q4", "season_encoded", "price_ratio", "promo_weeks", "is_holiday_week", "sku_age_weeks",
            "stock_cover_weeks",
        ]
    )
    + " FROM weekly_features",
)

DQ_OUTPUT_PROFILE_SQL = _with(
    FEATURE_STAGES,
    """SELECT column_name, data_type, null_count, n_rows, 32 AS n_columns, n_skus, first_week, last_week,
       sum(null_count) OVER () AS total_nulls
FROM (UNPIVOT (SELECT """
    + ", ".join(
        f"count(*) - count({c}) AS {c}"
        for c in [
            "week_start", "sku_id", "units_sold", "revenue", "avg_unit_price", "promo_weeks", "is_holiday_week",
            "season", "category", "subcategory", "on_hand_units", "on_order_units", "lead_time_days", "reorder_point",
            "unit_cost", "list_price", "launch_date", "lag_1w", "lag_2w", "lag_4w", "lag_52w", "roll_mean_4w",
            "roll_std_4w", "roll_mean_8w", "week_of_year", "month", "is_q4", "season_encoded", "price_ratio",
            "available_stock", "stock_cover_weeks", "sku_age_weeks",
        ]
    )
    + """ FROM weekly_features) ON COLUMNS(*) INTO NAME column_name VALUE null_count) nulls
JOIN (VALUES """
    + ", ".join(
        f"('{c}', '{t}')"
        for c, t in [
            ("week_start", "date"), ("sku_id", "string"), ("units_sold", "bigint"), ("revenue", "double"),
            ("avg_unit_price", "double"), ("promo_weeks", "int"), ("is_holiday_week", "int"), ("season", "string"),
            ("category", "string"), ("subcategory", "string"), ("on_hand_units", "bigint"),
            ("on_order_units", "bigint"), ("lead_time_days", "bigint"), ("reorder_point", "bigint"),
            ("unit_cost", "double"), ("list_price", "double"), ("launch_date", "date"), ("lag_1w", "double"),
            ("lag_2w", "double"), ("lag_4w", "double"), ("lag_52w", "double"), ("roll_mean_4w", "double"),
            ("roll_std_4w", "double"), ("roll_mean_8w", "double"), ("week_of_year", "int"), ("month", "int"),
            ("is_q4", "int"), ("season_encoded", "int"), ("price_ratio", "double"), ("available_stock", "bigint"),
            ("stock_cover_weeks", "double"), ("sku_age_weeks", "bigint"),
        ]
    )
    + """) AS types(column_name, data_type) USING (column_name)
CROSS JOIN (SELECT count(*) AS n_rows, count(DISTINCT sku_id) AS n_skus, min(week_start) AS first_week,
                   max(week_start) AS last_week FROM weekly_features) shape""",
)

SEASONAL_NAIVE_SQL = _with(BASELINE_STAGES[:-2], "SELECT * FROM seasonal_naive")

FIXED_BAND_SQL = _with(BASELINE_STAGES[:-1], "SELECT * FROM fixed_band")

FORWARD_FORECAST_SQL = _with(BASELINE_STAGES, "SELECT * FROM forward_forecast")

ROLLING_FOLDS_SQL = _with(FEATURE_STAGES + [ROLLING_FOLDS], "SELECT * FROM rolling_folds")

BASELINE_BACKTEST_SQL = _with(FEATURE_STAGES + [ROLLING_FOLDS, BASELINE_BACKTEST], "SELECT * FROM baseline_backtest")

FORECAST_METRICS_SQL = _with(
    FEATURE_STAGES + [ROLLING_FOLDS, BASELINE_BACKTEST, LATEST_INVENTORY],
    """SELECT b.fold, li.category, count(*) AS n_rows,
       coalesce(sum(abs(b.actual - b.baseline_forecast)) / nullif(sum(abs(b.actual)), 0), 0) AS wape,
       avg(b.baseline_forecast - b.actual) AS bias, avg(abs(b.actual - b.baseline_forecast)) AS mae
FROM baseline_backtest b LEFT JOIN latest_inventory li ON b.sku_id = li.sku_id
GROUP BY b.fold, li.category""",
)

LATEST_INVENTORY_SQL = _with(FEATURE_STAGES + [LATEST_INVENTORY], "SELECT * FROM latest_inventory")

FORECAST_HORIZON_SQL = _with(
    BASELINE_STAGES,
    "SELECT CAST(coalesce(max(n), 8) AS BIGINT) AS horizon_weeks "
    "FROM (SELECT count(*) AS n FROM forward_forecast GROUP BY sku_id)",
)

DEMAND_WINDOWS_SQL = _with(BASELINE_STAGES + [LATEST_INVENTORY, DEMAND_WINDOWS], "SELECT * FROM demand_windows")

RISK_TABLE_SQL = _with(RISK_STAGES, "SELECT * FROM risk_table")

RISK_SCORES_SQL = _with(
    RISK_STAGES,
    """SELECT sku_id, avg_weekly_demand, projected_stock, stockout_cover_weeks, overstock_cover_weeks, stockout_risk,
       overstock_risk FROM risk_table""",
)

RISK_QUADRANT_SQL = _with(RISK_STAGES, "SELECT sku_id, quadrant, recommended_action FROM risk_table")

FINANCIAL_IMPACT_SQL = _with(
    RISK_STAGES,
    "SELECT sku_id, shortfall_units, excess_units, sales_at_risk, locked_capital, value_at_stake FROM risk_table",
)

REORDER_QUANTITY_SQL = _with(RISK_STAGES, "SELECT sku_id, suggested_reorder_qty FROM risk_table")

FILTER_RISK_SQL = _with(RISK_STAGES + [FILTERED], "SELECT * FROM filtered")

EXPOSURE_KPI_SQL = _with(
    RISK_STAGES,
    """SELECT coalesce(sum(sales_at_risk) FILTER (WHERE quadrant = 'REORDER NOW'), 0) AS reorder_sales_at_risk,
       count(*) FILTER (WHERE quadrant = 'REORDER NOW' AND stockout_risk >= 0.8) AS reorder_critical,
       coalesce(sum(locked_capital) FILTER (WHERE quadrant = 'MARKDOWN / CLEAR'), 0) AS markdown_locked_capital,
       CASE WHEN count(*) FILTER (WHERE quadrant = 'MARKDOWN / CLEAR' AND overstock_risk >= 0.6) = 0
            THEN count(*) FILTER (WHERE quadrant = 'MARKDOWN / CLEAR')
            ELSE count(*) FILTER (WHERE quadrant = 'MARKDOWN / CLEAR' AND overstock_risk >= 0.6) END AS markdown_excess
FROM risk_table""",
)

PRIORITY_ACTIONS_SQL = _with(
    RISK_STAGES + [FILTERED],
    f"""SELECT CAST(row_number() OVER (ORDER BY value_at_stake DESC NULLS LAST, sku_id) AS INTEGER) AS rank,
       sku_id, category, subcategory, recommended_action, sales_at_risk, value_at_stake, stockout_risk,
       stockout_cover_weeks * 7 AS days_cover, {_URGENCY} AS urgency
FROM filtered WHERE quadrant = 'REORDER NOW'
ORDER BY value_at_stake DESC NULLS LAST, sku_id LIMIT 10""",
)

REORDER_PLAN_SQL = _with(
    RISK_STAGES + [FILTERED, REORDER_PLAN],
    """SELECT sku_id, category, subcategory, on_hand_units, suggested_reorder_qty, unit_cost, po_value, lead_time_days,
       days_left, stockout_risk, status FROM reorder_plan""",
)

REORDER_TOTALS_SQL = _with(
    RISK_STAGES + [FILTERED, REORDER_PLAN],
    """SELECT coalesce(sum(po_value), 0) AS total_po_value, count(*) AS orders,
       count(*) FILTER (WHERE status = 'Raise Now') AS raise_now, avg(lead_time_days) AS mean_lead_time_days
FROM reorder_plan""",
)

DEMAND_TREND_SQL = _with(FEATURE_STAGES + [DEMAND_TREND], "SELECT * FROM demand_trend")

STOCKOUT_ALERTS_SQL = _with(RISK_STAGES + [FILTERED, DEMAND_TREND, ALERTS], "SELECT * FROM alerts")

ALERTS_BY_CATEGORY_SQL = _with(
    RISK_STAGES + [FILTERED, DEMAND_TREND, ALERTS], "SELECT category, count(*) AS alerts FROM alerts GROUP BY category"
)

ALERT_TOTALS_SQL = _with(
    RISK_STAGES + [FILTERED, DEMAND_TREND, ALERTS],
    """SELECT count(*) AS alerts, coalesce(sum(sales_at_risk), 0) AS sales_at_risk,
       count(*) FILTER (WHERE stockout_risk >= 0.9) AS critical,
       count(*) FILTER (WHERE stockout_risk >= 0.75) AS high_or_worse,
       count(*) FILTER (WHERE stockout_risk >= 0.5) AS medium_or_worse
FROM alerts""",
)

MARKDOWN_PLAN_SQL = _with(RISK_STAGES + [FILTERED, MARKDOWN_PLAN], "SELECT * FROM markdown_plan")

MARKDOWN_TOTALS_SQL = _with(
    RISK_STAGES + [FILTERED, MARKDOWN_PLAN],
    """SELECT count(*) AS skus, coalesce(sum(locked_capital), 0) AS locked_capital,
       avg(overstock_cover_weeks) AS mean_overstock_cover_weeks, 0.8 * coalesce(sum(locked_capital), 0) AS recovery
FROM markdown_plan""",
)

REVENUE_KPI_SQL = _with(
    FEATURE_STAGES,
    """SELECT l AS last_week, r AS revenue_recent, p AS revenue_previous,
       CASE WHEN p = 0 THEN 0.0 ELSE (r - p) / p * 100 END AS change_pct
FROM (SELECT l,
        coalesce(sum(revenue) FILTER (WHERE week_start > l - 28 AND week_start <= l), 0) AS r,
        coalesce(sum(revenue) FILTER (WHERE week_start > l - 56 AND week_start <= l - 28), 0) AS p
      FROM weekly_features, (SELECT max(week_start) AS l FROM weekly_features) GROUP BY l)""",
)

INVENTORY_KPI_SQL = _with(
    FEATURE_STAGES
    + [
        """kpi_weeks AS (SELECT week_start, row_number() OVER (ORDER BY week_start DESC) AS rn
             FROM (SELECT DISTINCT week_start FROM weekly_features))""",
        """kpi_vals AS (SELECT w.rn, coalesce(sum(f.on_hand_units * f.unit_cost), 0) AS v
             FROM kpi_weeks w JOIN weekly_features f USING (week_start) WHERE w.rn <= 2 GROUP BY w.rn)""",
        """kpi_now AS (SELECT (SELECT week_start FROM kpi_weeks WHERE rn = 1) AS latest_week,
             CAST(coalesce((SELECT v FROM kpi_vals WHERE rn = 1), 0) AS DOUBLE) AS value_now,
             CAST(coalesce((SELECT v FROM kpi_vals WHERE rn = 2), 0) AS DOUBLE) AS value_previous)""",
    ],
    """SELECT latest_week, value_now, value_previous,
       CASE WHEN value_previous = 0 THEN 0.0 ELSE (value_now - value_previous) / value_previous * 100 END AS change_pct,
       (SELECT count(DISTINCT sku_id) FROM weekly_features) AS active_skus
FROM kpi_now""",
)

REVENUE_OUTLOOK_SQL = _with(
    BASELINE_STAGES,
    """SELECT 'actual' AS kind, week_start, sum(revenue) AS value, CAST(NULL AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS hi,
       strftime(week_start, '%b %y') AS label
FROM weekly_features
WHERE week_start > (SELECT max(week_start) FROM weekly_features) - 210
  AND week_start <= (SELECT max(week_start) FROM weekly_features)
GROUP BY week_start
UNION ALL
SELECT 'forecast', week_start, coalesce(sum(forecast * list_price), 0), coalesce(sum(forecast_lo * list_price), 0),
       coalesce(sum(forecast_hi * list_price), 0), strftime(week_start, '%b %y')
FROM forward_forecast GROUP BY week_start""",
)

SKU_TIMELINE_SQL = _with(
    BASELINE_STAGES,
    """SELECT sku_id, 'actual' AS kind, week_start, CAST(units_sold AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS lo,
       CAST(NULL AS DOUBLE) AS hi
FROM (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY week_start DESC) AS rn FROM weekly_features)
WHERE rn <= 20
UNION ALL
SELECT sku_id, 'forecast', week_start, forecast, forecast_lo, forecast_hi FROM forward_forecast""",
)

SKU_CATALOG_SQL = _with(
    RISK_STAGES,
    """SELECT sku_id, category, subcategory, quadrant, count(*) OVER () AS total FROM risk_table ORDER BY sku_id""",
)

REQUESTS = """requests AS (
  SELECT position, upper(""" + _strip("sku_id") + """) AS sku_id, coalesce(horizon_weeks, 8) AS horizon
  FROM sku_requests),
accepted AS (
  SELECT position, sku_id, horizon FROM requests
  WHERE sku_id IS NOT NULL AND sku_id <> '' AND horizon BETWEEN 1 AND 26)"""

UNKNOWN_REQUESTS_SQL = _with(
    RISK_STAGES + [REQUESTS],
    """SELECT position, sku_id FROM accepted
WHERE sku_id NOT IN (SELECT sku_id FROM risk_table WHERE sku_id IS NOT NULL)
  AND sku_id NOT IN (SELECT sku_id FROM forward_forecast WHERE sku_id IS NOT NULL)""",
)

ACCURACY_HISTORY_READ_SQL = """
SELECT CAST(run_at AS TIMESTAMP) AS run_at, model_type, horizon_weeks, forecast_start, forecast_end, data_end_date,
       wape_model, wape_baseline, improvement_pct, n_skus
FROM accuracy_tracking
"""

ACCURACY_TREND_SQL = """
SELECT CAST(run_at AS TIMESTAMP) AS run_at, wape_model, wape_baseline, data_end_date,
       run_at = (SELECT max(run_at) FROM accuracy_tracking) AS is_latest
FROM accuracy_tracking WHERE run_at IS NOT NULL
"""

DQ_LABELS_SQL = """
SELECT count(DISTINCT sku_id) AS unique_skus,
       list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)) AS category_labels
FROM sku_master
"""

STATEMENTS = {
    "read_extracts": READ_EXTRACTS_SQL,
    "dq_nulls": DQ_NULLS_SQL,
    "dq_duplicates": DQ_DUPLICATES_SQL,
    "dq_negatives": DQ_NEGATIVES_SQL,
    "dq_date_range": DQ_DATE_RANGE_SQL,
    "dq_labels": DQ_LABELS_SQL,
    "dq_orphans": DQ_ORPHANS_SQL,
    "dq_output_profile": DQ_OUTPUT_PROFILE_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "dedup_sales": DEDUP_SALES_SQL,
    "clean_sales": CLEAN_SALES_SQL,
    "normalize_labels": NORMALIZE_LABELS_SQL,
    "clean_sku_master": CLEAN_SKU_MASTER_SQL,
    "clean_calendar": CLEAN_CALENDAR_SQL,
    "clean_inventory": CLEAN_INVENTORY_SQL,
    "impute_features": IMPUTE_FEATURES_SQL,
    "filter_risk": FILTER_RISK_SQL,
    "tag_calendar": TAG_CALENDAR_SQL,
    "tag_promotions": TAG_PROMOTIONS_SQL,
    "weekly_snapshot": WEEKLY_SNAPSHOT_SQL,
    "enrich_daily": ENRICH_DAILY_SQL,
    "weekly_demand": WEEKLY_DEMAND_SQL,
    "latest_inventory": LATEST_INVENTORY_SQL,
    "forecast_horizon": FORECAST_HORIZON_SQL,
    "demand_windows": DEMAND_WINDOWS_SQL,
    "demand_trend": DEMAND_TREND_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "rolling_stats": ROLLING_STATS_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "season_code": SEASON_CODE_SQL,
    "price_ratio": PRICE_RATIO_SQL,
    "stock_features": STOCK_FEATURES_SQL,
    "sku_age": SKU_AGE_SQL,
    "category_dummies": CATEGORY_DUMMIES_SQL,
    "weekly_features": WEEKLY_FEATURES_SQL,
    "feature_build": WEEKLY_FEATURES_SQL,
    "forecast_metrics": FORECAST_METRICS_SQL,
    "seasonal_naive": SEASONAL_NAIVE_SQL,
    "rolling_folds": ROLLING_FOLDS_SQL,
    "baseline_backtest": BASELINE_BACKTEST_SQL,
    "fixed_band": FIXED_BAND_SQL,
    "forward_forecast": FORWARD_FORECAST_SQL,
    "risk_scores": RISK_SCORES_SQL,
    "risk_quadrant": RISK_QUADRANT_SQL,
    "financial_impact": FINANCIAL_IMPACT_SQL,
    "reorder_quantity": REORDER_QUANTITY_SQL,
    "risk_table": RISK_TABLE_SQL,
    "risk_run": RISK_TABLE_SQL,
    "revenue_kpi": REVENUE_KPI_SQL,
    "inventory_kpi": INVENTORY_KPI_SQL,
    "exposure_kpi": EXPOSURE_KPI_SQL,
    "revenue_outlook": REVENUE_OUTLOOK_SQL,
    "priority_actions": PRIORITY_ACTIONS_SQL,
    "reorder_plan": REORDER_PLAN_SQL,
    "reorder_totals": REORDER_TOTALS_SQL,
    "stockout_alerts": STOCKOUT_ALERTS_SQL,
    "alerts_by_category": ALERTS_BY_CATEGORY_SQL,
    "alert_totals": ALERT_TOTALS_SQL,
    "markdown_plan": MARKDOWN_PLAN_SQL,
    "markdown_totals": MARKDOWN_TOTALS_SQL,
    "sku_timeline": SKU_TIMELINE_SQL,
    "sku_catalog": SKU_CATALOG_SQL,
    "unknown_requests": UNKNOWN_REQUESTS_SQL,
    "accuracy_history_read": ACCURACY_HISTORY_READ_SQL,
    "accuracy_trend": ACCURACY_TREND_SQL,
}
