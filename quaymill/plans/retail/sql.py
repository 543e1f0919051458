"""Reference DuckDB SQL for the retail queries, using unoptimized joins and a store-by-alert cross join."""


def _latest_load_sql(table_name: str) -> str:
    return f"""
SELECT * FROM {table_name}
QUALIFY row_number() OVER (PARTITION BY store_id, sku_id, date ORDER BY loaded_at DESC) = 1"""


CURRENT_SALES = _latest_load_sql("daily_sales")
CURRENT_STOCK = _latest_load_sql("inventory")

INGEST_COUNTS = f"""
WITH judged AS (
    SELECT 'stores' AS feed, abs(store_lat) <= 90 AND abs(store_lon) <= 180 AS good FROM (SELECT DISTINCT * FROM stores)
    UNION ALL
    SELECT 'skus', category IS NOT NULL FROM (SELECT DISTINCT * FROM skus)
    UNION ALL
    SELECT 'disasters', abs(event_lat) <= 90 AND abs(event_lon) <= 180 AND event_end_date >= event_start_date
                        AND alert_time IS NOT NULL AND severity BETWEEN 1 AND 5
    FROM (SELECT DISTINCT * FROM disasters)
    UNION ALL
    SELECT 'daily_sales', units_sold IS NOT NULL AND coalesce(price, 0) >= 0
                          AND store_id IN (SELECT store_id FROM stores) AND sku_id IN (SELECT sku_id FROM skus)
    FROM ({CURRENT_SALES})
    UNION ALL
    SELECT 'inventory', on_hand_units >= 0
                        AND store_id IN (SELECT store_id FROM stores) AND sku_id IN (SELECT sku_id FROM skus)
    FROM ({CURRENT_STOCK})
), raw AS (
    SELECT 'stores' AS feed, count(*) AS rows_read FROM stores
    UNION ALL SELECT 'skus', count(*) FROM skus
    UNION ALL SELECT 'disasters', count(*) FROM disasters
    UNION ALL SELECT 'daily_sales', count(*) FROM daily_sales
    UNION ALL SELECT 'inventory', count(*) FROM inventory
)
SELECT raw.feed, rows_read, rows_read - count(judged.feed) AS superseded,
       count(judged.feed) FILTER (good IS NOT TRUE) AS rejected, count(*) FILTER (good) AS kept
FROM raw LEFT JOIN judged ON raw.feed = judged.feed
GROUP BY raw.feed, rows_read"""

DAILY_SERIES = f"""
WITH sold AS ({CURRENT_SALES}),
spans AS (SELECT store_id, sku_id, min(date) AS first_date, max(date) AS last_date FROM sold GROUP BY ALL),
numbered AS (SELECT *, unnest(generate_series(0, last_date - first_date))::INT AS day_number FROM spans),
spine AS (SELECT store_id, sku_id, first_date + day_number AS date, day_number FROM numbered)
SELECT store_id, sku_id, date, day_number,
       if(loaded_at IS NULL, 0, units_sold) AS units_sold, if(loaded_at IS NULL, 0, revenue) AS revenue,
       promo_flag, price, loaded_at IS NULL AS filled
FROM spine LEFT JOIN sold USING (store_id, sku_id, date)"""

SALES_HISTORY = f"""
SELECT *, roll7_mean / (baseline + 1e-6) AS trend, (demand_next_7 > 10.5e0 * baseline)::INT AS forward_flag,
       coalesce((demand_as_coded > 10.5e0 * baseline)::INT, 0) AS as_coded_flag
FROM (
    SELECT *, (isodow(date) - 1)::INT AS dow,
           lag(units_sold, 1) OVER series AS units_lag1, lag(units_sold, 7) OVER series AS units_lag7,
           CASE WHEN count(units_sold) OVER past28 >= 14 THEN median(units_sold::DOUBLE) OVER past28 END AS baseline,
           CASE WHEN count(units_sold) OVER past7 = 7 THEN sum(units_sold) OVER past7 / 7e0 END AS roll7_mean,
           CASE WHEN count(units_sold) OVER past7 = 7 THEN stddev_samp(units_sold) OVER past7 END AS roll7_std,
           CASE WHEN count(units_sold) OVER next7 = 7 THEN sum(units_sold) OVER next7 END::BIGINT AS demand_next_7,
           CASE WHEN count(units_sold) OVER around = 7 AND day_number >= 6
                THEN sum(units_sold) OVER around END::BIGINT AS demand_as_coded
    FROM ({DAILY_SERIES})
    WINDOW series AS (PARTITION BY store_id, sku_id ORDER BY date),
           past28 AS (PARTITION BY store_id, sku_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
           past7 AS (PARTITION BY store_id, sku_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           next7 AS (PARTITION BY store_id, sku_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING),
           around AS (PARTITION BY store_id, sku_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 FOLLOWING)
)"""

ROLLING_FEATURES = f"""
SELECT store_id, sku_id, date, dow, units_lag1, units_lag7, baseline, roll7_mean, roll7_std, trend
FROM ({SALES_HISTORY})"""

SURGE_LABELS = f"""
SELECT store_id, sku_id, date, baseline, demand_next_7, forward_flag AS surge_flag FROM ({SALES_HISTORY})"""

SURGE_LABELS_AS_CODED = f"""
SELECT store_id, sku_id, date, baseline, demand_as_coded, as_coded_flag AS surge_flag,
       as_coded_flag <> forward_flag AS differs
FROM ({SALES_HISTORY})"""

ENRICHED_SALES = f"""
SELECT store_id, sku_id, date, units_sold, revenue, promo_flag, price, stock.loaded_at IS NOT NULL AS has_inventory,
       on_hand_units, incoming_units, stockouts, store_lat, store_lon, store_size, store_type, region, urban_rural,
       category, brand, unit_size, lead_time_days
FROM ({CURRENT_SALES}) sold
LEFT JOIN ({CURRENT_STOCK}) stock USING (store_id, sku_id, date)
JOIN stores USING (store_id)
JOIN skus USING (sku_id)"""

REVENUE_RECONCILIATION = f"""
SELECT sku_id, date_trunc('month', date)::DATE AS month_start, count(*) AS row_count,
       count(*) FILTER (checked) AS checked_rows,
       coalesce(sum(units_sold * price) FILTER (checked), 0) AS computed_revenue,
       coalesce(sum(revenue) FILTER (checked), 0) AS reported_revenue,
       count(*) FILTER (abs(units_sold * price - revenue) > 5e-3) AS mismatches
FROM (SELECT *, units_sold IS NOT NULL AND price IS NOT NULL AND revenue IS NOT NULL AS checked FROM ({CURRENT_SALES}))
GROUP BY ALL"""

STOCKOUT_DAYS = f"""
SELECT store_id, sku_id, count(on_hand_units) AS counted_days, count(*) FILTER (on_hand_units < 5) AS stockout_days,
       stockout_days / nullif(counted_days, 0) AS stockout_rate,
       count(*) FILTER (stockouts <> (on_hand_units < 5)::INT) AS flag_mismatches
FROM ({CURRENT_STOCK})
GROUP BY store_id, sku_id"""

DEMAND_SCENARIO = f"""
WITH phased AS (SELECT *, ((date - DATE '2025-01-01') % 7 + 7) % 7 AS phase FROM ({CURRENT_SALES})),
cycled AS (SELECT *, trunc(units_sold * (1 + 2e-1 * sin(2 * pi() * phase / 7)))::BIGINT AS units FROM phased)
SELECT store_id, sku_id, date, units_sold, if(units < 0, 0, units) AS seasonal_units,
       if(promo_flag, trunc(seasonal_units * 1.4e0)::BIGINT, seasonal_units) AS scenario_units
FROM cycled"""

STORE_EVENT_DISTANCES = """
SELECT store_id, events.*,
       2 * 6371 * asin(sqrt(pow(sin(radians(event_lat - store_lat) / 2), 2)
           + cos(radians(store_lat)) * cos(radians(event_lat)) * pow(sin(radians(event_lon - store_lon) / 2), 2)
       )) AS distance_km
FROM stores, (SELECT DISTINCT * FROM disasters) events"""

STORE_ALERT_FEATURES = f"""
WITH period AS (SELECT min(date) AS first_date, max(date) AS last_date FROM daily_sales),
days AS (
    SELECT store_id, first_date + unnest(generate_series(0, last_date - first_date))::INT AS date FROM stores, period
)
SELECT days.store_id, date, if(count(event_id) = 0, 9999, min(distance_km)) AS min_disaster_dist,
       coalesce(max(severity) FILTER (date - alert_time <= 7 AND distance_km < 500), 0)::DOUBLE AS active_severity
FROM days LEFT JOIN ({STORE_EVENT_DISTANCES}) pairs ON days.store_id = pairs.store_id AND alert_time <= date
GROUP BY ALL"""

ISSUED_ALERTS = f"""
SELECT days.store_id, date, event_id, distance_km, (date - alert_time)::INT AS age_days, severity
FROM (SELECT DISTINCT store_id, date FROM daily_sales JOIN stores USING (store_id)) days
LEFT JOIN ({STORE_EVENT_DISTANCES}) pairs ON days.store_id = pairs.store_id AND alert_time <= date"""

EXPOSED_SALES = f"""
SELECT *
FROM ({CURRENT_SALES}) sold JOIN skus USING (sku_id) JOIN ({STORE_EVENT_DISTANCES}) pairs USING (store_id)
WHERE distance_km < 400 AND date BETWEEN event_start_date AND event_end_date
  AND category IN ('water', 'battery', 'medicine')"""

EVENT_EXPOSURE = f"SELECT store_id, sku_id, date, event_id, distance_km, units_sold FROM ({EXPOSED_SALES})"

EVENT_UPLIFT = f"""
WITH uplifts AS (
    SELECT store_id, sku_id, date,
           list(if(severity BETWEEN 1 AND 5, 2 + 0.375e0 * (severity - 1), 2) ORDER BY event_id) AS factors
    FROM ({EXPOSED_SALES}) GROUP BY ALL
)
SELECT store_id, sku_id, date, units_sold, coalesce(len(factors), 0)::INT AS event_count,
       list_reduce([units_sold::DOUBLE] || coalesce(factors, []), lambda units, factor: trunc(units * factor))::BIGINT
           AS scenario_units
FROM ({CURRENT_SALES}) sold LEFT JOIN uplifts USING (store_id, sku_id, date)
WHERE store_id IN (SELECT store_id FROM stores) AND sku_id IN (SELECT sku_id FROM skus)"""

EVENT_DEMAND_LIFT = f"""
SELECT event_id, category, count(DISTINCT exposed.store_id) AS store_count, count(*) AS row_count,
       sum(units_sold)::BIGINT AS units, sum(baseline) AS normal_units, units / nullif(normal_units, 0) AS lift
FROM ({EXPOSED_SALES}) exposed JOIN ({SURGE_LABELS}) normal
  ON exposed.store_id = normal.store_id AND exposed.sku_id = normal.sku_id AND event_start_date = normal.date
WHERE units_sold IS NOT NULL AND baseline IS NOT NULL
GROUP BY event_id, category"""

FEATURE_DAYS = f"""
SELECT *, on_hand_units / (roll7_mean + 1e-6) AS stock_cover_days
FROM ({SALES_HISTORY}) history
LEFT JOIN ({CURRENT_STOCK}) stock USING (store_id, sku_id, date)
JOIN ({STORE_ALERT_FEATURES}) alerts USING (store_id, date)
JOIN stores USING (store_id)
JOIN skus USING (sku_id)"""

SURGE_FEATURES = f"""
SELECT store_id, sku_id, date, dow, units_lag1, units_lag7, roll7_mean, roll7_std, trend, promo_flag, price,
       on_hand_units, incoming_units, stockouts, stock_cover_days, store_size, lead_time_days, unit_size,
       min_disaster_dist, active_severity, store_type, region, urban_rural, category, brand, forward_flag AS surge_flag
FROM ({FEATURE_DAYS})
WHERE forward_flag IS NOT NULL AND baseline IS NOT NULL AND roll7_mean IS NOT NULL"""

STOCK_AT_RISK = f"""
SELECT store_id, sku_id, date, active_severity, on_hand_units, incoming_units, stock_cover_days, lead_time_days
FROM ({FEATURE_DAYS})
WHERE category IN ('water', 'battery', 'medicine') AND active_severity > 0 AND stock_cover_days < lead_time_days"""

SURGE_RATES = f"""
SELECT coalesce(region, 'unknown') AS region, coalesce(category, 'unknown') AS category,
       active_severity::INT AS active_severity, count(*) AS row_count,
       count(DISTINCT (store_id, sku_id)) AS series_count, sum(surge_flag)::BIGINT AS surges,
       avg(surge_flag) AS surge_rate
FROM ({SURGE_FEATURES})
GROUP BY 1, 2, 3"""

SURGE_EPISODES = f"""
WITH episodes AS (
    SELECT store_id, sku_id, min(date) AS first_date, max(date) AS last_date, max(demand_next_7) AS peak_demand
    FROM (
        SELECT *, count(*) FILTER (surge_flag IS DISTINCT FROM 1)
                  OVER (PARTITION BY store_id, sku_id ORDER BY date) AS gaps
        FROM ({SURGE_LABELS})
    ) WHERE surge_flag = 1 GROUP BY store_id, sku_id, gaps
), stocked AS (
    SELECT e.*, count(on_hand_units) AS counted_days, count(*) FILTER (on_hand_units < 5) AS stockout_days
    FROM episodes e LEFT JOIN ({CURRENT_STOCK}) s
      ON (e.store_id, e.sku_id) = (s.store_id, s.sku_id) AND date BETWEEN first_date + 1 AND last_date + 7
    GROUP BY ALL
)
SELECT e.*, event_id, distance_km
FROM stocked e LEFT JOIN ({STORE_EVENT_DISTANCES}) d
  ON e.store_id = d.store_id AND distance_km < 400 AND event_start_date <= event_end_date
 AND event_start_date <= last_date + 7 AND event_end_date >= first_date + 1
QUALIFY row_number() OVER (PARTITION BY e.store_id, sku_id, first_date ORDER BY distance_km, event_id) = 1"""

LEAKED_INPUTS = f"""
WITH days AS MATERIALIZED ({SALES_HISTORY}), pairs AS (
    SELECT today.store_id, today.sku_id, today.date, today.trend, today.date - earlier.date AS back,
           earlier.units_sold AS final_units,
           if(count(loaded_at) = 0, 0, first(loads.units_sold ORDER BY loaded_at DESC)) AS known
    FROM days today
    JOIN days earlier ON today.store_id = earlier.store_id AND today.sku_id = earlier.sku_id
                     AND today.date - earlier.date BETWEEN 1 AND 28
    LEFT JOIN daily_sales loads ON loads.store_id = earlier.store_id AND loads.sku_id = earlier.sku_id
                               AND loads.date = earlier.date AND loaded_at::DATE <= today.date
    GROUP BY ALL
), inputs AS (
    SELECT store_id, sku_id, date, (count(*) FILTER (known IS DISTINCT FROM final_units))::INT AS revised_days,
           CASE WHEN count(known) >= 14 THEN median(known::DOUBLE) END AS known_baseline,
           CASE WHEN count(known) FILTER (back <= 7) = 7 THEN avg(known) FILTER (back <= 7) END AS known_mean, trend
    FROM pairs GROUP BY ALL
)
SELECT * EXCLUDE (trend), known_mean / (known_baseline + 1e-6) AS known_trend, trend AS final_trend
FROM inputs WHERE revised_days > 0"""
