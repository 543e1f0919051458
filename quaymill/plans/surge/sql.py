"""Reference DuckDB SQL for the surge queries that do not need a trained model."""

from quaymill.operators.retail.features import CATEGORICAL_FEATURES
from quaymill.plans.retail.sql import SURGE_FEATURES

SPLIT_FEATURES = f"""
WITH features AS MATERIALIZED ({SURGE_FEATURES}),
split AS (SELECT DATE '1970-01-01' + floor(quantile_cont(date - DATE '1970-01-01', 0.75))::INT AS cutoff FROM features)
SELECT *, if(date <= cutoff, 'train', 'test') AS split_name FROM features, split"""

SPLIT_SUMMARY = f"""
SELECT split_name, surge_flag, cutoff, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS class_share,
       min(date) AS first_date, max(date) AS last_date
FROM ({SPLIT_FEATURES})
GROUP BY split_name, surge_flag, cutoff"""

_CATEGORY_VALUE_LISTS = ", ".join(
    f"list_sort(list_distinct(list({name}))) AS {name}_values"
    for name in CATEGORICAL_FEATURES
)
_CATEGORY_CODES = ", ".join(
    f"coalesce(list_position({name}_values, {name}) - 1, len({name}_values))::INT AS {name}_code"
    for name in CATEGORICAL_FEATURES
)

TRAINING_MATRIX = f"""
WITH sides AS MATERIALIZED ({SPLIT_FEATURES}),
training AS (
    SELECT {_CATEGORY_VALUE_LISTS}, count(*) AS total, sum(surge_flag) AS surges, count(DISTINCT surge_flag) AS classes
    FROM sides WHERE split_name = 'train'
)
SELECT store_id, sku_id, date, split_name, surge_flag, {_CATEGORY_CODES},
       CASE WHEN split_name = 'train' THEN total / (classes * if(surge_flag = 1, surges, total - surges)) END AS weight
FROM sides, training"""

HEURISTIC_SCORES = f"""
SELECT date, (active_severity + least(greatest(trend, 0), 5)) / 10 AS score, surge_flag AS label
FROM ({SURGE_FEATURES})"""

CURVE_POINTS = f"""
SELECT *, row_number() OVER from_top AS point_no,
       (sum(tied_positives) OVER from_top)::BIGINT AS true_positives,
       (sum(tied_negatives) OVER from_top)::BIGINT AS false_positives,
       (sum(tied_positives) OVER ())::BIGINT AS positives, (sum(tied_negatives) OVER ())::BIGINT AS negatives
FROM (
    SELECT score AS threshold, sum(label) AS tied_positives, sum(1 - label) AS tied_negatives
    FROM ({HEURISTIC_SCORES}) GROUP BY score
)
WINDOW from_top AS (ORDER BY threshold DESC)"""

RANKING_METRICS = f"""
SELECT coalesce(max(positives), 0) AS positives, coalesce(max(negatives), 0) AS negatives,
       sum(tied_positives * (negatives - false_positives + tied_negatives / 2))
           / nullif(max(positives) * max(negatives), 0) AS roc_auc,
       sum(tied_positives * true_positives / (true_positives + false_positives))
           / nullif(max(positives), 0) AS average_precision
FROM ({CURVE_POINTS})"""

THRESHOLD_CURVE = f"""
SELECT point_no, threshold, true_positives, false_positives,
       true_positives / (true_positives + false_positives) AS precision_score,
       if(positives = 0, 0, true_positives / positives) AS recall_score,
       if(negatives = 0, 0, false_positives / negatives) AS false_positive_rate
FROM ({CURVE_POINTS})"""

MIN_COST_THRESHOLDS = f"""
SELECT miss_cost, threshold, positives - true_positives AS misses, false_positives AS false_alarms,
       miss_cost * misses + false_alarms AS cost
FROM ({CURVE_POINTS}), (SELECT unnest([2, 5, 10, 20, 50]) AS miss_cost)
QUALIFY row_number() OVER (PARTITION BY miss_cost ORDER BY cost, threshold) = 1"""

CLASSIFICATION_REPORT = f"""
WITH calls AS MATERIALIZED (SELECT label, (score >= 0.5)::INT AS predicted FROM ({HEURISTIC_SCORES})),
counted AS (
    SELECT class, count(*) FILTER (label = class AND predicted = class) AS hits,
           count(*) FILTER (predicted = class) AS calls, count(*) FILTER (label = class) AS support
    FROM (VALUES (0), (1)) classes(class) LEFT JOIN calls ON true GROUP BY class
), measured AS (
    SELECT *, if(calls = 0, 0, hits / calls) AS p, if(support = 0, 0, hits / support) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, greatest(sum(support) OVER (), 1) AS total
    FROM counted
)
SELECT class::VARCHAR AS line, p AS precision_score, r AS recall_score, f AS f1_score, support FROM measured
UNION ALL
SELECT 'accuracy', sum(hits / total), sum(hits / total), sum(hits / total), sum(support)::BIGINT FROM measured
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM measured
UNION ALL
SELECT 'weighted avg', sum(p * support / total), sum(r * support / total), sum(f * support / total),
       sum(support)::BIGINT
FROM measured"""
