"""Equivalent DuckDB SQL queries for the screening jobs that have closed-form results."""

from tillworks.plans.common_sql import (
    DEMOGRAPHIC_ANSWERS_CTE,
    COLLAPSED_INCOME,
    LOG_FEATURES_CTE,
    LOWER_INCOMES,
    PRODUCT_FEATURES_CTE,
    SHOPPERS_CTE,
    TOP_INCOMES,
)

CHURN_BY_DEMOGRAPHIC_LEVEL = f"""
WITH {SHOPPERS_CTE},
counts AS (
    SELECT feature, level, count(*) FILTER (churn = 0) AS retained, count(*) FILTER (churn = 1) AS churned,
           avg(churn) AS churn_rate
    FROM (
        SELECT churn,
               unnest(['age', 'income', 'household_size', 'kids_count', 'household_comp', 'income_collapsed'])
                   AS feature,
               unnest([age, income, household_size, kids_count, household_comp, {COLLAPSED_INCOME}]) AS level
        FROM train JOIN demographics USING (household_id)
    ) WHERE level IS NOT NULL GROUP BY ALL
),
documented AS (
    SELECT feature, unnest(levels) AS level, generate_subscripts(levels, 1)::INT AS level_order
    FROM (VALUES ('income', [{LOWER_INCOMES}, {TOP_INCOMES}]),
                 ('income_collapsed', [{LOWER_INCOMES}, '100K+'])) lists (feature, levels)
)
SELECT * FROM documented LEFT JOIN counts USING (feature, level)
UNION ALL
SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY level)::INT, retained, churned, churn_rate
FROM counts WHERE feature NOT LIKE 'income%'"""

DEMOGRAPHIC_MUTUAL_INFORMATION = f"""
WITH {DEMOGRAPHIC_ANSWERS_CTE},
cells AS (
    SELECT feature, answer, count(*) AS n, n / sum(n) OVER (PARTITION BY feature) AS joint,
           sum(n) OVER (PARTITION BY feature, answer) / sum(n) OVER (PARTITION BY feature) AS of_answer,
           sum(n) OVER (PARTITION BY feature, churn) / sum(n) OVER (PARTITION BY feature) AS of_class
    FROM answers WHERE split = 'train' GROUP BY feature, answer, churn
),
scores AS (
    SELECT feature, coalesce(sum(n), 0)::BIGINT AS households, count(DISTINCT [answer]) FILTER (n > 0) AS levels,
           coalesce(sum(joint * ln(joint / (of_answer * of_class))), 0) AS score
    FROM (SELECT unnest(['age', 'income', 'household_size', 'kids_count', 'household_comp']) AS feature)
         LEFT JOIN cells USING (feature)
    GROUP BY feature
)
SELECT feature, households, levels, IF(score < 1e-12, 0, score) AS mi,
       row_number() OVER (ORDER BY round(mi, 12) DESC, feature)::INT AS mi_rank
FROM scores"""

FEATURE_HISTOGRAMS = f"""
WITH {LOG_FEATURES_CTE},
layouts AS (
    SELECT feature, count(*) AS n, max(value) - min(value) AS extent,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
           IF(extent = 0, 1, greatest(ceil(log2(n)) + 1, ceil(extent * cbrt(n) / nullif(2 * iqr, 0))))::INT AS bins,
           IF(extent = 0, min(value) - 0.5, min(value)) AS start, IF(extent = 0, 1, extent) AS span
    FROM log_features GROUP BY feature
),
edges AS (
    SELECT *, start + span * (bin - 1) / bins AS lower_edge, start + span * bin / bins AS upper_edge
    FROM (SELECT *, unnest(range(1, bins + 1))::INT AS bin FROM layouts)
)
SELECT e.feature, bin, lower_edge, upper_edge, count(*) FILTER (churn = 0) AS retained,
       count(*) FILTER (churn = 1) AS churned, count(churn) / any_value(n * span / bins) AS density
FROM edges e LEFT JOIN log_features f
     ON f.feature = e.feature AND value >= lower_edge AND value < IF(bin = bins, 'Infinity'::DOUBLE, upper_edge)
GROUP BY ALL"""

FEATURE_DENSITY_CURVES = f"""
WITH {LOG_FEATURES_CTE},
members AS (SELECT feature, value, unnest(['all', IF(churn = 1, 'churned', 'retained')]) AS cohort FROM log_features),
curves AS (
    SELECT feature, cohort, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth, min(value) - 3 * bandwidth AS low,
           max(value) + 3 * bandwidth AS high, unnest(range(1, 201))::INT AS point
    FROM members GROUP BY feature, cohort HAVING count(DISTINCT value) > 1
),
heights AS (
    SELECT feature, cohort, point, x, bandwidth,
           avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS height
    FROM (SELECT *, low + (high - low) * (point - 1) / 199 AS x FROM curves) JOIN members USING (feature, cohort)
    GROUP BY ALL
)
SELECT * EXCLUDE (height), IF(height < 1e-12, 0, height) AS density FROM heights"""

FEATURE_BOX_STATS = f"""
WITH {PRODUCT_FEATURES_CTE},
measured AS (
    SELECT churn, unnest(['n_departments', 'avg_discount_per_trip', 'campaign_count']) AS feature,
           unnest([n_departments, avg_discount_per_trip, coalesce(exposures, 0)]) AS value
    FROM train JOIN product_features USING (household_id)
         LEFT JOIN (SELECT household_id, count(*) AS exposures FROM campaigns GROUP BY ALL) USING (household_id)
),
marked AS (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, quantile_cont(value, 0.75) OVER box AS q3,
           value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM measured WINDOW box AS (PARTITION BY feature, churn)
)
SELECT feature, churn, count(*) AS households, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
       any_value(q1) AS q1, median(value) AS median, any_value(q3) AS q3, max(value) AS maximum,
       min(value) FILTER (inside) AS low_whisker, max(value) FILTER (inside) AS high_whisker,
       count(*) FILTER (NOT inside) AS outliers
FROM marked GROUP BY feature, churn"""

CHURN_BY_CAMPAIGN = f"""
WITH {SHOPPERS_CTE}
SELECT campaign_id, count(*) AS exposures, count(churn) AS train_exposures,
       count(*) FILTER (churn = 1) AS churned_exposures, churned_exposures / nullif(train_exposures, 0) AS churn_rate,
       row_number() OVER (ORDER BY churn_rate DESC NULLS LAST, campaign_id)::INT AS churn_rank
FROM campaigns LEFT JOIN train USING (household_id) GROUP BY campaign_id"""

CHURN_BY_EXPOSURE = f"""
WITH {SHOPPERS_CTE}
SELECT comparison, cohort, count(*) AS households, sum(churn)::BIGINT AS churned, avg(churn) AS churn_rate
FROM (
    SELECT churn, 'campaign' AS comparison,
           IF(household_id IN (SELECT household_id FROM campaigns), 'Exposed', 'Not Exposed') AS cohort
    FROM train
    UNION ALL
    SELECT churn, 'coupon',
           IF(household_id IN (SELECT household_id FROM coupon_redemptions), 'Redeemer', 'Non-redeemer')
    FROM train
) GROUP BY ALL"""

DOMINANT_CATEGORY_BY_CHURN = f"""
WITH {PRODUCT_FEATURES_CTE}
SELECT dominant_category, row_number() OVER (ORDER BY count(*) DESC, dominant_category)::INT AS category_rank,
       count(*) AS households, count(*) FILTER (churn = 0) AS retained, count(*) FILTER (churn = 1) AS churned
FROM train JOIN dominant USING (household_id) GROUP BY dominant_category QUALIFY category_rank <= 10"""
