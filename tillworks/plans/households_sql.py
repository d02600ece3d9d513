"""DuckDB SQL reference queries for the household jobs."""

from tillworks.plans.common_sql import (
    DEMOGRAPHIC_ANSWERS_CTE,
    COLLAPSED_INCOME,
    HISTOGRAMS_CTE,
    IMPUTED_LINES_CTE,
    LINES_CTE,
    PRODUCT_FEATURES_CTE,
    SHOPPERS_CTE,
)

_IN_RECENT_WINDOW = "ts > data_end - INTERVAL 28 DAY"
_IN_PAST_WINDOW = "ts > data_end - INTERVAL 56 DAY AND ts <= data_end - INTERVAL 28 DAY"

CHURN_LABELS = f"WITH {SHOPPERS_CTE} SELECT household_id, last_purchase, days_since_last_purchase, churn FROM shoppers"

HOUSEHOLD_SPLIT = f"WITH {SHOPPERS_CTE} SELECT household_id, split FROM shoppers"

CLASS_BALANCE = f"""
WITH {SHOPPERS_CTE}
SELECT split, churn, count(*) AS households, 100 * count(*) / sum(count(*)) OVER (PARTITION BY split) AS pct
FROM (SELECT split, churn FROM shoppers UNION ALL SELECT 'all', churn FROM shoppers) GROUP BY split, churn"""

CHURN_MODEL_MATRIX = f"""
WITH {SHOPPERS_CTE}
SELECT household_id, split, churn, total_spend, transaction_frequency, avg_basket_size,
       ln(1 + greatest(total_spend, 0)) AS log_total_spend, ln(1 + transaction_frequency) AS log_transaction_frequency,
       ln(1 + greatest(avg_basket_size, 0)) AS log_avg_basket_size
FROM shoppers"""

DEMOGRAPHIC_ENCODING = f"""
WITH {DEMOGRAPHIC_ANSWERS_CTE},
merged AS (
    SELECT household_id, feature, split,
           IF(answer IS NOT NULL AND count(*) FILTER (split = 'train') OVER (PARTITION BY feature, answer) >= 10,
              answer, 'Other') AS level
    FROM answers
)
SELECT *, (dense_rank() OVER (PARTITION BY feature ORDER BY level) - 1)::INT AS code FROM merged"""

CHURN_DATA_PREPARATION = f"""
WITH {SHOPPERS_CTE},
per_household AS (
    SELECT split, churn, transaction_frequency,
           (SELECT count(*) FROM demographics d WHERE d.household_id = s.household_id) AS profiles,
           (SELECT count(*) FROM campaigns c WHERE c.household_id = s.household_id) AS exposures,
           (SELECT count(*) FROM demographics d
            WHERE d.household_id = s.household_id AND {COLLAPSED_INCOME} = '100K+') AS top_incomes,
           (SELECT count(*) FROM transaction_lines l JOIN products USING (product_id)
            WHERE l.household_id = s.household_id AND product_category IS NULL) AS imputed
    FROM shoppers s
)
SELECT split, count(churn) AS households, count(*) FILTER (churn = 1) AS churned, 100 * avg(churn) AS churn_pct,
       coalesce(sum(transaction_frequency), 0)::BIGINT AS lines,
       coalesce(sum(profiles), 0)::BIGINT AS demographic_rows, coalesce(sum(exposures), 0)::BIGINT AS campaign_rows,
       coalesce(sum(top_incomes), 0)::BIGINT AS top_income_rows, coalesce(sum(imputed), 0)::BIGINT AS imputed_lines
FROM (SELECT unnest(['train', 'valid', 'test']) AS split) LEFT JOIN per_household USING (split) GROUP BY split"""

HOUSEHOLD_TRENDS = f"""
WITH {LINES_CTE},
recent AS (
    SELECT household_id, sum(sales)::DOUBLE AS recent_spend, count(*) AS recent_lines FROM lines
    WHERE ts >= data_end - INTERVAL 56 DAY AND ts < data_end - INTERVAL 28 DAY GROUP BY ALL
),
past AS (
    SELECT household_id, sum(sales)::DOUBLE AS past_spend, count(*) AS past_lines FROM lines
    WHERE ts >= data_end - INTERVAL 84 DAY AND ts < data_end - INTERVAL 56 DAY GROUP BY ALL
)
SELECT household_id, recent_spend, past_spend, recent_lines, past_lines,
       coalesce((recent_spend - past_spend) / nullif(past_spend, 0), 0) AS spend_trend,
       coalesce((recent_lines - past_lines) / past_lines, 0) AS visit_trend
FROM recent FULL JOIN past USING (household_id)"""

HOUSEHOLD_PRODUCT_FEATURES = f"""
WITH {PRODUCT_FEATURES_CTE}
SELECT product_features.*, churn FROM product_features JOIN shoppers USING (household_id)"""

CATEGORY_VARIETY_HISTOGRAM = f"""
WITH {PRODUCT_FEATURES_CTE},
measured AS (
    SELECT '' AS measure, n_categories AS value, 30 AS bins, 1 AS unit
    FROM product_features JOIN train USING (household_id)
), {HISTOGRAMS_CTE}
SELECT * EXCLUDE (measure) FROM histograms"""

HOUSEHOLD_MARKETING_FEATURES = """
WITH offers AS (
    SELECT household_id, campaign_id, count(DISTINCT coupon_upc) AS n,
           IF(any_value(campaign_type) = 'Type A', least(n, 16), n) AS offered
    FROM campaigns LEFT JOIN (SELECT DISTINCT campaign_id, coupon_upc FROM coupons) USING (campaign_id)
         LEFT JOIN campaign_descriptions USING (campaign_id)
    GROUP BY household_id, campaign_id
),
sent AS (SELECT household_id, count(*) AS campaigns, sum(offered)::BIGINT AS received FROM offers GROUP BY ALL),
used AS (SELECT household_id, count(*) AS n, max(redemption_date) AS latest FROM coupon_redemptions GROUP BY ALL)
SELECT household_id, coalesce(campaigns, 0) AS n_campaigns_targeted, (campaigns IS NOT NULL)::INT AS was_targeted,
       coalesce(received, 0) AS coupons_received, coalesce(n, 0) AS redemptions,
       coalesce(n, 0) / nullif(received, 0) AS redemption_rate,
       ((SELECT max(transaction_timestamp)::DATE FROM transaction_lines) - latest)::INT AS days_since_last_redemption
FROM (SELECT DISTINCT household_id FROM transaction_lines)
     LEFT JOIN sent USING (household_id) LEFT JOIN used USING (household_id)"""

HOUSEHOLD_RFM_PROFILE = f"""
WITH {LINES_CTE}
SELECT household_id, (max(day) - list(DISTINCT day ORDER BY day DESC)[2])::INT AS last_gap_days,
       count(DISTINCT basket_id) FILTER ({_IN_RECENT_WINDOW}) AS recent_baskets,
       count(DISTINCT basket_id) FILTER ({_IN_PAST_WINDOW}) AS previous_baskets,
       sum(sales)::DOUBLE AS total_spend, total_spend / count(DISTINCT basket_id) AS avg_order_value,
       total_spend / count(DISTINCT date_trunc('week', day)) AS weekly_spend,
       total_spend / count(DISTINCT date_trunc('month', day)) AS monthly_spend
FROM lines GROUP BY household_id"""

MOVING_AVERAGE_SPEND = f"""
WITH {LINES_CTE},
weeks AS (
    SELECT household_id,
           unnest(generate_series(date_trunc('week', min(ts)), max(data_end), INTERVAL 7 DAY))::DATE AS week_start
    FROM lines GROUP BY household_id
),
spent AS (SELECT household_id, date_trunc('week', ts)::DATE AS week_start, sum(sales) AS amount FROM lines GROUP BY ALL)
SELECT household_id, week_start, coalesce(amount, 0)::DOUBLE AS spend,
       sum(coalesce(amount, 0)) OVER (PARTITION BY household_id ORDER BY week_start ROWS 3 PRECEDING) / 4
           AS moving_average
FROM weeks LEFT JOIN spent USING (household_id, week_start)"""

CHURN_SIGNALS = f"""
WITH {LINES_CTE},
windows AS (
    SELECT household_id, count(DISTINCT basket_id) FILTER ({_IN_RECENT_WINDOW}) AS recent_visits,
           count(DISTINCT basket_id) FILTER ({_IN_PAST_WINDOW}) AS past_visits,
           coalesce(sum(sales) FILTER ({_IN_RECENT_WINDOW}), 0) AS recent, coalesce(sum(sales) FILTER ({_IN_PAST_WINDOW}), 0) AS past
    FROM lines WHERE ts > data_end - INTERVAL 56 DAY GROUP BY household_id
)
SELECT household_id, recent_visits, past_visits, recent::DOUBLE AS recent_spend, past::DOUBLE AS past_spend,
       (recent_visits - past_visits) / nullif(past_visits, 0) AS visit_change,
       CASE WHEN recent_visits BETWEEN 1 AND past_visits - 1 AND recent * past_visits >= past * recent_visits
                THEN 'weak'
            WHEN recent_visits < past_visits AND recent < past THEN 'strong'
            ELSE 'none' END AS signal
FROM windows"""

PROMOTION_RELIANCE = f"""
WITH {SHOPPERS_CTE},
promoted AS (
    SELECT household_id, count(*) AS n
    FROM transaction_lines SEMI JOIN promotions USING (product_id, store_id, week) GROUP BY ALL
),
shares AS (
    SELECT household_id, transaction_frequency AS lines, coalesce(n, 0) AS promoted_lines,
           coalesce(n, 0) / transaction_frequency AS reliance, churn
    FROM shoppers LEFT JOIN promoted USING (household_id)
)
SELECT *, (SELECT nullif(corr(reliance, churn), 'NaN'::DOUBLE) FROM shares) AS churn_correlation FROM shares"""

CATEGORY_DEPENDENCY = f"""
WITH {LINES_CTE}, {IMPUTED_LINES_CTE},
spend AS (
    SELECT household_id, category, sum(sales) AS amount, sum(sum(sales)) OVER (PARTITION BY household_id) AS total,
           coalesce(sum(sales) FILTER ({_IN_RECENT_WINDOW}), 0)::DOUBLE AS recent_spend,
           coalesce(sum(sales) FILTER ({_IN_PAST_WINDOW}), 0)::DOUBLE AS past_spend
    FROM imputed_lines GROUP BY household_id, category
)
SELECT household_id, category AS top_category, IF(total > 0, amount / total, NULL) AS top_share, recent_spend,
       past_spend, IF(past_spend > 0, (past_spend - recent_spend) / past_spend, NULL) AS spend_drop
FROM spend WHERE category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY amount DESC, category) = 1"""

POINT_IN_TIME_FEATURES = f"""
WITH {LINES_CTE},
cut AS (SELECT max(ts) - INTERVAL 21 DAY AS c FROM lines),
known AS (
    SELECT *, (epoch_us(c) - epoch_us(ts)) // 86400000000 AS ago
    FROM lines LEFT JOIN products USING (product_id)
         LEFT JOIN (SELECT DISTINCT product_id, store_id, week, 1 AS placed FROM promotions)
         USING (product_id, store_id, week), cut
    WHERE ts <= c
),
purchases AS (
    SELECT household_id, min(ago)::INT AS recency_days, count(DISTINCT basket_id) AS baskets,
           sum(sales)::DOUBLE AS spend, count(DISTINCT basket_id) FILTER (ago < 28) AS recent_baskets,
           sum(IF(ago < 28, sales, 0))::DOUBLE AS recent_spend,
           count(DISTINCT basket_id) FILTER (ago // 28 = 1) AS past_baskets,
           sum(IF(ago // 28 = 1, sales, 0))::DOUBLE AS past_spend, count(DISTINCT product_category) AS categories,
           coalesce(max(on_category) FILTER (product_category IS NOT NULL), 0)::DOUBLE AS top_category_spend,
           count(placed) / count(*) AS promoted_share
    FROM (SELECT *, sum(sales) OVER (PARTITION BY household_id, product_category) AS on_category FROM known)
    GROUP BY household_id
),
sent AS (
    SELECT household_id, count(DISTINCT campaign_id) AS sent
    FROM campaigns JOIN campaign_descriptions USING (campaign_id), cut WHERE start_date < c::DATE GROUP BY ALL
),
redeemed AS (
    SELECT household_id, count(*) AS used, min(c::DATE - redemption_date)::INT AS days_since_redemption
    FROM coupon_redemptions, cut WHERE redemption_date < c::DATE GROUP BY ALL
)
SELECT purchases.*, coalesce(sent, 0) AS campaigns, coalesce(used, 0) AS redemptions, days_since_redemption,
       age, income, household_size,
       (household_id NOT IN (SELECT household_id FROM lines, cut WHERE ts > c))::INT AS churn
FROM purchases LEFT JOIN sent USING (household_id) LEFT JOIN redeemed USING (household_id)
     LEFT JOIN demographics USING (household_id)"""
