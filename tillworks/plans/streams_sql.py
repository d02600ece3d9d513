"""DuckDB reference queries that compute each streaming job's final table in a single batch over all rows."""

from tillworks.plans.common_sql import LINES_CTE, SHOPPERS_CTE

STREAM_LINE_INTAKE = """
WITH originals AS (
    SELECT *, product_id IN (SELECT product_id FROM products) AS listed
    FROM (SELECT *, count(*) AS copies FROM transaction_lines GROUP BY ALL)
)
SELECT transaction_timestamp::DATE AS sale_date, sum(copies)::BIGINT AS received, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (NOT listed) AS unlisted, count(*) FILTER (listed) AS accepted,
       coalesce(sum(sales_value::DECIMAL(18, 2)) FILTER (listed), 0)::DOUBLE AS accepted_sales
FROM originals GROUP BY sale_date"""

STREAM_DAILY_SALES = f"""
WITH {LINES_CTE}
SELECT store_id, day AS sale_date, count(*) AS lines, count(DISTINCT basket_id) AS baskets,
       sum(sales)::DOUBLE AS sales, sum(retail_disc::DECIMAL(18, 2))::DOUBLE AS retail_discounts,
       sum(coupon_disc::DECIMAL(18, 2))::DOUBLE AS coupon_discounts
FROM lines GROUP BY store_id, day"""

STREAM_SHOPPING_TRIPS = f"""
WITH {LINES_CTE}
SELECT household_id, basket_id, day AS trip_date, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS lines,
       sum(sales)::DOUBLE AS trip_value, sum(quantity)::BIGINT AS total_items,
       count(DISTINCT product_id) AS unique_products
FROM lines GROUP BY household_id, basket_id, day"""

STREAM_CHURN_EPISODES = f"""
WITH {LINES_CTE},
silences AS (
    SELECT *, lead(ts) OVER (PARTITION BY household_id ORDER BY ts) AS returned_at
    FROM (SELECT DISTINCT household_id, ts, data_end FROM lines)
)
SELECT household_id, ts AS last_purchase, ts + INTERVAL 21 DAY AS churned_at, returned_at,
       ((epoch_us(coalesce(returned_at, data_end)) - epoch_us(ts)) // 86400000000)::INT AS silent_days
FROM silences WHERE silent_days >= 21"""

STREAM_CAMPAIGN_REDEMPTIONS = """
WITH days AS (
    SELECT campaign_id, redemption_date, count(*) AS redemptions, count(*) FILTER (sent IS NULL) AS untargeted
    FROM coupon_redemptions LEFT JOIN (SELECT DISTINCT *, true AS sent FROM campaigns) USING (campaign_id, household_id)
    WHERE redemption_date IS NOT NULL GROUP BY ALL
),
running AS (
    SELECT days.*, count(*) AS running_redemptions, count(DISTINCT household_id) AS running_households
    FROM days JOIN coupon_redemptions r
         ON r.campaign_id = days.campaign_id AND r.redemption_date <= days.redemption_date
    GROUP BY ALL
)
SELECT running.*, IF(start_date IS NULL OR end_date IS NULL, NULL, redemption_date BETWEEN start_date AND end_date)
           AS in_period
FROM running LEFT JOIN campaign_descriptions USING (campaign_id)"""

MERGE_HOUSEHOLD_DELIVERY = f"""
WITH {SHOPPERS_CTE}
SELECT household_id, total_spend, transaction_frequency, baskets, avg_basket_size, last_purchase, churn FROM shoppers"""
