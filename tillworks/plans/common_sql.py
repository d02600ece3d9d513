"""Common table expressions shared by the DuckDB reference queries."""

LINES_CTE = """
lines AS (
    SELECT *, sales_value::DECIMAL(18, 2) AS sales, transaction_timestamp AS ts, transaction_timestamp::DATE AS day,
           max(transaction_timestamp) OVER () AS data_end
    FROM transaction_lines
)"""

SHOPPERS_CTE = f"""{LINES_CTE},
household_totals AS (
    SELECT household_id, max(ts) AS last_purchase,
           ((epoch_us(max(data_end)) - epoch_us(max(ts))) // 86400000000)::INT AS days_since_last_purchase,
           sum(sales)::DOUBLE AS total_spend, count(*) AS transaction_frequency, count(DISTINCT basket_id) AS baskets,
           row_number() OVER (ORDER BY md5('42:' || household_id), household_id) AS place, count(*) OVER () AS n
    FROM lines GROUP BY household_id
),
shoppers AS (
    SELECT * EXCLUDE (place, n), total_spend / baskets AS avg_basket_size,
           (days_since_last_purchase >= 21)::INT AS churn,
           CASE WHEN place <= floor(0.7::DOUBLE * n) THEN 'train'
                WHEN place <= floor(0.7::DOUBLE * n) + floor((n - floor(0.7::DOUBLE * n)) / 2) THEN 'valid'
                ELSE 'test' END AS split
    FROM household_totals
),
train AS (SELECT * FROM shoppers WHERE split = 'train')"""

LOG_FEATURES_CTE = f"""{SHOPPERS_CTE},
log_features AS (
    SELECT household_id, split, churn,
           unnest(['total_spend', 'transaction_frequency', 'avg_basket_size']) AS feature,
           ln(1 + greatest(unnest([total_spend, transaction_frequency, avg_basket_size]), 0)) AS value
    FROM shoppers
)"""

IMPUTED_LINES_CTE = """
imputed_lines AS (
    SELECT lines.*, brand, department,
           CASE WHEN p.product_id IS NOT NULL THEN coalesce(product_category, department, 'Unknown') END AS category
    FROM lines LEFT JOIN products p ON p.product_id = lines.product_id
)"""

PRODUCT_FEATURES_CTE = f"""{SHOPPERS_CTE}, {IMPUTED_LINES_CTE},
dominant AS (
    SELECT household_id, category AS dominant_category FROM imputed_lines WHERE category IS NOT NULL
    GROUP BY household_id, category
    QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY count(*) DESC, category) = 1
),
product_features AS (
    SELECT household_id,
           coalesce(sum(sales) FILTER (brand = 'Private') / nullif(sum(sales), 0), 0) AS private_label_share,
           count(DISTINCT department) AS n_departments, count(DISTINCT category) AS n_categories,
           any_value(dominant_category) AS dominant_category,
           sum((abs(retail_disc) + abs(coupon_disc) + abs(coupon_match_disc))::DECIMAL(18, 2))::DOUBLE
               / count(DISTINCT basket_id) AS avg_discount_per_trip
    FROM imputed_lines LEFT JOIN dominant USING (household_id) GROUP BY household_id
)"""

MERCHANDISE_CTE = f"""{LINES_CTE},
merchandise AS (
    SELECT * FROM lines LEFT JOIN products USING (product_id)
    WHERE product_category IS NULL OR product_category NOT IN (
        'COUPON/MISC ITEMS', 'MISCELLANEOUS', 'COUPON', 'MISC ITEMS', 'PHARMACEUTICAL', 'RX CLAIMS')
)"""

LOWER_INCOMES = "'Under 15K', '15-24K', '25-34K', '35-49K', '50-74K', '75-99K'"
TOP_INCOMES = "'100-124K', '125-149K', '150-174K', '175-199K', '200-249K', '250K+'"
COLLAPSED_INCOME = f"CASE WHEN income IN ({TOP_INCOMES}) THEN '100K+' ELSE income END"

DEMOGRAPHIC_ANSWERS_CTE = f"""{SHOPPERS_CTE},
answers AS (
    SELECT household_id, split, churn,
           unnest(['age', 'income', 'household_size', 'kids_count', 'household_comp']) AS feature,
           unnest([age, {COLLAPSED_INCOME}, household_size, kids_count, household_comp]) AS answer
    FROM shoppers JOIN demographics USING (household_id)
)"""

# Bins the integer ``value`` column of ``measured (measure, value, bins, unit)`` using exact arithmetic.
HISTOGRAMS_CTE = """
layouts AS (
    SELECT measure, any_value(bins) AS bins, any_value(unit) AS unit, min(value) AS low, max(value) AS high
    FROM measured WHERE value IS NOT NULL GROUP BY measure
),
binned AS (
    SELECT measure, count(*) AS units,
           CASE WHEN low = high THEN l.bins // 2 + 1
                ELSE least((value - low) * l.bins // (high - low) + 1, l.bins) END AS bin
    FROM measured JOIN layouts l USING (measure) WHERE value IS NOT NULL GROUP BY ALL
),
all_bins AS (
    SELECT measure, bins, unnest(range(1, bins + 1))::INT AS bin,
           IF(low = high, low / unit - 0.5, low / unit) AS start, IF(low = high, 1, (high - low) / unit) AS span
    FROM layouts
),
histograms AS (
    SELECT measure, bin, start + span * (bin - 1) / bins AS lower_edge, start + span * bin / bins AS upper_edge,
           coalesce(units, 0) AS units
    FROM all_bins LEFT JOIN binned USING (measure, bin)
)"""
