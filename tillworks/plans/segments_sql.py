"""DuckDB reference queries for the segment jobs."""

from tillworks.plans.common_sql import MERCHANDISE_CTE, SHOPPERS_CTE, TOP_INCOMES

_SEGMENTS_CTE = f"""
segments AS (
    SELECT household_id,
           CASE WHEN income IN ('Under 15K', '15-24K', '25-34K') THEN 'Low Income'
                WHEN income IN ('35-49K', '50-74K', '75-99K') THEN 'Middle Income'
                WHEN income IN ({TOP_INCOMES}) THEN 'High Income' END AS income,
           CASE WHEN age IN ('19-24', '25-34') THEN 'Young Adults (19-34)'
                WHEN age IN ('35-44', '45-54') THEN 'Middle-aged (35-54)'
                WHEN age IN ('55-64', '65+') THEN 'Older Adults (55+)' END AS age,
           IF(kids_count = '0', 'No Kids', 'With Kids') AS kids
    FROM demographics
),
memberships AS (
    SELECT household_id, unnest(['income', 'age', 'kids']) AS dimension, unnest([income, age, kids]) AS segment
    FROM segments
)"""

_PURCHASES_CTE = f"""{MERCHANDISE_CTE}, {_SEGMENTS_CTE},
profiled AS (SELECT * FROM merchandise JOIN segments USING (household_id)),
bought AS (SELECT * FROM merchandise JOIN memberships USING (household_id) WHERE segment IS NOT NULL),
cells AS (
    SELECT income, age, kids, count(DISTINCT household_id) AS households,
           sum(sales) / count(DISTINCT household_id) AS mean_sales
    FROM profiled WHERE income IS NOT NULL AND age IS NOT NULL GROUP BY ALL
)"""

DEMOGRAPHIC_PRODUCT_REPORT = f"""
WITH {_PURCHASES_CTE},
sizes AS (SELECT dimension, segment, count(DISTINCT household_id) AS n FROM bought GROUP BY ALL)
SELECT dimension, segment, product_category, sum(quantity)::BIGINT AS quantity, sum(sales)::DOUBLE AS sales,
       count(DISTINCT household_id) AS buyers, n AS segment_households, 100 * buyers / n AS penetration_pct,
       row_number() OVER (PARTITION BY dimension, segment ORDER BY buyers DESC, product_category)::INT
           AS penetration_rank
FROM bought JOIN sizes USING (dimension, segment) WHERE product_category IS NOT NULL
GROUP BY dimension, segment, product_category, n"""

DEMOGRAPHIC_PROFILE = f"""
WITH {SHOPPERS_CTE}
SELECT attribute, level, count(*) AS households,
       100 * count(*) / IF(attribute = 'home_ownership', (SELECT count(home_ownership) FROM demographics),
                           (SELECT count(*) FROM demographics)) AS pct,
       row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, level)::INT AS level_rank,
       count(total_spend) AS shoppers, avg(total_spend) AS mean_spend
FROM (
    SELECT total_spend, unnest(['age', 'income', 'household_size', 'kids_count', 'home_ownership']) AS attribute,
           unnest([age, income, household_size, kids_count, home_ownership]) AS level
    FROM demographics LEFT JOIN shoppers USING (household_id)
) WHERE level IS NOT NULL GROUP BY attribute, level"""

SEGMENT_SIZES = f"""
WITH {_SEGMENTS_CTE}
SELECT dimension, coalesce(segment, 'Unknown') AS segment, count(*) AS households,
       100 * count(*) / (SELECT count(*) FROM demographics) AS pct
FROM memberships GROUP BY 1, 2"""

POPULAR_PRODUCTS_AND_CATEGORIES = f"""
WITH {_PURCHASES_CTE}
SELECT 'product' AS ranking, row_number() OVER (ORDER BY sum(sales) DESC, product_id)::INT AS place, product_id,
       product_category, department, brand, sum(quantity)::BIGINT AS quantity, sum(sales)::DOUBLE AS sales,
       count(DISTINCT household_id) AS households
FROM profiled WHERE product_category IS NOT NULL AND department IS NOT NULL AND brand IS NOT NULL
GROUP BY product_id, product_category, department, brand QUALIFY place <= 10
UNION ALL
SELECT 'category', row_number() OVER (ORDER BY count(DISTINCT household_id) DESC, product_category)::INT AS place, NULL,
       product_category, NULL, NULL, sum(quantity)::BIGINT, sum(sales)::DOUBLE, count(DISTINCT household_id)
FROM profiled WHERE product_category IS NOT NULL GROUP BY product_category QUALIFY place <= 10"""

KIDS_PENETRATION_GAP = f"""
WITH {_PURCHASES_CTE},
buyers AS (
    SELECT product_category, count(DISTINCT household_id) FILTER (kids = 'With Kids') AS a,
           count(DISTINCT household_id) FILTER (kids = 'No Kids') AS b,
           (SELECT greatest(count(DISTINCT household_id), 1) FROM profiled WHERE kids = 'With Kids') AS of_a,
           (SELECT greatest(count(DISTINCT household_id), 1) FROM profiled WHERE kids = 'No Kids') AS of_b
    FROM profiled WHERE product_category IS NOT NULL GROUP BY product_category
)
SELECT product_category, 100 * a / of_a AS with_kids_pct, 100 * b / of_b AS no_kids_pct,
       with_kids_pct - no_kids_pct AS gap,
       row_number() OVER (ORDER BY a * of_b - b * of_a DESC, product_category)::INT AS gap_rank,
       gap_rank <= 10 OR gap_rank > count(*) OVER () - 10 AS extreme
FROM buyers"""

SEGMENT_SPENDING = f"""
WITH {_PURCHASES_CTE},
per_household AS (
    SELECT dimension, segment, household_id, sum(sales)::DOUBLE AS sales, sum(quantity)::DOUBLE AS quantity
    FROM bought GROUP BY ALL
)
SELECT dimension, segment, count(*) AS households, avg(sales) AS mean_sales, median(sales) AS median_sales,
       avg(quantity) AS mean_quantity, median(quantity) AS median_quantity,
       (SELECT avg(cells.mean_sales) FROM cells WHERE segment IN (income, age, kids)) AS cell_mean_sales
FROM per_household GROUP BY dimension, segment"""

SEGMENT_CELL_SPENDING = f"WITH {_PURCHASES_CTE} SELECT * FROM cells"

DEPARTMENT_BY_SEGMENT = f"""
WITH {_PURCHASES_CTE},
overall AS (
    SELECT department, row_number() OVER (ORDER BY sum(sales) DESC, department)::INT AS overall_rank
    FROM profiled WHERE department IS NOT NULL GROUP BY department
)
SELECT dimension, segment, department, sum(sales)::DOUBLE AS sales, sum(quantity)::BIGINT AS quantity,
       count(DISTINCT household_id) AS households,
       row_number() OVER (PARTITION BY dimension, segment ORDER BY sum(sales) DESC, department)::INT AS segment_rank,
       overall_rank
FROM bought JOIN overall USING (department) GROUP BY dimension, segment, department, overall_rank"""

BRAND_SHARE_BY_SEGMENT = f"""
WITH {_PURCHASES_CTE}
SELECT dimension, segment, brand, sum(sales)::DOUBLE AS sales, count(DISTINCT household_id) AS households,
       100 * sum(sales) / nullif(sum(sum(sales)) OVER (PARTITION BY dimension, segment), 0) AS share_pct
FROM bought WHERE brand IS NOT NULL AND dimension <> 'age' GROUP BY dimension, segment, brand"""

COUPON_RESPONSE_BY_SEGMENT = f"""
WITH {_SEGMENTS_CTE},
sent AS (
    SELECT household_id, count(DISTINCT campaign_id) AS offers, count(coupon_upc) AS redemptions
    FROM (SELECT DISTINCT * FROM campaigns SEMI JOIN coupons USING (campaign_id))
         LEFT JOIN coupon_redemptions USING (household_id, campaign_id)
    GROUP BY household_id
)
SELECT dimension, segment, count(*) AS recipients, count(*) FILTER (redemptions > 0) AS redeemers,
       100 * redeemers / recipients AS response_pct, sum(redemptions) / sum(offers) AS redemptions_per_offer
FROM sent JOIN memberships USING (household_id) WHERE segment IS NOT NULL GROUP BY dimension, segment"""

BASKET_RULES_BY_SEGMENT = f"""
WITH {_PURCHASES_CTE},
held AS (
    SELECT dimension, segment, basket_id, product_category AS item FROM bought WHERE item IS NOT NULL
    GROUP BY 1, 2, 3, 4 QUALIFY count(*) OVER (PARTITION BY segment, basket_id) >= 2
),
frequent AS (
    SELECT *, count(*) OVER (PARTITION BY segment, item) AS own,
           count(DISTINCT basket_id) OVER (PARTITION BY segment) AS n
    FROM held QUALIFY 20 * own >= n
),
rules AS (
    SELECT dimension, segment, a.item AS antecedent, b.item AS consequent, count(*) AS baskets, n AS segment_baskets,
           baskets / n AS support, baskets / a.own AS confidence, baskets * n / (a.own * b.own) AS lift
    FROM frequent a JOIN frequent b USING (dimension, segment, basket_id, n) WHERE a.item <> b.item
    GROUP BY dimension, segment, a.item, b.item, n, a.own, b.own
)
SELECT *, row_number() OVER (PARTITION BY segment ORDER BY lift DESC, antecedent, consequent)::INT AS lift_rank
FROM rules"""
