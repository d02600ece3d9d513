"""Equivalent DuckDB SQL queries for the product jobs."""

from tillworks.plans.common_sql import LINES_CTE, MERCHANDISE_CTE, SHOPPERS_CTE

TOP_PRODUCTS_REPORT = f"""
WITH {LINES_CTE},
best AS (
    SELECT product_id, row_number() OVER (ORDER BY sum(sales) DESC, product_id)::INT AS sales_rank,
           sum(sales) AS amount, count(*) AS lines
    FROM lines GROUP BY product_id QUALIFY sales_rank <= 10
),
described AS (SELECT * FROM best LEFT JOIN products USING (product_id)),
departments AS (
    SELECT department, sum(amount)::DOUBLE AS department_sales, count(*) AS department_products,
           sum(lines)::BIGINT AS department_lines
    FROM described GROUP BY department
)
SELECT product_id, sales_rank, amount::DOUBLE AS total_sales, lines, amount / lines AS avg_line_value, department,
       brand, product_category, product_type,
       IF(length(product_type) > 20, left(product_type, 20) || '...', product_type) AS type_label,
       department_sales, department_products, department_lines
FROM described LEFT JOIN departments USING (department)"""

PRODUCT_TYPE_SALES = f"""
WITH {LINES_CTE}
SELECT product_type, product_category, department,
       row_number() OVER (ORDER BY sum(sales) DESC, product_type, product_category, department)::INT AS sales_rank,
       sum(sales)::DOUBLE AS total_sales, count(DISTINCT product_id) AS unique_products,
       count(DISTINCT household_id) AS unique_households
FROM lines JOIN products USING (product_id)
WHERE product_type IS NOT NULL AND product_category IS NOT NULL AND department IS NOT NULL
GROUP BY product_type, product_category, department QUALIFY sales_rank <= 15"""

DEPARTMENT_BRAND_SPEND = f"""
WITH {SHOPPERS_CTE}
SELECT attribute, level, sum(amount)::DOUBLE AS sales,
       row_number() OVER (PARTITION BY attribute ORDER BY sum(amount) DESC, level)::INT AS sales_rank,
       100 * sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY attribute), 0) AS share_pct
FROM (
    SELECT sales AS amount, unnest(['department', 'brand']) AS attribute, unnest([department, brand]) AS level
    FROM lines JOIN train USING (household_id) JOIN products USING (product_id)
) WHERE level IS NOT NULL GROUP BY attribute, level QUALIFY attribute = 'brand' OR sales_rank <= 15"""

CATALOG_MIX = """
SELECT attribute, level, count(*) AS products, 100 * count(*) / (SELECT count(*) FROM products) AS pct,
       row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, level)::INT AS level_rank,
       count(*) < 100 AS rare, 100 * avg((count(*) < 100)::INT) OVER (PARTITION BY attribute) AS rare_levels_pct
FROM (
    SELECT unnest(['department', 'brand', 'product_category']) AS attribute,
           unnest([department, brand, product_category]) AS level
    FROM products
) WHERE level IS NOT NULL GROUP BY attribute, level"""

PRODUCT_MISSINGNESS = """
SELECT IF(grouping(p.department) = 1, 'all', 'department') AS scope, coalesce(p.department, 'ALL') AS department,
       count(*) AS products, avg((package_size IS NULL)::INT) AS package_size_missing_rate,
       avg((product_category IS NULL)::INT) AS category_missing_rate,
       count(*) FILTER (product_category IS NULL AND product_type IS NULL) AS both_missing,
       count(product_type) FILTER (product_category IS NULL) AS only_category_missing,
       count(product_category) FILTER (product_type IS NULL) AS only_type_missing,
       count(product_category || product_type) AS neither_missing
FROM products p GROUP BY ROLLUP (p.department) HAVING p.department IS NOT NULL OR grouping(p.department) = 1"""

PRICE_ELASTICITY = f"""
WITH {LINES_CTE},
weekly AS (
    SELECT product_id, sum(quantity) AS volume, (100 * sum(sales))::HUGEINT AS cents, cents / volume / 100 AS price
    FROM lines WHERE quantity > 0 AND sales > 0 GROUP BY product_id, week
),
moving AS (
    SELECT product_id FROM weekly a JOIN weekly b USING (product_id)
    WHERE 100 * a.cents * b.volume > 101 * b.cents * a.volume
),
slopes AS (
    SELECT product_id, count(*) AS weeks, avg(price) AS mean_price, regr_slope(ln(volume), ln(price)) AS slope
    FROM weekly SEMI JOIN moving USING (product_id) GROUP BY product_id HAVING count(*) >= 10
)
SELECT product_id, weeks, mean_price, IF(abs(slope) < 1e-9, 0, slope) AS elasticity FROM slopes"""

SEASONAL_TOP_PRODUCTS = f"""
WITH {LINES_CTE},
best AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY sales DESC, product_id)::INT AS sales_rank
    FROM (
        SELECT date_trunc('month', day)::DATE AS month, product_id, sum(sales)::DOUBLE AS sales FROM lines GROUP BY ALL
    ) QUALIFY sales_rank <= 10
)
SELECT best.*, earlier.sales_rank AS previous_rank
FROM best LEFT JOIN best earlier
     ON earlier.product_id = best.product_id AND earlier.month + INTERVAL 1 MONTH = best.month"""

BRAND_SWITCHING = f"""
WITH {MERCHANDISE_CTE},
purchases AS (
    SELECT household_id, product_category, day, avg((brand = 'Private')::INT) > 0.5 AS own FROM merchandise
    WHERE brand IN ('National', 'Private') GROUP BY ALL
)
SELECT a.product_category, count(*) FILTER (NOT a.own) AS after_national,
       count(*) FILTER (a.own < b.own) AS to_private, count(*) FILTER (a.own) AS after_private,
       count(*) FILTER (a.own > b.own) AS to_national, 100 * to_private / nullif(after_national, 0) AS to_private_pct,
       100 * to_national / nullif(after_private, 0) AS to_national_pct
FROM purchases a ASOF JOIN purchases b
     ON a.household_id = b.household_id AND a.product_category = b.product_category AND a.day < b.day
GROUP BY a.product_category"""
