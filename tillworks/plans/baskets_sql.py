"""Brute-force DuckDB reference queries for the basket analysis jobs."""

from tillworks.plans.common_sql import MERCHANDISE_CTE

_ITEMS_CTE = f"""{MERCHANDISE_CTE},
basket_items AS (
    SELECT DISTINCT basket_id, unnest(['category', 'department']) AS item_level,
           unnest([product_category, department]) AS item
    FROM merchandise
),
multi AS (
    SELECT * FROM basket_items WHERE item IS NOT NULL QUALIFY count(*) OVER (PARTITION BY item_level, basket_id) >= 2
),
supports AS (
    SELECT item_level, item, count(*) AS baskets, any_value(n) AS n,
           row_number() OVER (PARTITION BY item_level ORDER BY count(*) DESC, item)::INT AS support_rank
    FROM multi JOIN (SELECT item_level, count(DISTINCT basket_id) AS n FROM multi GROUP BY ALL) USING (item_level)
    GROUP BY item_level, item
)"""

_FREQUENT_CTE = f"""{MERCHANDISE_CTE},
contents AS (SELECT DISTINCT basket_id, product_id FROM merchandise),
frequent AS (
    SELECT product_id, count(*) AS baskets, row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS basket_rank
    FROM contents GROUP BY product_id HAVING count(*) >= 100
)"""

BASKET_ANALYSIS_REPORT = f"""
WITH {_ITEMS_CTE},
held AS (
    SELECT * FROM multi JOIN supports USING (item_level, item)
    WHERE 100 * baskets >= n * IF(item_level = 'category', 5, 10)
),
rules AS (
    SELECT a.item_level, a.item AS antecedent, b.item AS consequent, count(*) AS baskets,
           count(*) / any_value(a.n) AS support, count(*) / any_value(a.baskets) AS confidence,
           count(*) * any_value(a.n) / any_value(a.baskets * b.baskets) AS lift
    FROM held a JOIN held b ON a.item_level = b.item_level AND a.basket_id = b.basket_id AND a.item <> b.item
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY item_level ORDER BY support DESC, antecedent, consequent)::INT AS support_rank,
       row_number() OVER (PARTITION BY item_level ORDER BY lift DESC, antecedent, consequent)::INT AS lift_rank
FROM rules"""

BASKET_SUMMARY = """
SELECT basket_id, sum(sales_value::DECIMAL(18, 2))::DOUBLE AS value, sum(quantity)::BIGINT AS quantity,
       count(DISTINCT product_id) AS products
FROM transaction_lines GROUP BY basket_id"""

BASKET_BREADTH = f"""
WITH {_ITEMS_CTE},
breadths AS (
    SELECT item_level, count(item)::INT AS breadth FROM basket_items GROUP BY item_level, basket_id
    HAVING item_level = 'category' OR count(item) > 0
)
SELECT item_level, breadth, count(*) AS baskets, 100 * count(*) / sum(count(*)) OVER level AS pct,
       100 * sum(count(*)) OVER (level ORDER BY breadth DESC) / sum(count(*)) OVER level AS pct_at_least,
       sum(sum(breadth)) OVER level / sum(count(*)) OVER level AS mean_breadth
FROM breadths GROUP BY item_level, breadth WINDOW level AS (PARTITION BY item_level)"""

ITEM_SUPPORT = f"""
WITH {_ITEMS_CTE} SELECT item_level, item, baskets, 100 * baskets / n AS support_pct, support_rank FROM supports"""

FREQUENT_PRODUCTS = f"""
WITH {_FREQUENT_CTE}
SELECT frequent.*, product_category, department, brand FROM frequent LEFT JOIN products USING (product_id)"""

TOP_PRODUCT_PAIRS = f"""
WITH {_FREQUENT_CTE},
held AS (
    SELECT * FROM contents JOIN frequent USING (product_id) LEFT JOIN products USING (product_id)
    WHERE basket_rank <= 50
)
SELECT a.product_id AS product_1, b.product_id AS product_2, a.product_category AS category_1,
       b.product_category AS category_2, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT basket_id) FROM held) AS support,
       count(*) / any_value(a.baskets) AS confidence_1_to_2, count(*) / any_value(b.baskets) AS confidence_2_to_1
FROM held a JOIN held b ON a.basket_id = b.basket_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 10"""

DEPARTMENT_PAIRS = f"""
WITH {_ITEMS_CTE},
held AS (
    SELECT * FROM multi JOIN supports USING (item_level, item) WHERE item_level = 'department' AND support_rank <= 8
)
SELECT a.item AS department_1, b.item AS department_2, count(*) AS baskets, 100 * count(*) / any_value(a.n) AS pct,
       row_number() OVER (ORDER BY count(*) DESC, a.item, b.item)::INT AS pair_rank,
       IF('GROCERY' IN (a.item, b.item), 100 * count(*) / (SELECT count(*) FROM held WHERE item = 'GROCERY'), NULL)
           AS grocery_affinity_pct
FROM held a JOIN held b ON a.basket_id = b.basket_id AND a.item < b.item GROUP BY a.item, b.item"""

PRODUCT_ASSOCIATION_RULES = f"""
WITH {_FREQUENT_CTE},
held AS (SELECT * FROM contents JOIN frequent USING (product_id)),
pairs AS (
    SELECT one.product_id AS product_1, two.product_id AS product_2, count(*) AS c,
           any_value(one.baskets)::HUGEINT AS a, any_value(two.baskets)::HUGEINT AS b,
           (SELECT count(DISTINCT basket_id) FROM contents)::HUGEINT AS n
    FROM held one JOIN held two ON one.basket_id = two.basket_id AND one.product_id < two.product_id
    GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT product_1, product_2, c AS baskets, c / n AS support, c / a AS confidence_1_to_2, c / b AS confidence_2_to_1,
       c * n / (a * b) AS lift, n * pow(c * n - a * b, 2) / nullif(a * b * (n - a) * (n - b), 0) AS chi_square
FROM pairs"""

FREQUENT_CATEGORY_ITEMSETS = f"""
WITH RECURSIVE {_ITEMS_CTE},
held AS (
    SELECT basket_id, item, n FROM multi JOIN supports USING (item_level, item)
    WHERE item_level = 'category' AND 100 * baskets >= n
),
grown AS (
    SELECT basket_id, [item] AS categories, n FROM held
    UNION ALL
    SELECT grown.basket_id, list_append(categories, item), grown.n
    FROM grown JOIN held ON held.basket_id = grown.basket_id AND item > categories[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY categories, item) >= grown.n
)
SELECT categories, len(categories)::INT AS set_size, count(*) AS baskets, count(*) / any_value(n) AS support
FROM grown GROUP BY categories"""

CATEGORY_SEQUENCES = f"""
WITH {MERCHANDISE_CTE},
bought AS (
    SELECT DISTINCT household_id, product_category AS item, day FROM merchandise WHERE product_category IS NOT NULL
),
total AS (SELECT count(DISTINCT household_id) AS n FROM bought),
common AS (
    SELECT * FROM bought QUALIFY 2 * count(DISTINCT household_id) OVER (PARTITION BY item) >= (SELECT n FROM total)
),
spans AS (SELECT household_id, item, min(day) AS first_day, max(day) AS last_day FROM common GROUP BY ALL),
pairs AS (
    SELECT a.household_id, [a.item, b.item] AS categories, min(day) AS done
    FROM spans a JOIN common b ON a.household_id = b.household_id AND day > first_day
    GROUP BY a.household_id, a.item, b.item
    QUALIFY 2 * count(*) OVER (PARTITION BY a.item, b.item) >= (SELECT n FROM total)
),
followed AS (
    SELECT categories FROM pairs
    UNION ALL SELECT list_append(categories, item) FROM pairs JOIN spans USING (household_id) WHERE last_day > done
)
SELECT categories, len(categories)::INT AS sequence_length, count(*) AS households,
       count(*) / (SELECT n FROM total) AS support
FROM followed GROUP BY categories HAVING 2 * count(*) >= (SELECT n FROM total)"""

CATEGORY_TIME_PATTERNS = f"""
WITH {MERCHANDISE_CTE},
held AS (
    SELECT DISTINCT basket_id, product_category, min(ts) OVER (PARTITION BY basket_id) AS t
    FROM merchandise WHERE product_category IS NOT NULL
),
slotted AS (
    SELECT *, unnest(['month', 'weekday', 'time_of_day']) AS dimension,
           unnest([strftime(t, '%b'), dayname(t),
                   CASE WHEN hour(t) NOT BETWEEN 6 AND 20 THEN 'Night/Early (21-6)'
                        WHEN hour(t) < 12 THEN 'Morning (6-12)'
                        WHEN hour(t) < 17 THEN 'Afternoon (12-17)' ELSE 'Evening (17-21)' END]) AS slot
    FROM held
),
slots AS (SELECT dimension, slot, count(DISTINCT basket_id) AS slot_baskets FROM slotted GROUP BY ALL),
usual AS (SELECT product_category, count(*) / (SELECT count(DISTINCT basket_id) FROM held) AS base FROM held GROUP BY 1)
SELECT dimension, slot, product_category, baskets, slot_baskets, baskets / slot_baskets AS support,
       support / base AS time_index, support = max(support) OVER (PARTITION BY dimension, product_category) AS peak
FROM (SELECT dimension, slot, product_category, count(*) AS baskets FROM slotted GROUP BY ALL)
     JOIN slots USING (dimension, slot) JOIN usual USING (product_category)"""

PRODUCT_RECOMMENDATIONS = f"""
WITH rules AS (
    SELECT unnest([product_1, product_2]) AS because_of, unnest([product_2, product_1]) AS product_id,
           unnest([confidence_1_to_2, confidence_2_to_1]) AS confidence, lift
    FROM ({PRODUCT_ASSOCIATION_RULES})
),
best AS (
    SELECT * FROM (SELECT DISTINCT household_id, product_id AS because_of FROM transaction_lines)
         JOIN rules USING (because_of) ANTI JOIN transaction_lines USING (household_id, product_id)
    WHERE confidence >= 0.05 AND lift > 1
    QUALIFY row_number() OVER (PARTITION BY household_id, product_id ORDER BY confidence DESC, because_of) = 1
)
SELECT household_id, product_id,
       row_number() OVER (PARTITION BY household_id ORDER BY confidence DESC, product_id)::INT AS recommendation_rank,
       because_of, confidence, lift
FROM best QUALIFY recommendation_rank <= 10"""
