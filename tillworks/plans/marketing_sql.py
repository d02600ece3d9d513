"""Equivalent DuckDB SQL queries for the coupon, campaign and promotion jobs."""

from tillworks.plans.common_sql import LINES_CTE


def _divide_half_even_sql(numerator: str, denominator: str) -> str:
    """Build SQL that divides two positive integers and rounds half to even, using only integer arithmetic."""
    quotient = f"(({numerator}) // {denominator})"
    twice_remainder = f"2 * (({numerator}) % {denominator})"
    return f"({quotient} + ({twice_remainder} + {quotient} % 2 > {denominator})::INT)"


_COUPON_USAGE_CTE = """
usage AS (
    SELECT coupon_upc, count(DISTINCT product_id) AS products_covered, min(campaign_id) AS campaign_id,
           (SELECT count(*) FROM coupon_redemptions r WHERE r.coupon_upc = c.coupon_upc) AS redemptions
    FROM coupons c GROUP BY coupon_upc
)"""

_COUPON_SUCCESS_CTE = """
success AS (
    SELECT product_id, count(DISTINCT coupon_upc) AS coupons_offered,
           count(DISTINCT coupon_upc) FILTER (used) AS coupons_redeemed,
           count(DISTINCT campaign_id) AS campaigns_offered,
           count(DISTINCT campaign_id) FILTER (used) AS campaigns_redeemed,
           100 * coupons_redeemed / coupons_offered AS success_pct
    FROM (SELECT *, coupon_upc IN (SELECT coupon_upc FROM coupon_redemptions) AS used FROM coupons)
    GROUP BY product_id HAVING coupons_offered >= 3
)"""

COUPON_ANALYSIS_REPORT = f"""
WITH {_COUPON_USAGE_CTE}
SELECT *, row_number() OVER (ORDER BY redemptions DESC, coupon_upc) AS redemption_rank, redemptions > 50 AS high_use
FROM usage"""

COUPON_OVERVIEW = f"""
WITH {_COUPON_USAGE_CTE}
SELECT count(*) AS coupons, avg(products_covered) AS mean_products, max(products_covered) AS max_products,
       100 * avg((products_covered = 1)::INT) AS single_product_pct, 100 - single_product_pct AS multi_product_pct,
       count(*) FILTER (redemptions > 0) AS redeemed_coupons,
       100 * redeemed_coupons / nullif(count(*), 0) AS redeemed_pct,
       coalesce(sum(redemptions), 0)::BIGINT AS total_redemptions, avg(redemptions) AS mean_redemptions
FROM usage"""

PRODUCT_COUPON_SUCCESS = f"""
WITH {_COUPON_SUCCESS_CTE}
SELECT *, CASE WHEN success_pct = 100 THEN 'High' WHEN success_pct >= 75 THEN 'Good'
               WHEN success_pct >= 25 THEN 'Average' ELSE 'Under' END AS tier,
       row_number() OVER (PARTITION BY tier ORDER BY coupons_offered DESC, product_id)::INT AS tier_rank
FROM success"""

PRODUCT_COUPON_DRILLDOWN = f"""
WITH {_COUPON_USAGE_CTE},
offered AS (
    SELECT product_id, count(*) AS coupon_rows, count(DISTINCT coupon_upc) AS coupons,
           max(products_covered) AS widest_coupon
    FROM coupons JOIN usage USING (coupon_upc) GROUP BY product_id
),
used AS (
    SELECT product_id, count(household_id) AS redemptions, count(DISTINCT r.coupon_upc) AS redeemed_coupons,
           count(DISTINCT household_id) AS redeeming_households
    FROM (SELECT DISTINCT product_id, coupon_upc FROM coupons) c
         LEFT JOIN coupon_redemptions r ON r.coupon_upc = c.coupon_upc
    GROUP BY product_id
)
SELECT * FROM offered JOIN used USING (product_id)"""

DEPARTMENT_COUPON_SUCCESS = f"""
WITH {_COUPON_SUCCESS_CTE},
departments AS (
    SELECT department, count(*) AS products, avg(success_pct) AS mean_pct, median(success_pct) AS median_pct,
           sum(coupons_redeemed)::BIGINT AS redeemed, sum(coupons_offered)::BIGINT AS available
    FROM success JOIN products USING (product_id) WHERE department IS NOT NULL GROUP BY department
)
SELECT *, {_divide_half_even_sql("1000 * redeemed", "available")} / 10 AS pooled_pct, pooled_pct > 50 AS above_half,
       row_number() OVER (ORDER BY pooled_pct DESC, department)::INT AS success_rank
FROM departments"""

CAMPAIGN_REDEMPTION_RATES = f"""
WITH rates AS (
    SELECT campaign_id, campaign_type, redemptions, offered AS coupons,
           {_divide_half_even_sql("10000 * redemptions", "offered")} / 100 AS rate_pct,
           row_number() OVER (ORDER BY rate_pct DESC, campaign_id)::INT AS rate_rank
    FROM (SELECT campaign_id, count(*) AS redemptions FROM coupon_redemptions GROUP BY ALL)
         JOIN (SELECT campaign_id, count(DISTINCT coupon_upc) AS offered FROM coupons GROUP BY ALL) USING (campaign_id)
         LEFT JOIN campaign_descriptions USING (campaign_id)
),
types AS (
    SELECT campaign_type, count(*) AS type_campaigns, avg(rate_pct) AS type_mean_pct,
           median(rate_pct) AS type_median_pct
    FROM rates GROUP BY campaign_type
)
SELECT * FROM rates LEFT JOIN types USING (campaign_type)"""

CAMPAIGN_REACH = """
WITH known AS (
    SELECT campaign_id FROM campaigns UNION SELECT campaign_id FROM campaign_descriptions
    UNION SELECT campaign_id FROM coupons
),
types AS (
    SELECT campaign_type, count(DISTINCT d.campaign_id) AS type_campaigns,
           100 * type_campaigns / (SELECT count(*) FROM campaign_descriptions) AS type_pct,
           count(DISTINCT household_id) AS type_households,
           type_households / nullif(count(DISTINCT c.campaign_id), 0) AS type_avg_reach
    FROM campaign_descriptions d LEFT JOIN campaigns c ON c.campaign_id = d.campaign_id GROUP BY campaign_type
)
SELECT campaign_id, campaign_type, (end_date - start_date)::INT AS duration_days,
       (SELECT count(*) FROM campaigns c WHERE c.campaign_id = known.campaign_id) AS exposures,
       (SELECT count(DISTINCT household_id) FROM campaigns c WHERE c.campaign_id = known.campaign_id) AS households,
       (SELECT count(DISTINCT coupon_upc) FROM coupons c WHERE c.campaign_id = known.campaign_id) AS coupons,
       type_campaigns, type_pct, type_households, type_avg_reach
FROM known LEFT JOIN campaign_descriptions USING (campaign_id) LEFT JOIN types USING (campaign_type)"""

CAMPAIGN_TYPE_EXPOSURES = """
SELECT campaign_type, count(*) AS exposures, count(DISTINCT household_id) AS households
FROM campaigns JOIN campaign_descriptions USING (campaign_id) WHERE campaign_type IS NOT NULL GROUP BY ALL"""

CAMPAIGN_SPEND_UPLIFT = f"""
WITH {LINES_CTE},
periods AS (
    SELECT campaign_id, start_date, end_date, start_date - (end_date - start_date + 1)::INT AS lead_in
    FROM campaign_descriptions WHERE start_date <= end_date
),
recipients AS (SELECT DISTINCT *, true AS sent FROM campaigns SEMI JOIN transaction_lines USING (household_id)),
sums AS (
    SELECT campaign_id, lead_in, end_date,
           (SELECT count(*) FROM recipients r WHERE r.campaign_id = periods.campaign_id) AS targeted,
           (SELECT count(DISTINCT household_id) FROM transaction_lines) AS shoppers,
           coalesce(sum(sales) FILTER (sent AND day < start_date), 0) AS sent_before,
           coalesce(sum(sales) FILTER (sent AND day >= start_date), 0) AS sent_during,
           coalesce(sum(sales) FILTER (sent IS NULL AND day < start_date), 0) AS rest_before,
           coalesce(sum(sales) FILTER (sent IS NULL AND day >= start_date), 0) AS rest_during
    FROM periods LEFT JOIN lines ON day BETWEEN lead_in AND end_date
         LEFT JOIN recipients USING (campaign_id, household_id)
    GROUP BY periods.campaign_id, lead_in, end_date
)
SELECT campaign_id, targeted, shoppers - targeted AS others, sent_before / nullif(targeted, 0) AS targeted_before,
       sent_during / nullif(targeted, 0) AS targeted_during, rest_before / nullif(others, 0) AS others_before,
       rest_during / nullif(others, 0) AS others_during,
       (targeted_during - targeted_before) - (others_during - others_before) AS uplift,
       coalesce(lead_in >= (SELECT min(day) FROM lines) AND end_date <= (SELECT max(day) FROM lines), false) AS complete
FROM sums"""

CAMPAIGN_WIN_BACK = f"""
WITH {LINES_CTE},
lapsed AS (
    SELECT campaign_id, household_id, bool_or(day >= start_date) AS returned
    FROM campaign_descriptions JOIN lines ON day <= end_date AND start_date <= least(end_date, data_end::DATE)
    GROUP BY campaign_id, household_id HAVING min(start_date - day) FILTER (day < start_date) >= 21
)
SELECT campaign_id, count(sent) AS targeted_lapsed, count(sent) FILTER (returned) AS targeted_returned,
       count(household_id) - targeted_lapsed AS others_lapsed,
       count(*) FILTER (returned) - targeted_returned AS others_returned,
       100 * targeted_returned / nullif(targeted_lapsed, 0) AS targeted_return_pct,
       100 * others_returned / nullif(others_lapsed, 0) AS others_return_pct,
       bool_and(start_date - 21 >= first_day AND end_date <= last_day) IS TRUE AS complete
FROM campaign_descriptions LEFT JOIN lapsed USING (campaign_id)
     LEFT JOIN (SELECT DISTINCT *, true AS sent FROM campaigns) USING (campaign_id, household_id),
     (SELECT min(day) AS first_day, max(day) AS last_day FROM lines)
WHERE start_date <= end_date GROUP BY campaign_id"""

PROMOTION_ACTIVITY = """
WITH levels (dimension, level, number) AS (
    SELECT 'week', week::VARCHAR, week FROM promotions
    UNION ALL SELECT 'store', store_id::VARCHAR, store_id FROM promotions
    UNION ALL SELECT 'display_location', display_location, 0 FROM promotions WHERE display_location IS NOT NULL
    UNION ALL SELECT 'mailer_location', mailer_location, 0 FROM promotions WHERE mailer_location IS NOT NULL
    UNION ALL SELECT 'channel', 'display', 0 FROM promotions WHERE display_location IS DISTINCT FROM '0'
    UNION ALL SELECT 'channel', 'mailer', 0 FROM promotions WHERE mailer_location IS DISTINCT FROM '0'
)
SELECT dimension, level, count(*) AS placements, 100 * count(*) / (SELECT count(*) FROM promotions) AS pct,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, number, level)::INT AS level_rank
FROM levels GROUP BY dimension, level, number"""

TOP_SELLERS_PROMOTED = f"""
WITH {LINES_CTE},
best AS (
    SELECT product_id, row_number() OVER (ORDER BY sum(sales) DESC, product_id)::INT AS sales_rank,
           sum(sales)::DOUBLE AS total_sales, product_id IN (SELECT product_id FROM promotions) AS promoted
    FROM lines GROUP BY product_id QUALIFY sales_rank <= 100
)
SELECT *, count(*) FILTER (promoted) OVER () AS promoted_count FROM best"""

PROMOTION_SALES_LIFT = f"""
WITH {LINES_CTE},
cells AS (SELECT store_id, week FROM lines INTERSECT SELECT store_id, week FROM promotions),
placed AS (
    SELECT DISTINCT product_id, store_id, week, true AS promoted FROM promotions JOIN cells USING (store_id, week)
),
sold AS (
    SELECT product_id, sum(sales) FILTER (promoted) AS during, sum(sales) FILTER (promoted IS NULL) AS otherwise
    FROM lines JOIN cells USING (store_id, week) LEFT JOIN placed USING (product_id, store_id, week) GROUP BY ALL
),
totals AS (
    SELECT product_id, promoted_cells, (SELECT count(*) FROM cells) - promoted_cells AS other_cells,
           coalesce(during, 0)::DOUBLE AS promoted_sales, coalesce(otherwise, 0)::DOUBLE AS other_sales
    FROM (SELECT product_id, count(*) AS promoted_cells FROM placed GROUP BY ALL) LEFT JOIN sold USING (product_id)
)
SELECT *, IF(other_sales > 0, (promoted_sales / promoted_cells) / (other_sales / other_cells), NULL) AS lift
FROM totals"""

COUPON_OPPORTUNITIES = f"""
WITH {_COUPON_SUCCESS_CTE}, {LINES_CTE},
ranges (list_name, fallback, low, high) AS (
    VALUES ('improvement', false, 0, 25), ('improvement', true, 0, 50),
           ('strategic', false, 25, 75), ('strategic', true, 50, 100)
),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY list_name, fallback ORDER BY coupons_offered DESC, product_id) AS place
    FROM ranges JOIN success ON success_pct >= low AND success_pct < high
    QUALIFY place <= 8 AND fallback = min(fallback) OVER (PARTITION BY list_name)
)
SELECT list_name, place::INT AS list_rank, product_id, fallback, coupons_offered, coupons_redeemed, success_pct,
       printf('%s: %s (%s)', coalesce(product_category, 'Unknown'), coalesce(product_type, 'Unknown'),
              coalesce(brand, 'Unknown')) AS product_label,
       coalesce(sold, 0)::DOUBLE AS sales, printf('$%,d', round_even(sales, 0)::BIGINT) AS sales_label
FROM listed LEFT JOIN products USING (product_id)
     LEFT JOIN (SELECT product_id, sum(sales) AS sold FROM lines GROUP BY ALL) USING (product_id)"""

COUPON_SALES_ATTRIBUTION = f"""
WITH {LINES_CTE},
dated AS (SELECT *, count(*) AS redemptions FROM coupon_redemptions WHERE redemption_date IS NOT NULL GROUP BY ALL),
numbered AS (SELECT row_number() OVER () AS line, household_id, day AS redemption_date, product_id, sales FROM lines),
shares AS (
    SELECT *, sales / count(*) OVER (PARTITION BY line) AS part
    FROM dated JOIN numbered USING (household_id, redemption_date)
         SEMI JOIN coupons USING (coupon_upc, campaign_id, product_id)
    WHERE sales > 0
),
matches AS (
    SELECT household_id, coupon_upc, campaign_id, redemption_date, count(*) AS n, sum(part) AS total
    FROM shares GROUP BY ALL
)
SELECT dated.*,
       CASE WHEN (coupon_upc, campaign_id) NOT IN (SELECT (coupon_upc, campaign_id) FROM coupons) THEN 'unknown_coupon'
            WHEN (household_id, redemption_date) NOT IN (SELECT (household_id, day) FROM lines) THEN 'no_visit'
            WHEN n IS NULL THEN 'no_product' ELSE 'matched' END AS status,
       coalesce(n, 0) AS matched_lines, coalesce(total, 0) AS attributed_sales
FROM dated NATURAL LEFT JOIN matches"""

PERSONAL_COUPON_SELECTION = f"""
WITH {LINES_CTE},
covered AS (
    SELECT DISTINCT * FROM coupons JOIN campaign_descriptions USING (campaign_id)
    WHERE campaign_type = 'Type A' AND start_date IS NOT NULL
),
spent AS (
    SELECT campaign_id, coupon_upc, household_id, sum(sales) AS amount
    FROM covered c LEFT JOIN lines l ON c.product_id = l.product_id AND sales > 0 AND day < start_date GROUP BY ALL
),
offers AS (SELECT campaign_id, coupon_upc, count(household_id) AS prior_buyers FROM spent GROUP BY ALL)
SELECT campaign_id, household_id, coupon_upc,
       row_number() OVER (
           PARTITION BY campaign_id, household_id ORDER BY amount DESC NULLS LAST, prior_buyers DESC, coupon_upc
       )::INT AS coupon_rank,
       coalesce(amount, 0)::DOUBLE AS prior_spend, prior_buyers
FROM (SELECT DISTINCT * FROM campaigns) JOIN offers USING (campaign_id)
     LEFT JOIN spent USING (campaign_id, coupon_upc, household_id)
QUALIFY coupon_rank <= 16"""
