"""DuckDB SQL reference queries for the row-level extract jobs."""

from tillworks.plans.common_sql import HISTOGRAMS_CTE

ENRICHED_TRANSACTIONS = """
SELECT * FROM transaction_lines JOIN products USING (product_id) JOIN demographics USING (household_id)"""

CAMPAIGN_EXPOSURES = """
SELECT * FROM campaigns JOIN campaign_descriptions USING (campaign_id) JOIN demographics USING (household_id)"""

REDEMPTION_DETAILS = """
SELECT household_id, coupon_upc, redemption_date, r.campaign_id AS redemption_campaign_id,
       c.campaign_id AS coupon_campaign_id, p.*, d.* EXCLUDE (household_id)
FROM coupon_redemptions r JOIN coupons c USING (coupon_upc) JOIN products p USING (product_id)
     JOIN demographics d USING (household_id)"""

UNIT_PRICES = """
SELECT household_id, basket_id, product_id, transaction_timestamp, quantity,
       (sales_value - retail_disc - coupon_match_disc)::DECIMAL(18, 2) / nullif(quantity, 0) AS loyalty_price,
       (sales_value - coupon_match_disc)::DECIMAL(18, 2) / nullif(quantity, 0) AS non_loyalty_price
FROM transaction_lines"""

FULLY_DISCOUNTED_LINES = """
SELECT * FROM transaction_lines
WHERE sales_value <> 0 AND retail_disc <> 0 AND coupon_disc <> 0 AND coupon_match_disc <> 0"""

DISCOUNT_HISTOGRAMS = f"""
WITH amounts AS (
    SELECT unnest(['sales_value', 'retail_disc', 'coupon_disc', 'coupon_match_disc']) AS measure,
           (100 * unnest([sales_value, retail_disc, coupon_disc, coupon_match_disc]))::BIGINT AS value
    FROM ({FULLY_DISCOUNTED_LINES})
),
bin_counts AS (
    SELECT measure, IF(min(value) = max(value), 1, ceil(log2(count(*))) + 1)::INT AS bins FROM amounts GROUP BY measure
),
measured AS (SELECT measure, value, bins, 100 AS unit FROM amounts JOIN bin_counts USING (measure)), {HISTOGRAMS_CTE}
SELECT measure AS amount, bin, lower_edge, upper_edge, units FROM histograms"""
