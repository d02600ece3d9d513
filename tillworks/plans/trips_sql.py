"""DuckDB reference queries for the trip and traffic jobs."""

from tillworks.plans.common_sql import HISTOGRAMS_CTE, LINES_CTE

_TRIPS_CTE = f"""{LINES_CTE},
trips AS (
    SELECT household_id, basket_id, day AS trip_date, sum(sales)::DOUBLE AS trip_value,
           sum(quantity)::BIGINT AS total_items, count(DISTINCT product_id) AS unique_products,
           (day - lag(day) OVER (PARTITION BY household_id ORDER BY day, basket_id))::INT AS gap
    FROM lines GROUP BY household_id, basket_id, day
)"""

_CADENCE_CTE = f"""{_TRIPS_CTE},
cadence AS (
    SELECT household_id, count(*) AS trips, count(gap) AS gaps, avg(gap) AS mean_gap, median(gap) AS median_gap,
           stddev_samp(gap) AS std_gap,
           CASE WHEN mean_gap <= 3 THEN 'Very Frequent (≤3 days)' WHEN mean_gap <= 7 THEN 'Frequent (4-7 days)'
                WHEN mean_gap <= 14 THEN 'Regular (8-14 days)' WHEN mean_gap <= 30 THEN 'Occasional (15-30 days)'
                ELSE 'Infrequent (>30 days)' END AS frequency_band
    FROM trips GROUP BY household_id HAVING count(*) > 1
)"""

_HOURLY_CTE = f"""{LINES_CTE},
hourly AS (
    SELECT week, isodow(day)::INT AS day_of_week, dayname(day) AS day_name, hour::INT AS hour_of_day,
           CASE WHEN hour BETWEEN 6 AND 11 THEN 1 WHEN hour BETWEEN 12 AND 16 THEN 2
                WHEN hour BETWEEN 17 AND 20 THEN 3 ELSE 4 END AS part,
           ['Morning (6-12)', 'Afternoon (12-17)', 'Evening (17-21)', 'Night/Early (21-6)'][part] AS time_of_day,
           sum(sales)::DOUBLE AS value, sum(quantity)::DOUBLE AS items, count(DISTINCT product_id) AS products
    FROM (SELECT *, hour(ts) AS hour FROM lines) GROUP BY basket_id, household_id, day, hour, week
)"""

SHOPPING_FREQUENCY_REPORT = f"WITH {_CADENCE_CTE} SELECT * FROM cadence"

SHOPPING_TRIPS = (
    f"WITH {_TRIPS_CTE} SELECT * EXCLUDE (gap), gap AS days_since_last_trip FROM trips"
)

TRIP_GAP_DISTRIBUTION = f"""
WITH {_TRIPS_CTE}
SELECT count(gap) AS gaps, avg(gap) AS mean_gap, stddev_samp(gap) AS std_gap, quantile_cont(gap, 0.5) AS median_gap,
       quantile_cont(gap, 0.75) AS p75_gap, quantile_cont(gap, 0.9) AS p90_gap,
       (SELECT gap FROM trips WHERE gap IS NOT NULL GROUP BY gap ORDER BY count(*) DESC, gap LIMIT 1) AS mode_gap,
       max(gap) AS max_gap, count(*) FILTER (gap <= 30) AS gaps_within_30
FROM trips"""

TRIP_GAP_HISTOGRAMS = f"""
WITH {_TRIPS_CTE},
measured (measure, value, bins, unit) AS (
    SELECT 'all', gap, 50, 1 FROM trips UNION ALL SELECT 'short', gap, 30, 1 FROM trips WHERE gap <= 30
), {HISTOGRAMS_CTE}
SELECT measure AS scope, bin, lower_edge, upper_edge, units FROM histograms"""

CADENCE_BY_SEGMENT = f"""
WITH {_CADENCE_CTE}
SELECT dimension, segment, count(*) AS households, 100 * count(*) / (SELECT count(*) FROM cadence) AS pct,
       avg(mean_gap) AS mean_gap
FROM (
    SELECT mean_gap, unnest(['frequency_band', 'income', 'household_size']) AS dimension,
           unnest([frequency_band, income, household_size]) AS segment
    FROM cadence LEFT JOIN demographics USING (household_id)
) WHERE segment IS NOT NULL GROUP BY dimension, segment"""

WEEKDAY_TRIPS = f"""
WITH {_TRIPS_CTE}
SELECT day_of_week, day_name, count(*) AS trips, 100 * count(*) / sum(count(*)) OVER () AS pct,
       row_number() OVER (ORDER BY count(*) DESC, day_of_week)::INT AS busy_rank
FROM (SELECT isodow(trip_date)::INT AS day_of_week, dayname(trip_date) AS day_name FROM trips)
GROUP BY day_of_week, day_name"""

TRAFFIC_PATTERNS_REPORT = f"""
WITH {_HOURLY_CTE},
cells AS (
    SELECT DISTINCT unnest(range(1, 8))::INT AS day_of_week, hour_of_day, time_of_day,
           unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS day_name
    FROM hourly
)
SELECT day_of_week, hour_of_day, cells.day_name, cells.time_of_day, count(week) AS trips,
       row_number() OVER (ORDER BY count(week) DESC, day_of_week, hour_of_day)::INT AS busy_rank
FROM cells LEFT JOIN hourly USING (day_of_week, hour_of_day) GROUP BY 1, 2, 3, 4"""

TRAFFIC_HEATMAP = f"""
SELECT day_of_week, day_name,
       {", ".join(f"sum(IF(hour_of_day = {hour}, trips, 0))::BIGINT AS hour_{hour:02d}" for hour in range(24))}
FROM ({TRAFFIC_PATTERNS_REPORT}) GROUP BY ALL"""

TRAFFIC_SHARES = f"""
WITH {_HOURLY_CTE},
slots (dimension, slot, place) AS (
    SELECT 'weekday', day_name, day_of_week FROM hourly
    UNION ALL SELECT 'hour', hour_of_day::VARCHAR, hour_of_day FROM hourly
    UNION ALL SELECT 'time_of_day', time_of_day, part FROM hourly
    UNION ALL SELECT 'day_type', IF(day_of_week >= 6, 'Weekend', 'Weekday'), (day_of_week >= 6)::INT FROM hourly
    UNION ALL SELECT 'period', ((week - 1) // 4 + 1)::VARCHAR, (week - 1) // 4 FROM hourly
)
SELECT dimension, slot, count(*) AS trips, 100 * count(*) / (SELECT count(*) FROM hourly) AS pct,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, place)::INT AS busy_rank,
       IF(slot = 'Weekend', count(*) / 2 / nullif((SELECT count(*) FROM hourly WHERE day_of_week < 6) / 5, 0), NULL)
           AS weekend_ratio
FROM slots GROUP BY dimension, slot, place"""

WEEKLY_TRAFFIC_TREND = f"""
WITH {_HOURLY_CTE},
fitted AS (
    SELECT *, nullif(regr_slope(trips, week) OVER (), 'NaN'::DOUBLE) AS slope,
           avg(trips) OVER () - slope * avg(week) OVER () AS intercept
    FROM (SELECT week, count(*) AS trips FROM hourly GROUP BY week)
)
SELECT week, trips, intercept + slope * week AS fitted_trips, slope, intercept, avg(trips) OVER () AS mean_trips,
       stddev_samp(trips) OVER () / avg(trips) OVER () AS variation,
       row_number() OVER (ORDER BY trips DESC, week) = 1 AS is_peak,
       row_number() OVER (ORDER BY trips, week) = 1 AS is_low
FROM fitted"""

BASKET_PROFILE_BY_TIME = f"""
WITH {_HOURLY_CTE}
SELECT coalesce(day_name, 'All') AS day_name, coalesce(time_of_day, 'All') AS time_of_day, count(*) AS trips,
       avg(value) AS mean_value, median(value) AS median_value, avg(items) AS mean_items, median(items) AS median_items,
       avg(products) AS mean_products, median(products) AS median_products
FROM hourly GROUP BY GROUPING SETS ((hourly.day_name, hourly.time_of_day), (hourly.day_name), (hourly.time_of_day))"""

STORE_TRAFFIC_PEAKS = f"""
WITH {LINES_CTE},
slots AS (
    SELECT store_id, isodow(day)::INT AS day_of_week, hour(ts)::INT AS hour_of_day,
           count(DISTINCT (basket_id, household_id, day, week)) AS trips
    FROM lines GROUP BY ALL
)
SELECT *, 100 * trips / sum(trips) OVER (PARTITION BY store_id) AS pct,
       row_number() OVER (PARTITION BY store_id ORDER BY trips DESC, day_of_week, hour_of_day)::INT AS busy_rank
FROM slots QUALIFY busy_rank <= 5"""

STORE_PERFORMANCE_REPORT = f"""
WITH {LINES_CTE},
weeks AS (
    SELECT store_id, date_trunc('week', day)::DATE AS monday, sum(sales) AS amount,
           count(DISTINCT basket_id) AS baskets, count(DISTINCT household_id) AS households
    FROM lines GROUP BY ALL
)
SELECT store_id, isoyear(monday)::INT AS iso_year, weekofyear(monday)::INT AS iso_week, amount::DOUBLE AS sales,
       baskets, households, sales / baskets AS avg_basket_value,
       sales / nullif(greatest(sum(amount) OVER (PARTITION BY monday), 0), 0) AS chain_share,
       row_number() OVER (PARTITION BY monday ORDER BY amount DESC, store_id)::INT AS sales_rank,
       (amount - previous) / previous AS sales_change
FROM weeks LEFT JOIN (SELECT store_id, monday + 7 AS monday, amount AS previous FROM weeks WHERE amount > 0)
     USING (store_id, monday)"""
