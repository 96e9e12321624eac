"""DuckDB SQL equivalents of the housing queries, run on views named after the input tables."""

FILE_NAME_PATTERN = r"([A-Za-z]+)WideRealEstate(?:Transactions|Rents)_([0-9]{8})\.csv"

FILE_METADATA_COLUMNS = f"""
    regexp_extract(source_file, '{FILE_NAME_PATTERN}', 1) AS area_level,
    CASE WHEN regexp_full_match(source_file, '{FILE_NAME_PATTERN}')
         THEN try_strptime(regexp_extract(source_file, '{FILE_NAME_PATTERN}', 2), '%Y%m%d')::DATE
    END AS quarter_end
"""

LINES_CTE = f"""
WITH all_sales AS (
    SELECT *, {FILE_METADATA_COLUMNS},
           (nis_code || fictious || name_fre || name_dut || name_ger || transaction_type
            || parcel_nature) IS NOT NULL
           AND NOT regexp_matches([parcels_number, price_p25, price_p50, price_p75,
                                   parcels_area_p25, parcels_area_p50, parcels_area_p75]::VARCHAR,
                                  'nan|NULL') AS complete,
           coalesce(parcel_nature = '200' AND transaction_type = 'VENTEIMMEUB', false) AS house_sale
    FROM housing_transactions
), all_leases AS (
    SELECT *, {FILE_METADATA_COLUMNS},
           (nis_code || name_fre || name_dut || name_ger || registration_type || lessor_type
            || taker_type) IS NOT NULL
           AND NOT regexp_matches([rents_number, rent_p25, rent_p50, rent_p75,
                                   charges_p25, charges_p50, charges_p75,
                                   total_rent_p25, total_rent_p50, total_rent_p75]::VARCHAR,
                                  'nan|NULL') AS complete
    FROM housing_leases
), sales AS (
    SELECT DISTINCT * FROM all_sales WHERE quarter_end IS NOT NULL AND complete AND house_sale
), leases AS (
    SELECT DISTINCT * FROM all_leases WHERE quarter_end IS NOT NULL AND complete
)"""

MUNICIPAL_PANEL_CTE = f"""{LINES_CTE}, prices AS (
    SELECT nis_code, quarter_end, avg(price_p50) AS price, sum(parcels_number) AS parcels_number
    FROM sales WHERE area_level = 'Municipality' GROUP BY ALL
), rents AS (
    SELECT nis_code, quarter_end, avg(rent_p50) AS rent, sum(rents_number) AS rents_number
    FROM leases WHERE area_level = 'Municipality' GROUP BY ALL
), panel AS (
    SELECT *, price / nullif(rent, 0) AS ratio FROM prices JOIN rents USING (nis_code, quarter_end)
)"""

LAKE_TO_TABLES = f"""{LINES_CTE}
SELECT split_part(source_file, '_', 1) || '_all' AS table_name, quarter_end, source_row, nis_code,
       parcels_number AS deals, price_p50 AS median_value
FROM all_sales WHERE quarter_end IS NOT NULL AND complete AND house_sale
UNION ALL
SELECT split_part(source_file, '_', 1) || '_all', quarter_end, source_row, nis_code,
       rents_number, rent_p50
FROM all_leases WHERE quarter_end IS NOT NULL AND complete
"""

PRICE_TO_RENT = f"""{LINES_CTE}, rents AS (
    SELECT area_level, nis_code, quarter_end, avg(rent_p50) AS rent_p50,
           sum(rents_number) AS rents_number, min(name_fre) AS name_fre
    FROM leases GROUP BY ALL
), prices AS (
    SELECT area_level, nis_code, quarter_end, avg(price_p50) AS price_p50,
           sum(parcels_number) AS parcels_number, min(name_dut) AS name_dut,
           min(name_ger) AS name_ger
    FROM sales GROUP BY ALL
)
SELECT *, price_p50 / nullif(rent_p50, 0) AS price_to_rent_ratio
FROM rents JOIN prices USING (area_level, nis_code, quarter_end)
"""

PRICE_RENT_TREND = f"""{MUNICIPAL_PANEL_CTE}
SELECT quarter_end, count(*) AS areas, avg(price) AS mean_price, avg(rent) AS mean_rent,
       sum(parcels_number) AS parcels_number, sum(rents_number) AS rents_number
FROM panel GROUP BY ALL
"""

RATIO_EXTREMES = f"""{MUNICIPAL_PANEL_CTE}
SELECT nis_code, count(*) AS quarters, min(ratio) AS lowest_ratio,
       first(quarter_end ORDER BY round(ratio, 6), quarter_end) AS lowest_quarter,
       max(ratio) AS highest_ratio,
       first(quarter_end ORDER BY round(ratio, 6) DESC, quarter_end) AS highest_quarter
FROM panel WHERE ratio IS NOT NULL GROUP BY ALL
"""

RATIO_RANGE = f"""{MUNICIPAL_PANEL_CTE}
SELECT quarter_end, count(*) AS areas, min(ratio) AS lowest_ratio,
       first(nis_code ORDER BY round(ratio, 6), nis_code) AS lowest_area,
       max(ratio) AS highest_ratio,
       first(nis_code ORDER BY round(ratio, 6) DESC, nis_code) AS highest_area
FROM panel WHERE ratio IS NOT NULL GROUP BY ALL
"""

BUY_OR_RENT_RANKING = f"""{MUNICIPAL_PANEL_CTE}
SELECT quarter_end, 'buy' AS advice,
       (row_number() OVER (PARTITION BY quarter_end ORDER BY round(ratio, 6), nis_code))::INT
           AS area_rank,
       nis_code, ratio
FROM panel WHERE ratio IS NOT NULL QUALIFY area_rank <= 10
UNION ALL
SELECT quarter_end, 'rent',
       (row_number() OVER (PARTITION BY quarter_end ORDER BY round(ratio, 6) DESC, nis_code))::INT
           AS area_rank,
       nis_code, ratio
FROM panel WHERE ratio IS NOT NULL QUALIFY area_rank <= 10
"""

YEARLY_GROWTH = f"""{MUNICIPAL_PANEL_CTE}
SELECT later.nis_code, later.quarter_end, later.price, later.rent,
       later.price / nullif(earlier.price, 0) AS price_factor,
       later.rent / nullif(earlier.rent, 0) AS rent_factor
FROM panel later LEFT JOIN panel earlier
  ON earlier.nis_code = later.nis_code
 AND year(earlier.quarter_end) = year(later.quarter_end) - 1
 AND strftime(earlier.quarter_end, '%m%d') = strftime(later.quarter_end, '%m%d')
"""

WEIGHTED_RATIO = f"""{LINES_CTE}, prices AS (
    SELECT nis_code, year(quarter_end)::INT AS report_year,
           sum(price_p50 * parcels_number) / sum(parcels_number) AS price
    FROM sales WHERE area_level = 'Municipality' AND parcels_number > 0 GROUP BY ALL
), rents AS (
    SELECT nis_code, year(quarter_end)::INT AS report_year,
           sum(rent_p50 * rents_number) / sum(rents_number) AS rent
    FROM leases WHERE area_level = 'Municipality' AND rents_number > 0 GROUP BY ALL
)
SELECT *, price / nullif(rent, 0) AS ratio, 12 * rent / nullif(price, 0) AS gross_yield
FROM prices JOIN rents USING (nis_code, report_year)
"""

PRICE_TREND_FIT = f"""{LINES_CTE}, prices AS (
    SELECT nis_code, quarter_end, avg(price_p50) AS price
    FROM sales WHERE split_part(source_file, '_', 1) = 'MunicipalityWideRealEstateTransactions'
    GROUP BY ALL HAVING price > 0
), timed AS (
    SELECT *, (quarter_end - max(quarter_end) OVER (PARTITION BY nis_code)) / 365.25::DOUBLE AS t
    FROM prices
)
SELECT nis_code, count(*) AS quarters, max(quarter_end) AS last_quarter,
       exp(regr_slope(ln(price), t)) AS yearly_factor,
       exp(regr_intercept(ln(price), t)) AS fitted_price,
       exp(regr_intercept(ln(price), t) + regr_slope(ln(price), t)) AS next_year_price
FROM timed GROUP BY ALL HAVING quarters >= 8
"""

RENT_ESTIMATE = f"""{MUNICIPAL_PANEL_CTE}, points AS (
    SELECT nis_code, quarter_end, price, rent, ln(price) AS x,
           (quarter_end - DATE '2016-01-01') / 365.25::DOUBLE AS t,
           CASE WHEN rent > 0 THEN ln(rent) END AS y
    FROM prices LEFT JOIN rents USING (nis_code, quarter_end) WHERE price > 0
), moments AS (
    SELECT *, regr_avgx(y, x) OVER () AS mean_x, regr_avgx(y, t) OVER () AS mean_t,
           avg(y) OVER () AS mean_y, regr_sxx(y, x) OVER () AS xx, regr_sxx(y, t) OVER () AS tt,
           regr_sxy(y, x) OVER () AS xy, regr_sxy(y, t) OVER () AS ty,
           regr_sxy(x, t) FILTER (y IS NOT NULL) OVER () AS xt
    FROM points
)
SELECT nis_code, quarter_end, price, rent,
       CASE WHEN xx > 1e-18 AND tt > 1e-18 AND xx * tt - xt * xt > 1e-11 * xx * tt
            THEN exp(mean_y + ((xy * tt - ty * xt) * (x - mean_x)
                               + (ty * xx - xy * xt) * (t - mean_t)) / (xx * tt - xt * xt))
       END AS estimated_rent
FROM moments
"""

UNIT_PROFILE = f"""{LINES_CTE}, cells AS (
    UNPIVOT (FROM all_sales WHERE complete AND starts_with(source_file, 'StatisticalUnit'))
    ON parcels_number, price_p25, price_p50, price_p75,
       parcels_area_p25, parcels_area_p50, parcels_area_p75
    INTO NAME column_name VALUE cell
)
SELECT source_file, column_name, count(*) AS value_count, avg(cell) AS mean_value,
       stddev_samp(cell) AS std_value, min(cell) AS min_value, quantile_cont(cell, 0.25) AS p25,
       quantile_cont(cell, 0.5) AS p50, quantile_cont(cell, 0.75) AS p75, max(cell) AS max_value
FROM cells GROUP BY ALL
"""

CLUSTERED_TABLE = f"""{LINES_CTE}
SELECT quarter_end, count(*) AS row_count, count(DISTINCT nis_code) AS areas,
       min(nis_code) AS first_code, max(nis_code) AS last_code
FROM all_sales WHERE quarter_end IS NOT NULL GROUP BY ALL
"""

PENDING_PERIODS = """
WITH levels AS (
    SELECT 'leases' AS kind, 'Rents' AS suffix,
           unnest(['National', 'Regional', 'Provincial', 'Arrondissement', 'Municipality']) AS level
    UNION ALL
    SELECT 'transactions', 'Transactions',
           unnest(['National', 'Regional', 'Provincial', 'Arrondissement', 'Municipality',
                   'Division', 'StatisticalUnit'])
), quarters AS (
    SELECT kind, level || 'WideRealEstate' || suffix AS dataset,
           last_day(unnest(range(DATE '2016-03-01', DATE '2024-01-01', INTERVAL 3 MONTH)))
               AS quarter_end
    FROM levels
), expected AS (
    SELECT *, dataset || strftime(quarter_end, '_%Y%m%d.csv') AS source_file FROM quarters
), loaded AS (
    SELECT 'leases' AS kind, source_file FROM housing_leases
    UNION SELECT 'transactions', source_file FROM housing_transactions
)
SELECT kind, dataset, quarter_end, concat_ws('/', kind, dataset, source_file) AS lake_key
FROM expected ANTI JOIN loaded USING (kind, source_file)
"""

REPEATED_SALES_KEYS = """
SELECT source_file, nis_code, fictious, transaction_type, parcel_nature,
       count(*) AS occurrences, count(DISTINCT source_row) AS source_lines
FROM housing_transactions
WHERE (nis_code || fictious || transaction_type || parcel_nature) IS NOT NULL
GROUP BY ALL HAVING occurrences > 1
"""

JOIN_COVERAGE = f"""{LINES_CTE}, flags AS (
    SELECT area_level, quarter_end, nis_code, complete AND house_sale AS sold, false AS let
    FROM all_sales
    UNION ALL
    SELECT area_level, quarter_end, nis_code, false, complete FROM all_leases
), areas AS (
    SELECT area_level, quarter_end, nis_code, bool_or(sold) AS sold, bool_or(let) AS let
    FROM flags WHERE quarter_end IS NOT NULL AND nis_code IS NOT NULL GROUP BY ALL
)
SELECT area_level, quarter_end, count(*) AS areas,
       count(*) FILTER (sold AND let) AS with_both,
       count(*) FILTER (sold AND NOT let) AS sales_only,
       count(*) FILTER (NOT sold AND let) AS leases_only,
       count(*) FILTER (NOT sold AND NOT let) AS with_neither
FROM areas GROUP BY ALL
"""

RELOAD_AUDIT = """
WITH lines AS (
    SELECT 'transactions' AS kind, source_file, source_row, count(*) AS copies
    FROM housing_transactions GROUP BY ALL
    UNION ALL
    SELECT 'leases', source_file, source_row, count(*) FROM housing_leases GROUP BY ALL
)
SELECT kind, source_file, sum(copies)::BIGINT AS row_count, count(*) AS source_lines,
       count(*) FILTER (copies > 1) AS reloaded_lines,
       CASE WHEN max(copies) = 1 THEN 'once'
            WHEN count(DISTINCT copies) = 1 THEN 'repeated'
            ELSE 'uneven' END AS load_state
FROM lines GROUP BY ALL
"""

CLEAN_LEASES = f"""{LINES_CTE}
SELECT source_file, source_row, nis_code, name_fre, name_dut, name_ger,
       rents_number, rent_p50, total_rent_p75
FROM all_leases
WHERE complete AND NOT list_has_any(
    [source_file, nis_code, name_fre, name_dut, name_ger, registration_type, lessor_type,
     taker_type],
    ['', 'NA', 'N/A', 'NaN', 'null', 'NULL'])
"""
