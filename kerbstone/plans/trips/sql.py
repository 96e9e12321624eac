"""DuckDB SQL equivalents of the trip queries, run against views named after the input tables."""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that strictly parses ``expr`` as a timestamp, yielding null if invalid."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    formatted = f"strftime({parsed}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN {formatted} = {expr} AND year({parsed}) BETWEEN 1 AND 9999 THEN {parsed} END"


def parse_id_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a location ID, yielding null if invalid."""
    return rf"try_cast(regexp_extract({expr}, '^([0-9]{{1,18}})(\.0)?$', 1) AS BIGINT)"


def nan_to_null_sql(expr: str) -> str:
    """Return SQL that replaces NaN in ``expr`` with null.

    Checks the string form, because DuckDB optimizes away ``isnan`` when file statistics omit NaN.
    """
    return f"if({expr}::VARCHAR LIKE '%nan', NULL, {expr})"


def canonical_base_sql(expr: str) -> str:
    """Return SQL that normalizes the base number in ``expr``, yielding null if invalid."""
    return f"upper(nullif(regexp_extract({expr}, '^ *([bB][0-9]{{5}}) *$', 1), ''))"


def base_id_sql(expr: str) -> str:
    """Return SQL that encodes the base number in ``expr`` as a base ID."""
    n = f"try_cast(regexp_extract({expr}, '(?s)^. *([+-]?[0-9]{{1,18}}) *$', 1) AS BIGINT)"
    return f"""coalesce(
        CASE WHEN {n} % 7 = 0 THEN 's/' WHEN {n} % 3 = 0 THEN 'a/' ELSE 'e/' END
        || CASE WHEN {n} < 0 THEN printf('-%02x', -{n}) ELSE printf('%03x', {n}) END, 'n/0')"""


DURATION_SECONDS = """(epoch(date_trunc('second', dropoff_datetime))
              - epoch(date_trunc('second', pickup_datetime)))"""

TRIPS_CTE = f"""
WITH green AS (
    SELECT *, 'green' AS service_type, {parse_timestamp_sql("lpep_pickup_datetime")} AS pickup_datetime,
           {parse_timestamp_sql("lpep_dropoff_datetime")} AS dropoff_datetime
    FROM green_trips
), metered AS (
    FROM green UNION ALL BY NAME
    SELECT *, 'yellow' AS service_type, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime
    FROM yellow_trips
), stacked AS (
    FROM metered UNION ALL BY NAME SELECT *, 'fhv' AS service_type FROM fhv_trips
), screened AS (
    SELECT *,
           (pickup_datetime IS NOT NULL
            OR coalesce(lpep_pickup_datetime, '') IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'))
           AND (dropoff_datetime IS NOT NULL
                OR coalesce(lpep_dropoff_datetime, '') IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'))
               AS accepted
    FROM green
)"""

KNOWN_ZONES_JOIN = """
JOIN taxi_zones pickup ON pickup.location_id = pu_location_id AND pickup.borough <> 'Unknown'
JOIN taxi_zones dropoff ON dropoff.location_id = do_location_id AND dropoff.borough <> 'Unknown'
"""

DATA_LINES_CTE = """
WITH data_lines AS (
    SELECT *, string_split(line_text, ',') AS fields
    FROM fhv_csv_lines WHERE byte_offset <> 0 AND trim(line_text, ' ') <> ''
)"""

TRIPS_WITHIN_DAY = f"""{TRIPS_CTE}
SELECT count(*) AS trips FROM green
WHERE pickup_datetime::DATE = '2019-01-15' AND dropoff_datetime::DATE = '2019-01-15'
"""

LONGEST_DISTANCE_DAY = f"""{TRIPS_CTE}
SELECT pickup_datetime::DATE::TIMESTAMP AS pickup_day, trip_distance
FROM green WHERE {nan_to_null_sql("trip_distance")} IS NOT NULL
QUALIFY rank() OVER (ORDER BY trip_distance DESC) = 1
"""

TRIPS_BY_PASSENGERS = f"""{TRIPS_CTE}
SELECT asked.passenger_count, count(green.passenger_count) AS trips
FROM (VALUES (2), (3)) asked(passenger_count)
LEFT JOIN green
  ON green.passenger_count = asked.passenger_count AND pickup_datetime::DATE = '2019-01-01'
GROUP BY ALL
"""

LARGEST_TIP_ZONE = f"""
SELECT dropoff.zone_name AS dropoff_zone, tip_amount
FROM green_trips
JOIN taxi_zones pickup ON pickup.location_id = pu_location_id
JOIN taxi_zones dropoff ON dropoff.location_id = do_location_id
WHERE pickup.zone_name = 'Orlavik' AND {nan_to_null_sql("tip_amount")} IS NOT NULL
QUALIFY rank() OVER (ORDER BY tip_amount DESC) = 1
"""

TRIPS_WITHOUT_LOCATIONS = """
SELECT count(*) AS trips FROM fhv_trips WHERE coalesce(pu_location_id, do_location_id) IS NULL
"""

TRIPS_STARTED_ON = """
SELECT count(*) AS trips FROM fhv_trips WHERE pickup_datetime::DATE = '2021-06-15'
"""

LONGEST_TRIPS = f"""
SELECT (row_number() OVER (ORDER BY {DURATION_SECONDS} DESC))::INT AS trip_rank,
       {DURATION_SECONDS} / 3600 AS duration_hours
FROM fhv_trips WHERE duration_hours IS NOT NULL QUALIFY trip_rank <= 20
"""

LONGEST_TRIP_EACH_DAY = f"""
SELECT pickup_datetime::DATE AS pickup_date, dispatching_base_num, pickup_datetime,
       {DURATION_SECONDS} / 3600 AS duration_hours
FROM fhv_trips WHERE duration_hours IS NOT NULL
QUALIFY rank() OVER (PARTITION BY pickup_date ORDER BY duration_hours DESC) = 1
"""

BUSIEST_PICKUP_ZONES = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, zone_name NULLS LAST))::INT AS zone_rank,
       zone_name AS pickup_zone, count(*) AS trips
FROM fhv_trips JOIN taxi_zones ON location_id = pu_location_id
GROUP BY zone_name QUALIFY zone_rank <= 20
"""

TRIPS_WITH_BASE_ID = f"""
SELECT {base_id_sql("dispatching_base_num")} AS base_id, pickup_datetime::DATE AS pickup_date,
       dropoff_datetime::DATE AS dropoff_date, pu_location_id, do_location_id
FROM fhv_trips
"""

TRIPS_PER_BASE_ID = f"""
SELECT {base_id_sql("affiliated_base_number")} AS base_id, count(*) AS trips,
       count(DISTINCT affiliated_base_number) AS spellings
FROM fhv_trips GROUP BY ALL
"""

TRIPS_PER_DATE = """
SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM fhv_trips GROUP BY ALL
"""

TRIPS_PER_DATE_AND_BASE = """
SELECT pickup_datetime::DATE AS pickup_date, affiliated_base_number, count(*) AS trips
FROM fhv_trips GROUP BY ALL
"""

ACTIVE_BASES = """
SELECT DISTINCT unnest(['plain', 'partitioned', 'clustered']) AS layout, affiliated_base_number
FROM fhv_trips WHERE pickup_datetime::DATE BETWEEN '2019-03-01' AND '2019-03-31'
"""

SORTED_EXPORT = """
SELECT row_number() OVER (ORDER BY affiliated_base_number NULLS FIRST, pickup_datetime NULLS FIRST)
           AS sort_position,
       affiliated_base_number, pickup_datetime
FROM fhv_trips
"""

CSV_INFERRED_TYPES = rf"""{DATA_LINES_CTE}, names AS (
    SELECT file_name, generate_subscripts(string_split(line_text, ','), 1)::INT AS column_position,
           unnest(string_split(line_text, ',')) AS column_name
    FROM fhv_csv_lines WHERE byte_offset = 0 AND trim(line_text, ' ') <> ''
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_position, unnest(fields) AS cell
    FROM data_lines
)
SELECT file_name, column_position, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN count({parse_timestamp_sql("cell")}) = count(cell) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(cell) AS value_count
FROM names LEFT JOIN (FROM cells WHERE cell <> '') USING (file_name, column_position)
GROUP BY ALL
"""

CSV_SOURCE_ROWS = f"""{DATA_LINES_CTE}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) - 1 AS source_row,
       line_text
FROM data_lines
"""

CSV_BAD_LINES = f"""{DATA_LINES_CTE}
SELECT file_name, byte_offset,
       CASE WHEN len(fields) < 7 THEN 'too_few_fields'
            WHEN len(fields) > 7 THEN 'too_many_fields'
            WHEN fields[2] <> '' AND {parse_timestamp_sql("fields[2]")} IS NULL
              OR fields[3] <> '' AND {parse_timestamp_sql("fields[3]")} IS NULL THEN 'bad_time'
            WHEN fields[4] <> '' AND {parse_id_sql("fields[4]")} IS NULL
              OR fields[5] <> '' AND {parse_id_sql("fields[5]")} IS NULL THEN 'bad_location'
       END AS reason,
       line_text
FROM data_lines WHERE reason IS NOT NULL
"""

COMBINED_SERVICES = f"""{TRIPS_CTE}
SELECT service_type, source_file, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       {nan_to_null_sql("passenger_count")} AS passenger_count,
       {nan_to_null_sql("total_amount")} AS total_amount, dispatching_base_num
FROM stacked
"""

LOAD_AUDIT = f"""{TRIPS_CTE}
SELECT service_type, source_file, count(*) AS row_count,
       count(*) FILTER (pickup_datetime IS NULL) AS no_pickup_time,
       count(*) FILTER (NOT contains(source_file, strftime(pickup_datetime, '%Y-%m')))
           AS outside_month
FROM stacked GROUP BY ROLLUP (service_type, source_file)
"""

GREEN_NUMERIC_PROFILE = """
WITH cells AS (
    SELECT column_name, if(regexp_matches(cell::VARCHAR, 'nan|inf'), NULL, cell) AS cell
    FROM green_trips UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        ehail_fee, improvement_surcharge, total_amount, congestion_surcharge))
)
SELECT column_name, count(cell) AS value_count, avg(cell) AS mean_value,
       stddev_samp(cell) AS std_value, min(cell) AS min_value, quantile_cont(cell, 0.25) AS p25,
       quantile_cont(cell, 0.5) AS p50, quantile_cont(cell, 0.75) AS p75, max(cell) AS max_value
FROM cells GROUP BY ALL
"""

YELLOW_COLUMN_PROFILE = """
WITH cells AS (
    UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\\0"
             FROM yellow_trips)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name,
       CASE cell.type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(cell.type) END AS data_type,
       count(*) AS row_count,
       count(*) FILTER (cell.text IS NULL OR cell.type = 'DOUBLE' AND cell.text LIKE '%nan')
           AS missing_before,
       CASE WHEN column_name = 'passenger_count' THEN 0 ELSE missing_before END AS missing_after
FROM cells GROUP BY column_name, data_type
"""

NULL_MARKERS = """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NaN', 'nan', '-NaN',
                   '-nan', 'NULL', 'null', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

NORMALIZED_MISSING = f"""
SELECT if(dispatching_base_num IN {NULL_MARKERS}, NULL, dispatching_base_num)
           AS dispatching_base_num,
       pickup_datetime,
       if(sr_flag IN {NULL_MARKERS}, NULL, sr_flag) AS sr_flag,
       if(affiliated_base_number IN {NULL_MARKERS}, NULL, affiliated_base_number)
           AS affiliated_base_number,
       if(trips.dispatching_base_num IN {NULL_MARKERS}, 1, 0)
       + if(trips.sr_flag IN {NULL_MARKERS}, 1, 0)
       + if(trips.affiliated_base_number IN {NULL_MARKERS}, 1, 0) AS marks_replaced
FROM fhv_trips trips
"""

TRIP_DUPLICATE_COUNTS = "SELECT *, count(*) AS copies FROM fhv_trips GROUP BY ALL"

NULL_FAILURES = " UNION ALL ".join(
    f"""SELECT '{name}' AS failed_column, source_file, dispatching_base_num, pickup_datetime,
               dropoff_datetime, pu_location_id, do_location_id
        FROM fhv_trips WHERE {name} IS NULL"""
    for name in (
        "dispatching_base_num",
        "pickup_datetime",
        "dropoff_datetime",
        "pu_location_id",
        "do_location_id",
    )
)

MONTHLY_ZONE_REVENUE = f"""{TRIPS_CTE}
SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       pickup.zone_name AS pickup_zone, count(*) AS trips,
       sum({nan_to_null_sql("total_amount")}) AS revenue, sum({nan_to_null_sql("tip_amount")}) AS tips,
       avg({nan_to_null_sql("trip_distance")}) AS mean_distance
FROM metered {KNOWN_ZONES_JOIN} WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""

BOROUGH_FLOWS = f"""
WITH flows AS (
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           pickup.borough AS pickup_borough, dropoff.borough AS dropoff_borough, count(*) AS trips,
           avg({DURATION_SECONDS}) FILTER ({DURATION_SECONDS} > 0) / 60 AS mean_minutes
    FROM fhv_trips {KNOWN_ZONES_JOIN} WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT pickup_month, pickup_borough, dropoff_borough, trips,
       trips / sum(trips) OVER (PARTITION BY pickup_month, pickup_borough) AS trip_share,
       mean_minutes
FROM flows
"""

BASE_MONTHLY_ACTIVITY = f"""
SELECT {canonical_base_sql("dispatching_base_num")} AS base,
       date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS trips,
       count(DISTINCT pickup_datetime::DATE) AS active_days,
       count(DISTINCT pu_location_id) AS pickup_locations,
       median({DURATION_SECONDS}) FILTER ({DURATION_SECONDS} > 0) AS median_seconds
FROM fhv_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""

FREQUENT_ROUTES = """
SELECT pu_location_id, do_location_id, count(*) AS trips_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM fhv_trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, do_location_id QUALIFY trips_estimate * 1000 >= total_trips
"""

FLEETS = f"""
WITH RECURSIVE trips AS (
    SELECT {canonical_base_sql("dispatching_base_num")} AS base,
           {canonical_base_sql("affiliated_base_number")} AS partner, count(*) AS trips
    FROM fhv_trips GROUP BY ALL
), links AS (
    FROM trips UNION ALL SELECT partner, base, 0 FROM trips
), bases AS (
    SELECT base, sum(trips)::BIGINT AS dispatched_trips
    FROM links WHERE base IS NOT NULL GROUP BY ALL
), reached(base, origin) AS (
    SELECT base, base FROM bases
    UNION
    SELECT partner, origin FROM reached JOIN links USING (base) WHERE origin < partner
)
SELECT base, fleet, count(*) OVER (PARTITION BY fleet) AS fleet_size, dispatched_trips
FROM bases JOIN (SELECT base, min(origin) AS fleet FROM reached GROUP BY ALL) USING (base)
"""
