"""DuckDB SQL equivalents of the model queries, over views named after the input tables."""

from kerbstone.plans.trips.sql import KNOWN_ZONES_JOIN, TRIPS_CTE

STAGED_TRIPS = """
SELECT dispatching_base_num, pu_location_id AS pickup_locationid,
       do_location_id AS dropoff_locationid, pickup_datetime, dropoff_datetime
FROM fhv_trips
"""

TAXI_FACT_TRIPS = f"""{TRIPS_CTE}
SELECT service_type, pickup.borough AS pickup_borough, pickup.zone_name AS pickup_zone,
       dropoff.borough AS dropoff_borough, dropoff.zone_name AS dropoff_zone,
       pickup_datetime, dropoff_datetime, payment_type,
       try_cast(fare_amount AS DECIMAL(38, 9)) AS fare_amount,
       try_cast(tip_amount AS DECIMAL(38, 9)) AS tip_amount,
       try_cast(total_amount AS DECIMAL(38, 9)) AS total_amount
FROM metered {KNOWN_ZONES_JOIN}
"""

FACT_DROP_REASONS = """
SELECT source_file,
       CASE WHEN pu_location_id IS NULL THEN 'missing'
            WHEN pickup.location_id IS NULL THEN 'unlisted'
            WHEN pickup.borough <> 'Unknown' THEN 'known' ELSE 'unknown' END AS pickup_status,
       CASE WHEN do_location_id IS NULL THEN 'missing'
            WHEN dropoff.location_id IS NULL THEN 'unlisted'
            WHEN dropoff.borough <> 'Unknown' THEN 'known' ELSE 'unknown' END AS dropoff_status,
       count(*) AS trips, pickup_status = 'known' AND dropoff_status = 'known' AS in_fact
FROM fhv_trips
LEFT JOIN taxi_zones pickup ON pickup.location_id = pu_location_id
LEFT JOIN taxi_zones dropoff ON dropoff.location_id = do_location_id
GROUP BY source_file, pickup_status, dropoff_status
"""
