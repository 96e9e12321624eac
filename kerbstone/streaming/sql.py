"""DuckDB reference SQL for the streaming queries, using views named after the input tables."""

from kerbstone.plans.housing.sql import MUNICIPAL_PANEL_CTE
from kerbstone.plans.trips.sql import KNOWN_ZONES_JOIN, TRIPS_CTE

DELIVERIES = """
WITH deliveries AS (
    SELECT *, try(decode(msg_key)) AS user_id, try(decode(msg_value)) AS product,
           CASE WHEN msg_key IS NOT NULL AND user_id IS NULL THEN 'bad_key'
                WHEN msg_value IS NOT NULL AND product IS NULL THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM topic_messages
), purchase_topic AS (
    FROM deliveries WHERE topic = 'topic_0_tutorial'
)"""

PUBLISHED_PURCHASES = """
SELECT 'topic_0_tutorial' AS topic, hex(encode(user_id)) AS key_hex,
       hex(encode(product)) AS value_hex
FROM purchases
"""

CONSUMED_MESSAGES = f"""{DELIVERIES}, texts AS (
    SELECT *, coalesce(user_id, '') AS k, coalesce(product, '') AS v
    FROM purchase_topic WHERE status = 'ok'
)
SELECT msg_partition, msg_offset, user_id, product,
       'Consumed event from topic topic_0_tutorial: key = ' || k || repeat(' ', 12 - length(k))
       || ' value = ' || v || repeat(' ', 12 - length(v)) AS printed_line
FROM texts
"""

REPLAYED_PASSES = f"""{DELIVERIES}, passes AS (
    SELECT unnest(['first', 'replay']) AS pass_name, * FROM purchase_topic
)
SELECT pass_name, msg_partition, count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes
FROM passes GROUP BY ALL
"""

MESSAGE_AUDIT = f"""{DELIVERIES}
SELECT topic, status, count(*) AS deliveries FROM deliveries GROUP BY ALL
"""

DELIVERY_REPORT = """
SELECT topic, msg_partition, count(DISTINCT msg_offset) AS messages,
       count(*) - messages AS redeliveries,
       max(msg_offset) - min(msg_offset) + 1 - messages AS skipped_offsets
FROM topic_messages GROUP BY topic, msg_partition
"""

PRODUCT_COUNTS = f"""{DELIVERIES}
SELECT produced_at::DATE AS purchase_date, product,
       count(DISTINCT (msg_partition, msg_offset)) AS messages, count(DISTINCT msg_key) AS buyers
FROM purchase_topic WHERE produced_at IS NOT NULL AND product IS NOT NULL GROUP BY ALL
"""

LATEST_PURCHASES = f"""{DELIVERIES}
SELECT user_id, product, produced_at, msg_partition, msg_offset
FROM purchase_topic WHERE user_id IS NOT NULL AND product IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id ORDER BY produced_at DESC NULLS LAST, msg_partition DESC, msg_offset DESC)
"""

GREEN_FILE_COUNTS = f"""{TRIPS_CTE}
SELECT source_file, count(*) FILTER (accepted) AS rows_written,
       count(*) FILTER (NOT accepted) AS rows_quarantined,
       max(pickup_datetime) FILTER (accepted) AS last_pickup
FROM screened GROUP BY ALL
"""

FACT_TRIPS = f"""
SELECT dispatching_base_num, pickup.borough AS pickup_borough, pickup.zone_name AS pickup_zone,
       dropoff.borough AS dropoff_borough, dropoff.zone_name AS dropoff_zone,
       pickup_datetime, dropoff_datetime
FROM fhv_trips {KNOWN_ZONES_JOIN}
"""

HOURLY_PICKUPS = """
SELECT date_trunc('hour', pickup_datetime) AS hour_start, pu_location_id, count(*) AS trips
FROM fhv_trips WHERE pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL GROUP BY ALL
"""

MUNICIPAL_RATIOS = f"""{MUNICIPAL_PANEL_CTE}
SELECT nis_code, quarter_end, price AS price_p50, rent AS rent_p50, ratio AS price_to_rent_ratio
FROM panel
"""
