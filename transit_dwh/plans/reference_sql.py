"""Reference SQL (DuckDB dialect) for the reports, used as independent test oracles.

Each constant is a self-contained query over the raw extracts registered as
views under their table names (riders, route_snapshots, vehicles, rides,
payments, position_messages). They restate each report's definition in plain
SQL, without the distributed machinery, so tests can compare the Spark plans
against them. Shared definitions (cleaning, route history, fact keying) are
common table expressions prefixed to every query that needs them.
"""

# Cleaning: required columns, then the first row per key in a fixed order.
CLEAN_CTES = """
clean_riders AS (
  SELECT user_id, name, email, city, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY name ASC NULLS LAST, email ASC NULLS LAST,
      city ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
    FROM riders WHERE user_id IS NOT NULL) WHERE rn = 1),
clean_route_snapshots AS (
  SELECT route_id, extracted_at, route_number, vehicle_type, base_fare FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id, extracted_at ORDER BY route_number ASC NULLS LAST,
      vehicle_type ASC NULLS LAST, base_fare ASC NULLS LAST) AS rn
    FROM route_snapshots WHERE route_id IS NOT NULL AND extracted_at IS NOT NULL) WHERE rn = 1),
clean_vehicles AS (
  SELECT vehicle_id, route_id, license_plate, capacity FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY route_id ASC NULLS LAST,
      license_plate ASC NULLS LAST, capacity ASC NULLS LAST) AS rn
    FROM vehicles WHERE vehicle_id IS NOT NULL) WHERE rn = 1),
clean_rides AS (
  SELECT ride_id, user_id, route_id, vehicle_id, start_time, end_time, fare_amount, ride_duration_sec FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY user_id ASC NULLS LAST, route_id ASC NULLS LAST,
      vehicle_id ASC NULLS LAST, start_time ASC NULLS LAST, end_time ASC NULLS LAST,
      fare_amount ASC NULLS LAST, ride_duration_sec ASC NULLS LAST) AS rn
    FROM rides WHERE ride_id IS NOT NULL AND user_id IS NOT NULL AND route_id IS NOT NULL
      AND start_time IS NOT NULL) WHERE rn = 1),
clean_payments AS (
  SELECT payment_id, ride_id, user_id, amount, payment_method, status, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY ride_id ASC NULLS LAST, user_id ASC NULLS LAST,
      amount ASC NULLS LAST, payment_method ASC NULLS LAST, status ASC NULLS LAST,
      created_at ASC NULLS LAST) AS rn
    FROM payments WHERE payment_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL) WHERE rn = 1)
"""

# Route history: each extract compared with the previous row of the same route.
ROUTE_CTES = """
route_seq AS (
  SELECT route_id, extracted_at, route_number, vehicle_type, base_fare,
    CASE WHEN lag(extracted_at) OVER w IS NULL THEN 'new'
         WHEN route_number IS DISTINCT FROM lag(route_number) OVER w
           OR vehicle_type IS DISTINCT FROM lag(vehicle_type) OVER w
           OR base_fare IS DISTINCT FROM lag(base_fare) OVER w THEN 'changed'
         ELSE 'unchanged' END AS change
  FROM clean_route_snapshots WINDOW w AS (PARTITION BY route_id ORDER BY extracted_at)),
route_starts AS (SELECT * FROM route_seq WHERE change IN ('new', 'changed')),
dim_route AS (
  SELECT row_number() OVER (ORDER BY route_id, extracted_at) AS route_sk,
    route_id AS route_id_nk, route_number, vehicle_type, base_fare,
    CASE WHEN change = 'new' THEN TIMESTAMP '1900-01-01 00:00:00' ELSE extracted_at END AS valid_from,
    coalesce(lead(extracted_at) OVER w, TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
    lead(extracted_at) OVER w IS NULL AS is_current
  FROM route_starts WINDOW w AS (PARTITION BY route_id ORDER BY extracted_at))
"""

DIM_CTES = """
dim_user AS (
  SELECT row_number() OVER (ORDER BY user_id) AS user_sk, user_id AS user_id_nk, name, email, city, created_at
  FROM clean_riders),
dim_vehicle AS (
  SELECT row_number() OVER (ORDER BY vehicle_id) AS vehicle_sk, vehicle_id AS vehicle_id_nk,
    route_id AS route_id_nk, license_plate, capacity
  FROM clean_vehicles)
"""

# Rides keyed to rider, route version at start and vehicle (NULL when unresolved).
KEYED_CTES = """
keyed_rides AS (
  SELECT r.*, u.user_sk, u.city, d.route_sk, d.route_id_nk, d.route_number, d.vehicle_type, d.base_fare,
    d.valid_from, v.vehicle_sk, v.vehicle_id_nk, v.license_plate, v.capacity
  FROM clean_rides r
  LEFT JOIN dim_user u ON u.user_id_nk = r.user_id
  LEFT JOIN dim_route d ON d.route_id_nk = r.route_id AND d.valid_from <= r.start_time AND r.start_time < d.valid_to
  LEFT JOIN dim_vehicle v ON v.vehicle_id_nk = r.vehicle_id),
star AS (SELECT * FROM keyed_rides WHERE user_sk IS NOT NULL AND route_sk IS NOT NULL),
keyed_payments AS (
  SELECT p.*, u.user_sk FROM clean_payments p LEFT JOIN dim_user u ON u.user_id_nk = p.user_id),
payment_fact AS (
  SELECT payment_id AS payment_id_nk, user_sk, ride_id AS ride_id_nk,
    strftime(date_trunc('second', created_at), '%Y%m%d%H%M%S')::BIGINT AS time_sk,
    amount, payment_method, status, TIMESTAMP '2025-01-01 00:00:00' AS load_dt, created_at
  FROM keyed_payments WHERE user_sk IS NOT NULL)
"""

WAREHOUSE = "WITH " + ",".join([CLEAN_CTES, ROUTE_CTES, DIM_CTES, KEYED_CTES])
CLEANED = "WITH " + CLEAN_CTES
ROUTES = "WITH " + ",".join([CLEAN_CTES, ROUTE_CTES])

CLEAN_RIDERS_SQL = CLEANED + "SELECT * FROM clean_riders"
CLEAN_ROUTE_SNAPSHOTS_SQL = CLEANED + "SELECT * FROM clean_route_snapshots"
CLEAN_VEHICLES_SQL = CLEANED + "SELECT * FROM clean_vehicles"
CLEAN_RIDES_SQL = CLEANED + "SELECT * FROM clean_rides"
CLEAN_PAYMENTS_SQL = CLEANED + "SELECT * FROM clean_payments"

# Calendar rows for a set of instants named ts.
_CALENDAR_SELECT = """
SELECT strftime(ts, '%Y%m%d%H%M%S')::BIGINT AS time_sk, ts, CAST(ts AS DATE) AS date,
  year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day, hour(ts)::INT AS hour,
  minute(ts)::INT AS minute, (dayofweek(ts) + 1)::INT AS day_of_week, dayofweek(ts) IN (0, 6) AS is_weekend
"""
_INSTANTS = """
instants AS (
  SELECT DISTINCT date_trunc('{grain}', t) AS ts FROM (
    SELECT created_at AS t FROM clean_riders
    UNION ALL SELECT start_time FROM clean_rides
    UNION ALL SELECT end_time FROM clean_rides
    UNION ALL SELECT created_at FROM clean_payments) WHERE t IS NOT NULL)
"""
BUILD_CALENDAR_DIMENSION_SQL = CLEANED + "," + _INSTANTS.format(grain="second") + _CALENDAR_SELECT + " FROM instants"
BUILD_CALENDAR_MINUTES_SQL = CLEANED + "," + _INSTANTS.format(grain="minute") + _CALENDAR_SELECT + " FROM instants"

ROUTE_DIMENSION_HISTORY_SQL = ROUTES + "SELECT * FROM dim_route"
ROUTE_SNAPSHOT_CHANGES_SQL = ROUTES + "SELECT extracted_at, route_id, change FROM route_seq"
ROUTE_CHANGE_COUNTS_SQL = ROUTES + """
SELECT extracted_at, count(*) FILTER (WHERE change = 'new') AS new_routes,
  count(*) FILTER (WHERE change = 'changed') AS changed_routes
FROM route_seq GROUP BY extracted_at"""
CURRENT_ROUTE_VERSIONS_SQL = ROUTES + """
SELECT route_id_nk, route_number, vehicle_type, base_fare, valid_from FROM dim_route WHERE is_current"""

RIDER_DIMENSION_SQL = WAREHOUSE + "SELECT * FROM dim_user"
VEHICLE_DIMENSION_SQL = WAREHOUSE + "SELECT * FROM dim_vehicle"

RIDE_FACT_SQL = WAREHOUSE + """
SELECT ride_id AS ride_id_nk, user_sk, route_sk, vehicle_sk,
  strftime(date_trunc('second', start_time), '%Y%m%d%H%M%S')::BIGINT AS start_time_sk,
  strftime(date_trunc('second', end_time), '%Y%m%d%H%M%S')::BIGINT AS end_time_sk,
  fare_amount, ride_duration_sec, TIMESTAMP '2025-01-01 00:00:00' AS load_dt
FROM star"""
RIDE_ORPHAN_QUARANTINE_SQL = WAREHOUSE + """
SELECT ride_id, user_id, route_id, start_time,
  CASE WHEN user_sk IS NULL AND route_sk IS NULL THEN 'unknown_user_and_route'
       WHEN user_sk IS NULL THEN 'unknown_user' ELSE 'unknown_route' END AS reason
FROM keyed_rides WHERE user_sk IS NULL OR route_sk IS NULL"""
PAYMENT_FACT_SQL = WAREHOUSE + """
SELECT payment_id_nk, user_sk, ride_id_nk, time_sk, amount, payment_method, status, load_dt FROM payment_fact"""
PAYMENT_ORPHAN_QUARANTINE_SQL = WAREHOUSE + """
SELECT payment_id, user_id, ride_id, created_at, 'unknown_user' AS reason FROM keyed_payments WHERE user_sk IS NULL"""
RIDE_STAR_VIEW_SQL = WAREHOUSE + """
SELECT ride_id, user_id, city, route_id_nk AS route_id, route_number, vehicle_type, base_fare,
  vehicle_id_nk AS vehicle_id, license_plate, capacity, start_time, end_time, CAST(start_time AS DATE) AS ride_date,
  hour(start_time)::INT AS start_hour, (dayofweek(start_time) + 1)::INT AS day_of_week,
  dayofweek(start_time) IN (0, 6) AS is_weekend, fare_amount, ride_duration_sec
FROM star"""

REVENUE_BY_ROUTE_DAY_SQL = WAREHOUSE + """
SELECT route_id_nk AS route_id, CAST(start_time AS DATE) AS ride_date, count(*) AS rides,
  CAST(sum(fare_amount) AS DECIMAL(20,2)) AS fare_total
FROM star GROUP BY ALL"""
ROUTE_POPULARITY_SQL = WAREHOUSE + """
SELECT route_id, rides, riders, dense_rank() OVER (ORDER BY rides DESC)::INT AS popularity_rank FROM (
  SELECT route_id_nk AS route_id, count(*) AS rides, count(DISTINCT user_id) AS riders FROM star GROUP BY ALL)"""
TOP_ROUTES_BY_RIDES_SQL = "SELECT * FROM (" + ROUTE_POPULARITY_SQL + ") WHERE popularity_rank <= 10"
RIDE_DURATION_STATS_SQL = WAREHOUSE + """
SELECT route_id_nk AS route_id, count(*) AS rides, min(ride_duration_sec) AS min_sec,
  avg(ride_duration_sec)::DOUBLE AS mean_sec, median(ride_duration_sec)::DOUBLE AS median_sec,
  max(ride_duration_sec) AS max_sec
FROM star WHERE ride_duration_sec IS NOT NULL GROUP BY ALL"""
REVENUE_PER_ROUTE_VERSION_SQL = WAREHOUSE + """
SELECT route_id_nk, valid_from, base_fare, rides, CAST(s AS DECIMAL(20,2)) AS fare_total,
  CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s * 100)::HUGEINT + n) // (2 * n)) / 100 AS DECIMAL(10,2)) END AS avg_fare
FROM (SELECT route_sk, any_value(route_id_nk) AS route_id_nk, any_value(valid_from) AS valid_from,
  any_value(base_fare) AS base_fare, count(*) AS rides, sum(fare_amount) AS s, count(fare_amount) AS n
  FROM star GROUP BY route_sk)"""
PAYMENT_BREAKDOWN_SQL = WAREHOUSE + """
SELECT payment_method, status, count(*) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_total
FROM payment_fact GROUP BY ALL"""
CITY_ACTIVITY_SQL = WAREHOUSE + """
SELECT city, count(*) AS rides, count(DISTINCT user_id) AS riders,
  CAST(sum(fare_amount) AS DECIMAL(20,2)) AS fare_total FROM star GROUP BY ALL"""
RIDER_ACTIVITY_SQL = WAREHOUSE + """
SELECT user_id, count(*) AS rides, CAST(sum(fare_amount) AS DECIMAL(20,2)) AS fare_total,
  count(DISTINCT route_id_nk) AS routes, min(start_time) AS first_start, max(start_time) AS last_start
FROM star GROUP BY ALL"""
DEMAND_BY_PERIOD_SQL = WAREHOUSE + """
SELECT (grouping(y) + grouping(m) + grouping(d) + grouping(h))::INT AS level,
  y::INT AS year, m::INT AS month, d::INT AS day, h::INT AS hour, count(*) AS rides,
  CAST(sum(fare_amount) AS DECIMAL(20,2)) AS fare_total
FROM (SELECT year(start_time) y, month(start_time) m, day(start_time) d, hour(start_time) h, fare_amount FROM star)
GROUP BY ROLLUP (y, m, d, h)"""
PEAK_OFFPEAK_DEMAND_SQL = WAREHOUSE + """
SELECT route_id_nk AS route_id,
  CASE WHEN dayofweek(start_time) BETWEEN 1 AND 5 AND hour(start_time) IN (7, 8, 9, 17, 18, 19)
       THEN 'peak' ELSE 'offpeak' END AS period,
  count(*) AS rides, CAST(sum(fare_amount) AS DECIMAL(20,2)) AS fare_total
FROM star GROUP BY ALL"""
VEHICLE_DAILY_RIDES_SQL = WAREHOUSE + """
SELECT vehicle_id_nk AS vehicle_id, CAST(start_time AS DATE) AS ride_date, count(*) AS rides,
  count(DISTINCT user_id) AS riders, CAST(sum(fare_amount) AS DECIMAL(20,2)) AS fare_total
FROM star WHERE vehicle_sk IS NOT NULL GROUP BY ALL"""
RIDE_FARE_DEVIATIONS_SQL = WAREHOUSE + """
SELECT ride_id, route_id_nk AS route_id, fare_amount, base_fare,
  CAST(fare_amount - base_fare AS DECIMAL(11,2)) AS difference
FROM star WHERE fare_amount IS DISTINCT FROM base_fare"""
FARE_COLLECTION_BY_DAY_SQL = WAREHOUSE + """
, billed AS (SELECT CAST(start_time AS DATE) AS day, count(*) AS rides, sum(fare_amount) AS fare_total
  FROM star GROUP BY ALL),
collected AS (SELECT CAST(created_at AS DATE) AS day, sum(amount) AS collected_total
  FROM payment_fact WHERE status = 'success' GROUP BY ALL)
SELECT coalesce(b.day, c.day) AS day, coalesce(b.rides, 0) AS rides,
  CAST(b.fare_total AS DECIMAL(20,2)) AS fare_total, CAST(c.collected_total AS DECIMAL(20,2)) AS collected_total,
  CAST(coalesce(b.fare_total, 0) - coalesce(c.collected_total, 0) AS DECIMAL(21,2)) AS gap
FROM billed b FULL OUTER JOIN collected c ON b.day = c.day"""
RIDERS_WITH_UNPAID_RIDES_SQL = WAREHOUSE + """
SELECT user_id, count(*) AS unpaid_rides, CAST(sum(fare_amount) AS DECIMAL(20,2)) AS unpaid_fare,
  max(start_time) AS last_unpaid_start
FROM star s WHERE NOT EXISTS (
  SELECT 1 FROM payment_fact p WHERE p.status = 'success' AND p.ride_id_nk = s.ride_id)
GROUP BY ALL"""
PAYMENT_AMOUNT_MISMATCHES_SQL = WAREHOUSE + """
SELECT p.payment_id_nk AS payment_id, p.ride_id_nk AS ride_id, p.amount, s.fare_amount
FROM payment_fact p JOIN star s ON s.ride_id = p.ride_id_nk
WHERE p.status = 'success' AND p.amount IS DISTINCT FROM s.fare_amount"""
RIDE_PAYMENT_MISMATCHES_SQL = WAREHOUSE + """
, per_ride AS (SELECT ride_id_nk AS ride_id, count(*) AS payments FROM payment_fact
  WHERE ride_id_nk IS NOT NULL GROUP BY ALL)
SELECT s.ride_id, CASE WHEN p.payments IS NULL THEN 'unpaid' ELSE 'multiple_payments' END AS issue,
  coalesce(p.payments, 0) AS payments
FROM star s LEFT JOIN per_ride p ON p.ride_id = s.ride_id WHERE p.payments IS NULL OR p.payments >= 2
UNION ALL
SELECT p.ride_id, 'unknown_ride', p.payments FROM per_ride p
WHERE NOT EXISTS (SELECT 1 FROM star s WHERE s.ride_id = p.ride_id)"""
EXACT_DISTINCT_RIDERS_BY_ROUTE_DAY_SQL = WAREHOUSE + """
SELECT route_id_nk AS route_id, CAST(start_time AS DATE) AS ride_date, count(DISTINCT user_id) AS riders_estimate
FROM star GROUP BY ALL"""

RAW_MISSING_REQUIRED_SQL = """
SELECT 'riders' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM riders
UNION ALL SELECT 'route_snapshots', 'route_id', count(*) FILTER (WHERE route_id IS NULL) FROM route_snapshots
UNION ALL SELECT 'vehicles', 'vehicle_id', count(*) FILTER (WHERE vehicle_id IS NULL) FROM vehicles
UNION ALL SELECT 'rides', 'ride_id', count(*) FILTER (WHERE ride_id IS NULL) FROM rides
UNION ALL SELECT 'rides', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM rides
UNION ALL SELECT 'rides', 'route_id', count(*) FILTER (WHERE route_id IS NULL) FROM rides
UNION ALL SELECT 'rides', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM rides
UNION ALL SELECT 'payments', 'payment_id', count(*) FILTER (WHERE payment_id IS NULL) FROM payments
UNION ALL SELECT 'payments', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM payments
UNION ALL SELECT 'payments', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM payments"""

RAW_DUPLICATE_KEYS_SQL = """
SELECT 'riders' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS copies,
  count(DISTINCT (user_id, name, email, city, created_at)) AS distinct_rows
FROM riders WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2
UNION ALL
SELECT 'route_snapshots', CAST(route_id AS VARCHAR) || '|' || strftime(extracted_at, '%Y-%m-%d %H:%M:%S'), count(*),
  count(DISTINCT (route_id, extracted_at, route_number, vehicle_type, base_fare))
FROM route_snapshots WHERE route_id IS NOT NULL AND extracted_at IS NOT NULL
GROUP BY route_id, extracted_at HAVING count(*) >= 2
UNION ALL
SELECT 'vehicles', CAST(vehicle_id AS VARCHAR), count(*),
  count(DISTINCT (vehicle_id, route_id, license_plate, capacity))
FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) >= 2
UNION ALL
SELECT 'rides', ride_id, count(*),
  count(DISTINCT (ride_id, user_id, route_id, vehicle_id, start_time, end_time, fare_amount, ride_duration_sec))
FROM rides WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) >= 2
UNION ALL
SELECT 'payments', payment_id, count(*),
  count(DISTINCT (payment_id, ride_id, user_id, amount, payment_method, status, created_at))
FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) >= 2"""

DUPLICATE_RIDER_EMAILS_SQL = CLEANED + """
SELECT email, count(*) AS users, list_sort(list(user_id)) AS user_ids
FROM clean_riders WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2"""

DOMAIN_VIOLATIONS_SQL = CLEANED + """
, uuid_re AS (SELECT '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$' AS re)
SELECT 'route_snapshots.vehicle_type' AS attribute, vehicle_type AS value, count(*) AS rows FROM clean_route_snapshots
  WHERE vehicle_type NOT IN ('bus', 'tram', 'metro') GROUP BY ALL
UNION ALL SELECT 'payments.payment_method', payment_method, count(*) FROM clean_payments
  WHERE payment_method NOT IN ('card', 'sbp', 'wallet') GROUP BY ALL
UNION ALL SELECT 'payments.status', status, count(*) FROM clean_payments
  WHERE status NOT IN ('success', 'failed', 'pending') GROUP BY ALL
UNION ALL SELECT 'rides.ride_id', ride_id, count(*) FROM clean_rides, uuid_re
  WHERE NOT regexp_matches(ride_id, re) GROUP BY ALL
UNION ALL SELECT 'payments.payment_id', payment_id, count(*) FROM clean_payments, uuid_re
  WHERE NOT regexp_matches(payment_id, re) GROUP BY ALL
UNION ALL SELECT 'payments.ride_id', ride_id, count(*) FROM clean_payments, uuid_re
  WHERE ride_id IS NOT NULL AND NOT regexp_matches(ride_id, re) GROUP BY ALL"""

WAREHOUSE_TABLE_COUNTS_SQL = WAREHOUSE + "," + _INSTANTS.format(grain="second") + """
SELECT 'dim_datetime' AS table_name, count(*) AS row_count FROM instants
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'dim_route', count(*) FROM dim_route
UNION ALL SELECT 'dim_vehicle', count(*) FROM dim_vehicle
UNION ALL SELECT 'fact_ride', count(*) FROM star
UNION ALL SELECT 'fact_payment', count(*) FROM payment_fact"""

ROUTE_HISTORY_VIOLATIONS_SQL = ROUTES + """
, v AS (SELECT *, lead(valid_from) OVER (PARTITION BY route_id_nk ORDER BY valid_from, valid_to) AS nxt FROM dim_route)
SELECT route_id_nk, CASE WHEN n = 0 THEN 'no_current' ELSE 'several_current' END AS violation,
  CAST(NULL AS TIMESTAMP) AS valid_from
FROM (SELECT route_id_nk, count(*) FILTER (WHERE is_current) AS n FROM dim_route GROUP BY ALL) WHERE n <> 1
UNION ALL SELECT route_id_nk, 'empty_interval', valid_from FROM v WHERE valid_from >= valid_to
UNION ALL SELECT route_id_nk, 'gap', valid_from FROM v WHERE nxt > valid_to
UNION ALL SELECT route_id_nk, 'overlap', valid_from FROM v WHERE nxt < valid_to
UNION ALL SELECT route_id_nk, 'open_not_current', valid_from FROM v
  WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00' AND NOT is_current
UNION ALL SELECT route_id_nk, 'closed_current', valid_from FROM v
  WHERE valid_to <> TIMESTAMP '9999-12-31 00:00:00' AND is_current"""

# Telemetry: JSON typing per field, then the first failing rule.
MESSAGE_CTES = """
msgs AS (
  SELECT kafka_partition, kafka_offset, received_at, payload,
    CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload::JSON END AS j
  FROM position_messages),
typed AS (
  SELECT *, json_type(j) AS jt, json_type(j, '$.event_id') AS t_eid, json_type(j, '$.vehicle_id') AS t_vid,
    json_type(j, '$.event_time') AS t_et, json_type(j, '$.route_number') AS t_rn,
    json_type(j, '$.coordinates') AS t_co, json_type(j, '$.coordinates.latitude') AS t_lat,
    json_type(j, '$.coordinates.longitude') AS t_lon, json_type(j, '$.speed_kmh') AS t_sp,
    json_type(j, '$.passengers_estimated') AS t_pe, json_extract_string(j, '$.event_time') AS et_s
  FROM msgs),
checked AS (
  SELECT *,
    CASE WHEN j IS NULL OR jt <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(t_eid, 'NULL') = 'NULL' OR coalesce(t_vid, 'NULL') = 'NULL' OR coalesce(t_et, 'NULL') = 'NULL'
        THEN 'missing_field'
      WHEN t_eid <> 'VARCHAR' OR t_vid NOT IN ('BIGINT', 'UBIGINT') OR t_et <> 'VARCHAR'
        OR NOT regexp_full_match(et_s, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
        OR try_strptime(et_s, '%Y-%m-%dT%H:%M:%SZ') IS NULL
        OR coalesce(t_rn, 'NULL') NOT IN ('NULL', 'VARCHAR')
        OR (coalesce(t_co, 'NULL') <> 'NULL' AND (t_co <> 'OBJECT'
            OR coalesce(t_lat, '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR coalesce(t_lon, '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')))
        OR coalesce(t_sp, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR coalesce(t_pe, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        THEN 'bad_value' END AS reason
  FROM typed),
positions AS (
  SELECT kafka_partition, kafka_offset, received_at, json_extract_string(j, '$.event_id') AS event_id,
    CAST(json_extract(j, '$.vehicle_id') AS BIGINT) AS vehicle_id,
    json_extract_string(j, '$.route_number') AS route_number,
    strptime(et_s, '%Y-%m-%dT%H:%M:%SZ') AS event_time,
    CAST(json_extract_string(j, '$.coordinates.latitude') AS DECIMAL(9,6)) AS latitude,
    CAST(json_extract_string(j, '$.coordinates.longitude') AS DECIMAL(9,6)) AS longitude,
    CAST(json_extract_string(j, '$.speed_kmh') AS DECIMAL(6,2)) AS speed_kmh,
    CAST(json_extract_string(j, '$.passengers_estimated') AS INTEGER) AS passengers_estimated
  FROM checked WHERE reason IS NULL),
events AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
    ORDER BY received_at, kafka_partition, kafka_offset) AS rn FROM positions) WHERE rn = 1),
windows AS (
  SELECT vehicle_id, route_number, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    CASE WHEN sn > 0 THEN CAST(sign(ss) * ((2 * abs(ss * 100)::HUGEINT + sn) // (2 * sn)) / 100 AS DECIMAL(6,2)) END
      AS avg_speed_kmh,
    max_speed_kmh,
    CASE WHEN pn > 0 THEN CAST(sign(ps) * ((2 * abs(ps * 100)::HUGEINT + pn) // (2 * pn)) / 100 AS DECIMAL(10,2)) END
      AS avg_passengers_estimated,
    events_count
  FROM (SELECT vehicle_id, route_number,
      to_timestamp(floor(epoch(event_time) / 300) * 300)::TIMESTAMP AS window_start,
      sum(speed_kmh) AS ss, count(speed_kmh) AS sn, max(speed_kmh) AS max_speed_kmh,
      sum(passengers_estimated) AS ps, count(passengers_estimated) AS pn, count(*)::INT AS events_count
    FROM events GROUP BY ALL))
"""
TELEMETRY = "WITH " + MESSAGE_CTES

PARSE_POSITION_MESSAGES_SQL = TELEMETRY + "SELECT * FROM positions"
MALFORMED_POSITION_MESSAGES_SQL = TELEMETRY + """
SELECT kafka_partition, kafka_offset, received_at, payload, reason FROM checked WHERE reason IS NOT NULL"""
POSITION_WINDOW_STATS_SQL = TELEMETRY + "SELECT * FROM windows"
POSITION_DUPLICATE_EVENTS_SQL = TELEMETRY + """
SELECT event_id, count(*) AS copies,
  count(DISTINCT (vehicle_id, route_number, event_time, latitude, longitude, speed_kmh, passengers_estimated))
    AS distinct_contents,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM positions GROUP BY event_id HAVING count(*) >= 2"""
POSITION_LATENESS_PROFILE_SQL = TELEMETRY + """
, p AS (SELECT c.kafka_partition, c.kafka_offset, c.received_at, c.reason, ps.event_time
  FROM checked c LEFT JOIN positions ps USING (kafka_partition, kafka_offset))
SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS messages,
  count(*) FILTER (WHERE reason IS NULL) AS well_formed,
  count(*) FILTER (WHERE reason IS NULL AND epoch_us(received_at) - epoch_us(event_time) > 600000000) AS late_messages,
  max(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000)) FILTER (WHERE reason IS NULL)::BIGINT
    AS max_delay_sec
FROM p GROUP BY ALL"""
VEHICLES_IN_SERVICE_BY_HOUR_SQL = TELEMETRY + """
SELECT route_number, date_trunc('hour', event_time) AS event_hour, count(DISTINCT vehicle_id) AS vehicles,
  count(*) AS events
FROM events WHERE route_number IS NOT NULL GROUP BY ALL"""
VEHICLE_SERVICE_SESSIONS_SQL = TELEMETRY + """
, marked AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
    OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) >= 600000000 THEN 1 ELSE 0 END AS starts
  FROM events WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY vehicle_id ORDER BY event_time
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM marked)
SELECT vehicle_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events_count,
  avg(speed_kmh)::DOUBLE AS avg_speed_kmh, max(speed_kmh) AS max_speed_kmh
FROM numbered GROUP BY vehicle_id, session_no"""
APPROX_SPEED_EXACT_COUNTS_SQL = TELEMETRY + """
SELECT route_number, count(*) AS events FROM events
WHERE speed_kmh IS NOT NULL AND route_number IS NOT NULL GROUP BY ALL"""

MOVEMENT = "WITH " + ",".join([CLEAN_CTES, ROUTE_CTES, DIM_CTES, KEYED_CTES, MESSAGE_CTES]) + """
, matched AS (
  SELECT w.*, v.vehicle_sk, v.capacity, count(d.route_sk) AS route_matches, min(d.route_sk) AS route_sk,
    min(d.route_id_nk) AS route_id_nk
  FROM windows w LEFT JOIN dim_vehicle v ON v.vehicle_id_nk = w.vehicle_id
  LEFT JOIN dim_route d ON d.route_number = w.route_number AND d.valid_from <= w.window_start
    AND w.window_start < d.valid_to
  GROUP BY ALL),
movement AS (SELECT * FROM matched WHERE vehicle_sk IS NOT NULL AND route_matches = 1)
"""
UNRESOLVED_MOVEMENT_WINDOWS_SQL = MOVEMENT + """
SELECT vehicle_id, route_number, window_start, events_count,
  CASE WHEN vehicle_sk IS NULL THEN 'unknown_vehicle' WHEN route_matches = 0 THEN 'no_route'
       ELSE 'ambiguous_route' END AS reason
FROM matched WHERE vehicle_sk IS NULL OR route_matches <> 1"""
SPEED_BY_ROUTE_HOUR_SQL = MOVEMENT + """
SELECT route_id_nk, hour(window_start)::INT AS hour,
  (sum(avg_speed_kmh * events_count) / sum(events_count))::DOUBLE AS avg_speed_kmh,
  count(*) AS windows, sum(events_count)::BIGINT AS events
FROM movement WHERE avg_speed_kmh IS NOT NULL GROUP BY ALL"""
VEHICLE_OCCUPANCY_SQL = MOVEMENT + """
SELECT vehicle_id AS vehicle_id_nk, any_value(capacity) AS capacity,
  (sum(avg_passengers_estimated * events_count) / sum(events_count))::DOUBLE AS mean_passengers,
  CASE WHEN any_value(capacity) > 0 THEN
    (sum(avg_passengers_estimated * events_count) / sum(events_count))::DOUBLE / any_value(capacity) END AS occupancy,
  count(*) AS windows
FROM movement WHERE avg_passengers_estimated IS NOT NULL GROUP BY vehicle_id"""
SPEED_DELAY_CORRELATION_SQL = MOVEMENT + """
, speed AS (SELECT route_id_nk, CAST(window_start AS DATE) AS date, hour(window_start) AS hour,
    (sum(avg_speed_kmh * events_count) / sum(events_count))::DOUBLE AS speed
  FROM movement WHERE avg_speed_kmh IS NOT NULL GROUP BY ALL),
med AS (SELECT route_id_nk, median(ride_duration_sec)::DOUBLE AS m FROM star
  WHERE ride_duration_sec IS NOT NULL GROUP BY ALL),
delay AS (SELECT s.route_id_nk, CAST(start_time AS DATE) AS date, hour(start_time) AS hour,
    avg(ride_duration_sec - m) AS delay
  FROM star s JOIN med USING (route_id_nk) WHERE ride_duration_sec IS NOT NULL GROUP BY ALL),
cells AS (SELECT * FROM speed JOIN delay USING (route_id_nk, date, hour))
SELECT route_id_nk, count(*) AS cells,
  CASE WHEN count(*) >= 2 AND var_pop(speed) > 0 AND var_pop(delay) > 0
    THEN covar_pop(speed, delay) / sqrt(var_pop(speed) * var_pop(delay)) END AS correlation
FROM cells GROUP BY route_id_nk
UNION ALL
SELECT NULL, count(*), CASE WHEN count(*) >= 2 AND var_pop(speed) > 0 AND var_pop(delay) > 0
    THEN covar_pop(speed, delay) / sqrt(var_pop(speed) * var_pop(delay)) END
FROM cells"""
EXTEND_CALENDAR_WITH_WINDOWS_SQL = (
    "WITH " + ",".join([CLEAN_CTES, MESSAGE_CTES]) + "," + _INSTANTS.format(grain="second")
    + ", all_instants AS (SELECT ts FROM instants UNION SELECT window_start FROM windows)"
    + _CALENDAR_SELECT + " FROM all_instants"
)

POSITION_STREAM_INGEST_SQL = PARSE_POSITION_MESSAGES_SQL
VEHICLE_MOVEMENT_STREAM_SQL = TELEMETRY.replace(
    "FROM positions) WHERE rn = 1)",
    "FROM positions WHERE epoch_us(received_at) - epoch_us(event_time) <= 600000000) WHERE rn = 1)",
) + "SELECT * FROM windows"

LIVE_VEHICLE_POSITIONS_SQL = TELEMETRY + """
SELECT vehicle_id, event_time, received_at, route_number, latitude, longitude, speed_kmh, passengers_estimated
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
    ORDER BY event_time DESC, received_at, kafka_partition, kafka_offset) AS rn
  FROM positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND epoch_us(event_time) - epoch_us(received_at) <= 600000000) WHERE rn = 1"""
VEHICLE_DAILY_MILEAGE_SQL = TELEMETRY + """
, located AS (SELECT vehicle_id, event_time, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon,
    lag(event_time) OVER w AS t0, lag(latitude::DOUBLE) OVER w AS lat0, lag(longitude::DOUBLE) OVER w AS lon0
  FROM events WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, event_id)),
steps AS (SELECT *, epoch(event_time) - epoch(t0) AS seconds,
    2 * 6371 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2)
      + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2))) AS km
  FROM located)
SELECT vehicle_id, CAST(event_time AS DATE) AS service_date, count(*) AS events,
  coalesce(sum(km) FILTER (WHERE seconds < 600 AND km * 3600 <= seconds * 150), 0) AS distance_km
FROM steps GROUP BY ALL"""
RIDER_COHORT_RETENTION_SQL = WAREHOUSE + """
, registered AS (SELECT user_sk, date_trunc('month', created_at)::DATE AS cohort_month FROM dim_user),
sizes AS (SELECT cohort_month, count(*) AS n FROM registered GROUP BY ALL)
SELECT r.cohort_month, date_trunc('month', s.start_time)::DATE AS ride_month, any_value(z.n) AS cohort_riders,
  count(DISTINCT s.user_id) AS active_riders, count(DISTINCT s.user_id)::DOUBLE / any_value(z.n) AS retention,
  count(*) AS rides, sum(s.fare_amount) AS fare_total
FROM star s JOIN registered r ON r.user_sk = s.user_sk JOIN sizes z ON z.cohort_month IS NOT DISTINCT FROM r.cohort_month
GROUP BY 1, 2"""
RIDE_COMPLETION_BY_VEHICLE_MONTH_SQL = WAREHOUSE + """
SELECT vehicle_id_nk AS vehicle_id, date_trunc('month', start_time)::DATE AS ride_month, count(*) AS rides,
  count(*) FILTER (WHERE end_time IS NOT NULL) AS completed_rides,
  count(*) FILTER (WHERE end_time IS NULL) AS open_rides,
  (count(*) FILTER (WHERE end_time IS NOT NULL))::DOUBLE / count(*) AS completed_share
FROM star GROUP BY 1, 2"""
# Every ride is compared with every other of its account.
ACCOUNTS_WITH_OVERLAPPING_RIDES_SQL = WAREHOUSE + """
, r AS (SELECT user_id, ride_id, start_time, end_time FROM star WHERE end_time > start_time),
under_way AS (SELECT a.user_id, a.start_time AS moment, count(DISTINCT b.ride_id) AS n
  FROM r a JOIN r b ON b.user_id = a.user_id AND b.start_time <= a.start_time AND a.start_time < b.end_time
  GROUP BY 1, 2),
involved AS (SELECT a.user_id, count(DISTINCT a.ride_id) AS rides
  FROM r a JOIN r b ON b.user_id = a.user_id AND b.ride_id <> a.ride_id
    AND a.start_time < b.end_time AND b.start_time < a.end_time
  GROUP BY 1)
SELECT user_id, max(n) AS peak_rides, arg_max(moment, (n, -epoch_us(moment))) AS peak_at, any_value(i.rides) AS overlapping_rides
FROM under_way JOIN involved i USING (user_id) GROUP BY user_id"""

ROUTE_TRANSFERS_SQL = WAREHOUSE + """
, following AS (SELECT user_id, route_id AS from_route_id, start_time, end_time,
    lead(route_id) OVER w AS to_route_id, lead(start_time) OVER w AS next_start
  FROM star WINDOW w AS (PARTITION BY user_id ORDER BY start_time, ride_id))
SELECT from_route_id, to_route_id, count(*) AS transfers, count(DISTINCT user_id) AS riders,
  median(epoch_us(next_start) - epoch_us(end_time)) / 1e6 AS median_wait_sec
FROM following WHERE end_time > start_time AND from_route_id <> to_route_id
  AND next_start BETWEEN end_time AND end_time + INTERVAL 30 MINUTE
GROUP BY ALL"""
RIDE_BOARDING_PLACES_SQL = TELEMETRY + "," + CLEAN_CTES + """
, located AS (SELECT vehicle_id, event_time, arg_min(latitude, event_id) AS latitude, arg_min(longitude, event_id) AS longitude
  FROM events WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT r.ride_id, b.event_time AS boarding_seen_at, b.latitude AS boarding_latitude, b.longitude AS boarding_longitude,
  x.event_time AS exit_seen_at, x.latitude AS exit_latitude, x.longitude AS exit_longitude
FROM clean_rides r
LEFT JOIN located b ON b.vehicle_id = r.vehicle_id AND b.event_time = (SELECT max(event_time) FROM located l
  WHERE l.vehicle_id = r.vehicle_id AND l.event_time <= r.start_time AND l.event_time > r.start_time - INTERVAL 10 MINUTE)
LEFT JOIN located x ON x.vehicle_id = r.vehicle_id AND x.event_time = (SELECT max(event_time) FROM located l
  WHERE l.vehicle_id = r.vehicle_id AND l.event_time <= r.end_time AND l.event_time > r.end_time - INTERVAL 10 MINUTE)"""
UNRECORDED_PASSENGERS_BY_ROUTE_HOUR_SQL = MOVEMENT + """
, per_window AS (
  SELECT m.vehicle_id, m.route_number, m.window_start, any_value(m.route_id_nk) AS route_id_nk,
    any_value(m.avg_passengers_estimated) AS estimated,
    coalesce(sum(epoch_us(least(s.end_time, m.window_end)) - epoch_us(greatest(s.start_time, m.window_start)))
      FILTER (WHERE s.start_time IS NOT NULL), 0) / 3e8 AS recorded
  FROM movement m LEFT JOIN star s ON s.vehicle_id_nk = m.vehicle_id AND s.end_time > s.start_time
    AND s.start_time < m.window_end AND s.end_time > m.window_start
  WHERE m.avg_passengers_estimated IS NOT NULL GROUP BY ALL)
SELECT route_id_nk, hour(window_start)::INT AS hour, count(*) AS windows, sum(estimated)::DECIMAL(20,2) AS estimated_passengers,
  sum(recorded) AS recorded_passengers,
  CASE WHEN sum(estimated) <> 0 THEN 1 - sum(recorded) / sum(estimated)::DOUBLE END AS unrecorded_share
FROM per_window GROUP BY ALL"""
