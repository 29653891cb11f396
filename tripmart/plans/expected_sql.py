"""DuckDB reference queries that produce the expected report results for tests.

The queries reference the raw tables by name and favour readability over performance.
"""

from __future__ import annotations


def integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS {data_type}) END"


def money_sql(amount: str) -> str:
    return f"({amount})::DECIMAL(18, 2)::DECIMAL(38, 9)"


def format_timestamp_sql(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def trip_key_sql(pickup_column: str) -> str:
    return f"md5(vendorid || '-' || coalesce({format_timestamp_sql(pickup_column)}, '_null_'))"


def journey_key_sql(pickup_column: str, dropoff_column: str) -> str:
    return f"concat(vendorid, {format_timestamp_sql(pickup_column)}, {format_timestamp_sql(dropoff_column)}, pulocationid, dolocationid)"


def fare_key_sql(pickup_column: str, dropoff_column: str) -> str:
    return f"concat({journey_key_sql(pickup_column, dropoff_column)}, fare_amount::DECIMAL(18, 2), trip_distance::DECIMAL(18, 2))"


_PAYMENT_DESCRIPTION = """CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END"""


def _staging_sql(table: str, prefix: str, trip_type: str, ehail_fee: str) -> str:
    return f"""
SELECT * FROM (
  SELECT {trip_key_sql(f"{prefix}_pickup_datetime")} AS tripid,
         {integer_sql("vendorid")} AS vendorid, {integer_sql("ratecodeid")} AS ratecodeid,
         {integer_sql("pulocationid")} AS pickup_locationid, {integer_sql("dolocationid")} AS dropoff_locationid,
         {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag, passenger_count::BIGINT AS passenger_count, {money_sql("trip_distance")} AS trip_distance,
         ({trip_type})::BIGINT AS trip_type, {money_sql("fare_amount")} AS fare_amount, {money_sql("extra")} AS extra,
         {money_sql("mta_tax")} AS mta_tax, {money_sql("tip_amount")} AS tip_amount, {money_sql("tolls_amount")} AS tolls_amount,
         {money_sql(ehail_fee)} AS ehail_fee, {money_sql("improvement_surcharge")} AS improvement_surcharge,
         {money_sql("total_amount")} AS total_amount, coalesce(payment_type, 0)::BIGINT AS payment_type,
         {_PAYMENT_DESCRIPTION} AS payment_type_description
  FROM {table} raw WHERE raw.vendorid IS NOT NULL)
QUALIFY 1 = row_number() OVER (PARTITION BY tripid ORDER BY pickup_locationid, dropoff_locationid, fare_amount,
  passenger_count, ratecodeid, dropoff_datetime, store_and_fwd_flag, trip_distance, trip_type, extra, mta_tax,
  tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type)"""


STAGED_GREEN_TRIPS = _staging_sql(
    "green_tripdata", "lpep", integer_sql("trip_type::VARCHAR"), "ehail_fee"
)
STAGED_YELLOW_TRIPS = _staging_sql("yellow_tripdata", "tpep", "1", "0")

STAGED_TRIPS = f"""
SELECT 'stg_green_trips' AS model, 'Green' AS service_type, * FROM ({STAGED_GREEN_TRIPS})
UNION ALL SELECT 'stg_yellow_trips', 'Yellow', * FROM ({STAGED_YELLOW_TRIPS})"""

RAW_TRIPS = f"""
SELECT *, {integer_sql("pulocationid")} AS pickup_locationid, {integer_sql("dolocationid")} AS dropoff_locationid FROM (
  SELECT 'Green' AS service_type, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff, *
  FROM green_tripdata
  UNION ALL BY NAME
  SELECT 'Yellow' AS service_type, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, *
  FROM yellow_tripdata)"""


def join_known_zones_sql(trips_query: str) -> str:
    return f"""
SELECT t.*, p.borough AS pickup_borough, p.zone AS pickup_zone, d.borough AS dropoff_borough, d.zone AS dropoff_zone
FROM ({trips_query}) t
JOIN zone_lookup p ON p.locationid = t.pickup_locationid AND p.borough <> 'Unknown'
JOIN zone_lookup d ON d.locationid = t.dropoff_locationid AND d.borough <> 'Unknown'"""


def fact_trips_sql(staging_query: str) -> str:
    leading_columns = """tripid, vendorid, service_type, ratecodeid, pickup_locationid, pickup_borough, pickup_zone,
        dropoff_locationid, dropoff_borough, dropoff_zone"""
    return f"SELECT {leading_columns}, * EXCLUDE (model, {leading_columns}) FROM ({join_known_zones_sql(staging_query)})"


FACT_TRIPS = fact_trips_sql(STAGED_TRIPS)

_OTHER_REVENUE = ", ".join(
    f"sum({name}) AS revenue_monthly_{name}"
    for name in "extra mta_tax tip_amount tolls_amount ehail_fee improvement_surcharge total_amount".split()
)
MONTHLY_ZONE_REVENUE = f"""
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare, {_OTHER_REVENUE}, count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count, avg(trip_distance)::DOUBLE AS avg_monthly_trip_distance
FROM ({FACT_TRIPS}) GROUP BY ALL"""

BOROUGH_FLOW_MATRIX = f"""
SELECT service_type, pickup_borough, dropoff_borough, count(*) AS trips, sum(total_amount) AS total_amount,
       avg(trip_distance)::DOUBLE AS avg_trip_distance,
       avg(epoch(date_trunc('minute', dropoff_datetime) - date_trunc('minute', pickup_datetime)) / 60) AS avg_minutes
FROM ({FACT_TRIPS}) GROUP BY ALL"""

_MONTHLY_TOTALS = f"""
SELECT revenue_zone, revenue_month, service_type, revenue_monthly_total_amount AS total_amount
FROM ({MONTHLY_ZONE_REVENUE}) WHERE revenue_month IS NOT NULL"""

TOP_REVENUE_ZONES = f"""
SELECT revenue_month, service_type,
       row_number() OVER (one_month ORDER BY total_amount DESC, revenue_zone)::INTEGER AS zone_rank,
       revenue_zone, total_amount,
       total_amount::DOUBLE / nullif(sum(total_amount) OVER one_month, 0)::DOUBLE AS revenue_share
FROM ({_MONTHLY_TOTALS}) WHERE total_amount IS NOT NULL
WINDOW one_month AS (PARTITION BY revenue_month, service_type)
QUALIFY zone_rank <= 5"""

ZONE_REVENUE_GROWTH = f"""
WITH totals AS ({_MONTHLY_TOTALS})
SELECT t.*, p.total_amount AS previous_total,
       CASE WHEN p.total_amount > 0 THEN (t.total_amount - p.total_amount)::DOUBLE / p.total_amount END AS growth,
       sum(t.total_amount) OVER (PARTITION BY t.revenue_zone, t.service_type, year(t.revenue_month)
                                 ORDER BY t.revenue_month) AS year_to_date
FROM totals t LEFT JOIN totals p ON p.revenue_zone IS NOT DISTINCT FROM t.revenue_zone
  AND p.service_type = t.service_type AND p.revenue_month + INTERVAL 1 MONTH = t.revenue_month"""

PAYMENT_MIX = f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY service_type, pickup_month) AS trip_share FROM (
  SELECT service_type, date_trunc('month', pickup)::DATE AS pickup_month,
         {_PAYMENT_DESCRIPTION} AS payment_type_description, count(*) AS trips,
         sum({money_sql("tip_amount")}) AS tip_amount, sum({money_sql("total_amount")}) AS total_amount
  FROM ({RAW_TRIPS}) GROUP BY ALL)"""

REPEATED_TRIP_KEYS = f"""
SELECT model, tripid, count(*) AS n_records FROM (
  SELECT lower(service_type) || '_tripdata' AS model, {trip_key_sql("pickup")} AS tripid
  FROM ({RAW_TRIPS}) WHERE vendorid IS NOT NULL
  UNION ALL SELECT 'fact_trips', tripid FROM ({FACT_TRIPS}))
GROUP BY ALL HAVING count(*) > 1"""

TRIPS_WITHOUT_FARE = f"""
SELECT model, tripid, pickup_datetime, total_amount FROM ({STAGED_TRIPS}) WHERE fare_amount IS NULL"""

NEGATIVE_FARES = f"""
SELECT model, tripid, pickup_datetime, fare_amount, total_amount, payment_type
FROM ({STAGED_TRIPS}) WHERE fare_amount < 0"""

UNACCEPTED_PAYMENT_TYPES = f"""
SELECT model, payment_type, count(*) AS n_records
FROM ({STAGED_TRIPS}) WHERE payment_type NOT BETWEEN 1 AND 6 GROUP BY ALL"""

ZONES_NOT_IN_LOOKUP = f"""
SELECT * FROM (
  SELECT model, unnest(['pickup_locationid', 'dropoff_locationid']) AS column_name, tripid,
         unnest([pickup_locationid, dropoff_locationid]) AS locationid
  FROM ({STAGED_TRIPS}))
WHERE locationid IS NOT NULL AND locationid NOT IN (SELECT locationid::BIGINT FROM zone_lookup)"""

CHECK_REPORT = f"""
WITH staged AS ({STAGED_TRIPS}),
declared AS (
  SELECT unnest(['stg_green_trips', 'stg_yellow_trips']) AS model, check_name, column_name,
         unnest([green, 'warn']) AS severity
  FROM (VALUES ('unique', 'tripid', 'warn'), ('not_null', 'tripid', 'warn'),
               ('relationships', 'pickup_locationid', 'warn'), ('relationships', 'dropoff_locationid', 'error'),
               ('accepted_values', 'payment_type', 'warn')) checks(check_name, column_name, green)
  UNION ALL SELECT 'monthly_zone_revenue', 'not_null', 'revenue_monthly_total_amount', 'error'),
failed AS (
  SELECT model, 'unique' AS check_name, 'tripid' AS column_name FROM staged GROUP BY model, tripid HAVING count(*) > 1
  UNION ALL SELECT model, 'not_null', 'tripid' FROM staged WHERE tripid IS NULL
  UNION ALL SELECT model, 'relationships', column_name FROM ({ZONES_NOT_IN_LOOKUP})
  UNION ALL SELECT model, 'accepted_values', 'payment_type' FROM ({UNACCEPTED_PAYMENT_TYPES})
  UNION ALL SELECT 'monthly_zone_revenue', 'not_null', 'revenue_monthly_total_amount'
            FROM ({MONTHLY_ZONE_REVENUE}) WHERE revenue_monthly_total_amount IS NULL)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM (
  SELECT declared.*, count(failed.model) AS failures
  FROM declared LEFT JOIN failed USING (model, check_name, column_name) GROUP BY ALL)"""

TRIP_OUTCOMES = f"""
WITH raw AS (SELECT service_type, {trip_key_sql("pickup")} AS tripid, {money_sql("total_amount")} AS total FROM ({RAW_TRIPS})),
staged AS (SELECT service_type, tripid, total_amount AS total FROM ({STAGED_TRIPS})),
facts AS (SELECT service_type, tripid, total_amount AS total FROM ({FACT_TRIPS}))
SELECT service_type, outcome, count(*) AS row_count, sum(total) AS total_amount FROM (
  SELECT *, 'no_vendor' AS outcome FROM raw WHERE tripid IS NULL
  UNION ALL SELECT *, 'duplicate' FROM (SELECT * FROM raw WHERE tripid IS NOT NULL EXCEPT ALL SELECT * FROM staged)
  UNION ALL SELECT *, 'unknown_zone' FROM (SELECT * FROM staged EXCEPT ALL SELECT * FROM facts)
  UNION ALL SELECT *, 'kept' FROM facts)
GROUP BY ALL"""

LATE_TRIPS = f"""
SELECT filename, count(*) AS row_count, count(*) FILTER (trip_month = file_month) AS in_month_rows,
       count(*) FILTER (trip_month < file_month) AS late_rows, count(*) FILTER (trip_month > file_month) AS future_rows,
       count(*) FILTER (pickup IS NULL) AS undated_rows, count(DISTINCT pickup::DATE) AS pickup_days,
       (max(file_month - pickup::DATE) FILTER (trip_month < file_month))::INTEGER AS max_days_late
FROM (SELECT *, date_trunc('month', pickup) AS trip_month,
             (regexp_extract(filename, '[0-9]+-[0-9]+') || '-01')::DATE AS file_month FROM ({RAW_TRIPS}))
GROUP BY ALL"""

IDENTITY_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{service}' AS service, count(*) AS row_count,
       count(DISTINCT (vendorid, pickup, dropoff, pulocationid, dolocationid)) AS five_field_trips,
       count(DISTINCT {journey_key_sql("pickup", "dropoff")}) AS five_field_ids,
       count(DISTINCT (vendorid, pickup, dropoff, pulocationid, dolocationid, fare_amount, trip_distance))
         AS seven_field_trips,
       count(DISTINCT {fare_key_sql("pickup", "dropoff")}) AS seven_field_ids,
       count(DISTINCT (vendorid, pickup)) FILTER (vendorid IS NOT NULL) AS staging_keys
FROM ({RAW_TRIPS}) WHERE lower(service_type) = '{service}'"""
    for service in ("green", "yellow")
)

COLUMN_PROFILE = " UNION ALL ".join(f"""
SELECT table_name, column_name, ordinal_position::INTEGER AS column_position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      ELSE 'timestamp_ntz' END AS data_type,
       non_null_count, (SELECT count(*) FROM {table}) AS row_count
FROM information_schema.columns
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count)
  USING (column_name)
WHERE table_name = '{table}'""" for table in ("green_tripdata", "yellow_tripdata"))

FIRST_TRIPS = (
    "SELECT * FROM yellow_tripdata ORDER BY tpep_pickup_datetime, COLUMNS(*) LIMIT 10"
)

TRIP_LOCATIONS = "SELECT pulocationid AS pickup_location, dolocationid AS dropoff_location FROM yellow_tripdata"

VENDOR_TRIP_COUNT = f"""
SELECT count(*) AS trips FROM yellow_tripdata
WHERE tpep_pickup_datetime::DATE BETWEEN '2019-06-01' AND '2020-12-31' AND {integer_sql("vendorid")} = 1"""

BUSIEST_ROUTES = f"""
SELECT pickup_locationid, dropoff_locationid, count(*) AS trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM ({RAW_TRIPS}) WHERE pickup_locationid IS NOT NULL AND dropoff_locationid IS NOT NULL
GROUP BY pickup_locationid, dropoff_locationid QUALIFY trips * 1000 >= total_trips"""
