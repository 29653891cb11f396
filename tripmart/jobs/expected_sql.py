"""DuckDB reference queries that define the expected job outputs for tests.

For incremental jobs, a single query computes the final table state after all loads.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from tripmart.functions.names import snake_case
from tripmart.jobs.ride_api import RIDE_FIELDS
from tripmart.plans.expected_sql import (
    CHECK_REPORT,
    FACT_TRIPS,
    MONTHLY_ZONE_REVENUE,
    STAGED_GREEN_TRIPS,
    STAGED_TRIPS,
    STAGED_YELLOW_TRIPS,
    fact_trips_sql,
    fare_key_sql,
    integer_sql,
    money_sql,
)
from tripmart.schemas import SERVICES, Service

_NUMBER_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
_TIMESTAMP_PATTERN = (
    " *[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] *"
)


def safe_cast_sql(expr: str, data_type: str) -> str:
    """Return SQL that casts the string expression ``expr`` to the given Spark type, or null if invalid."""
    match data_type:
        case "string":
            return expr
        case "int" | "bigint":
            return integer_sql(expr, data_type)
        case "timestamp" | "timestamp_ntz":
            return f"CASE WHEN regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') THEN try_cast(trim({expr}) AS TIMESTAMP) END"
        case "boolean":
            return f"CASE lower(trim({expr})) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN try_cast(trim({expr}) AS {data_type}) END"


TEST_RUN_FACTS = fact_trips_sql(
    f"SELECT * FROM ({STAGED_TRIPS}) QUALIFY row_number() OVER (PARTITION BY model ORDER BY tripid) <= 100"
)

BUILD_REPORT = f"""
WITH checks AS ({CHECK_REPORT}),
models AS (
  SELECT *, model IN ('fact_trips', 'monthly_zone_revenue')
            AND EXISTS (FROM checks WHERE starts_with(checks.model, 'stg_') AND status = 'error') AS is_skipped
  FROM (SELECT 'stg_green_trips' AS model, 'view' AS materialization, count(*) AS built FROM ({STAGED_GREEN_TRIPS})
        UNION ALL SELECT 'stg_yellow_trips', 'view', count(*) FROM ({STAGED_YELLOW_TRIPS})
        UNION ALL SELECT 'dim_zones', 'table', count(*) FROM zone_lookup
        UNION ALL SELECT 'fact_trips', 'table', count(*) FROM ({FACT_TRIPS})
        UNION ALL SELECT 'monthly_zone_revenue', 'table', count(*) FROM ({MONTHLY_ZONE_REVENUE})))
SELECT model, materialization, if(is_skipped, 'skipped', 'built') AS status, if(is_skipped, NULL, built) AS row_count,
       if(is_skipped, NULL, count(*) FILTER (checks.status = 'warn')) AS warnings,
       if(is_skipped, NULL, count(*) FILTER (checks.status = 'error')) AS errors
FROM models LEFT JOIN checks USING (model) GROUP BY model, materialization, is_skipped, built"""

MART_CHANGES = f"""
WITH early_green AS (SELECT * FROM green_tripdata WHERE regexp_extract(filename, '[0-9]+-[0-9]+') <= '2019-05'),
early_yellow AS (SELECT * FROM yellow_tripdata WHERE regexp_extract(filename, '[0-9]+-[0-9]+') <= '2019-05'),
o AS (WITH green_tripdata AS (FROM early_green), yellow_tripdata AS (FROM early_yellow) {MONTHLY_ZONE_REVENUE}),
n AS ({MONTHLY_ZONE_REVENUE})
SELECT coalesce(o.revenue_zone, n.revenue_zone) AS revenue_zone,
       coalesce(o.revenue_month, n.revenue_month) AS revenue_month,
       coalesce(o.service_type, n.service_type) AS service_type,
       CASE WHEN o.service_type IS NULL THEN 'added' WHEN n.service_type IS NULL THEN 'removed' ELSE 'restated' END
         AS change_type,
       o.total_monthly_trips AS trips_before, n.total_monthly_trips AS trips_after,
       o.revenue_monthly_total_amount AS total_before, n.revenue_monthly_total_amount AS total_after
FROM o FULL JOIN n ON o.revenue_zone IS NOT DISTINCT FROM n.revenue_zone
  AND o.revenue_month IS NOT DISTINCT FROM n.revenue_month AND o.service_type = n.service_type
WHERE trips_before IS DISTINCT FROM trips_after OR total_before IS DISTINCT FROM total_after"""

_RENAMED_ARCHIVE = """
SELECT service, archive_year, vendor_id AS vendorid,
       if(service = 'yellow', pickup_datetime, NULL) AS tpep_pickup_datetime,
       if(service = 'yellow', dropoff_datetime, NULL) AS tpep_dropoff_datetime,
       if(service = 'green', pickup_datetime, NULL) AS lpep_pickup_datetime,
       if(service = 'green', dropoff_datetime, NULL) AS lpep_dropoff_datetime,
       passenger_count, trip_distance, rate_code AS ratecodeid, store_and_fwd_flag, pickup_location_id AS pulocationid,
       dropoff_location_id AS dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       imp_surcharge AS improvement_surcharge, total_amount, ehail_fee, trip_type
FROM archive_trips"""

IMPORTED_ARCHIVE = f"{_RENAMED_ARCHIVE} WHERE archive_year IN (2019, 2020)"

ARCHIVE_REVENUE = f"""
WITH imported AS ({_RENAMED_ARCHIVE}),
green_tripdata AS (FROM imported WHERE service = 'green'), yellow_tripdata AS (FROM imported WHERE service = 'yellow')
{MONTHLY_ZONE_REVENUE}"""

EXPORTED_MONTHS = """
SELECT service, date_trunc('month', pickup_datetime)::DATE AS month_start,
       service || strftime(pickup_datetime, '_tripdata_%Y-%m.csv') AS file_name,
       service || strftime(pickup_datetime, '_tripdata_%Y_%m') AS table_name, count(*) AS row_count
FROM archive_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""

PARTITION_SIZES = """
SELECT 'yellow_tripdata_partitioned' AS table_name,
       coalesce(strftime(tpep_pickup_datetime, '%Y%m%d'), '__NULL__') AS partition_id, count(*) AS total_rows
FROM yellow_tripdata GROUP BY ALL ORDER BY total_rows DESC"""

TOTALS_BY_DROPOFF_DAY_AND_VENDOR = f"""
SELECT tpep_dropoff_datetime::DATE AS dropoff_day, vendorid, count(*) AS trips,
       sum({money_sql("total_amount")}) AS total_amount
FROM yellow_tripdata GROUP BY ALL"""

VENDORS_BY_PICKUP_DAYS = """
SELECT vendorid, count(*) AS trips FROM yellow_tripdata
WHERE tpep_pickup_datetime::DATE BETWEEN '2019-01-01' AND '2019-01-30' GROUP BY ALL"""

VENDORS_BY_DROPOFF_TIMESTAMPS = """
SELECT vendorid, count(*) AS trips FROM yellow_tripdata
WHERE tpep_dropoff_datetime BETWEEN '2024-03-01 00:00:00' AND '2024-03-15 00:00:00' GROUP BY ALL"""

FILE_CONTROL_TOTALS = f"""
SELECT filename, count(*) AS row_count, count(vendorid) AS vendor_rows, min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup, sum({money_sql("total_amount")}) AS total_amount
FROM yellow_tripdata GROUP BY ALL"""


def parsed_lines_sql(service: Service, schema: StructType | None = None) -> str:
    """Return SQL that parses the service's data lines into ``fields`` and typed columns.

    ``misfit`` holds the name of the first column that fails to cast.
    """
    typed_columns, cast_checks = [], []
    for position, field in enumerate(schema or service.layout, start=1):
        raw_value = f"nullif(fields[{position}], '')"
        typed_columns.append(
            f"{safe_cast_sql(raw_value, field.dataType.simpleString())} AS {field.name}"
        )
        cast_checks.append(
            f"if({raw_value} IS NOT NULL AND {field.name} IS NULL, '{field.name}', NULL)"
        )
    return f"""
SELECT *, len(fields) - {len(service.layout)} AS surplus, coalesce({", ".join(cast_checks)}) AS misfit FROM (
  SELECT *, {", ".join(typed_columns)} FROM (
    SELECT *, string_split(line_text, ',') AS fields FROM trip_file_lines
    WHERE starts_with(filename, '{service.name}_') AND line_no <> 1))"""


BAD_LINES = " UNION ALL ".join(
    f"""
SELECT chunk_id, line_no, filename,
       CASE WHEN surplus < 0 THEN 'short' WHEN surplus > 0 THEN 'long' ELSE 'mistyped' END AS fault,
       len(fields)::INTEGER AS field_count, if(surplus = 0, misfit, NULL) AS column_name, line_text
FROM ({parsed_lines_sql(service)}) WHERE surplus <> 0 OR misfit IS NOT NULL"""
    for service in SERVICES.values()
)

_LINE_IDS = " UNION ALL ".join(
    f"""SELECT filename, '{service.name}' || {fare_key_sql(service.pickup, service.dropoff)} AS id,
               surplus <> 0 OR misfit IS NOT NULL AS is_bad FROM ({parsed_lines_sql(service)})"""
    for service in SERVICES.values()
)
LOAD_AUDIT = f"""
WITH judged AS (SELECT *, NOT bool_or(is_bad) OVER (PARTITION BY filename) AS accepted FROM ({_LINE_IDS})),
placed AS (SELECT *, filename = min(filename) FILTER (accepted) OVER (PARTITION BY id) AS is_new FROM judged),
files AS (
  SELECT filename, count(id) AS data_lines, count(*) FILTER (is_bad) AS bad_lines,
         count(*) FILTER (accepted AND is_new) AS rows_inserted,
         count(*) FILTER (accepted AND NOT is_new) AS rows_skipped
  FROM (SELECT DISTINCT filename FROM trip_file_lines) LEFT JOIN placed USING (filename) GROUP BY ALL)
SELECT filename, if(bad_lines > 0, 'rejected', 'loaded') AS status, * EXCLUDE (filename),
       (sum(rows_inserted) OVER (PARTITION BY split_part(filename, '_', 1) ORDER BY filename))::BIGINT AS table_rows
FROM files WHERE NOT starts_with(filename, 'fhv')"""


def infer_type_sql(expr: str) -> str:
    when_clauses = (
        f"WHEN count({safe_cast_sql(expr, data_type)}) = count({expr}) THEN '{data_type}'"
        for data_type in ("bigint", "double", "boolean", "timestamp")
    )
    return f"CASE WHEN count({expr}) = 0 THEN 'string' {' '.join(when_clauses)} ELSE 'string' END"


FILE_SCHEMAS = f"""
WITH split AS (SELECT filename, line_no, string_split(line_text, ',') AS fields FROM trip_file_lines),
header AS (
  SELECT filename, len(fields) AS width, unnest(fields) AS column_name,
         generate_subscripts(fields, 1)::INTEGER AS column_position
  FROM (SELECT DISTINCT filename, fields FROM split WHERE line_no = 1)),
cells AS (
  SELECT header.*, nullif(fields[column_position], '') AS cell
  FROM header LEFT JOIN split ON split.filename = header.filename AND len(fields) = width AND line_no <> 1)
SELECT filename, column_position, column_name, {infer_type_sql("cell")} AS inferred_type, count(cell) AS filled_values
FROM cells GROUP BY filename, column_position, column_name"""

_PULLS = """
responses AS (
  SELECT *, coalesce(http_status = 200 AND json_type(if(json_valid(body), body, NULL)) = 'ARRAY', false) AS is_good
  FROM ride_api_pages WHERE page_no >= 1),
contents AS (SELECT feed_id, run_no, page_no, arg_min(body, attempt) AS body FROM responses WHERE is_good GROUP BY ALL),
unbroken AS (
  SELECT * FROM contents WHERE json_array_length(body) > 0
  QUALIFY page_no = row_number() OVER (PARTITION BY feed_id, run_no ORDER BY page_no)),
stops AS (
  SELECT feed_id, run_no, (count(page_no) + 1)::INTEGER AS page_no
  FROM (SELECT DISTINCT feed_id, run_no FROM ride_api_pages) LEFT JOIN unbroken USING (feed_id, run_no) GROUP BY 1, 2),
pulls AS (
  SELECT feed_id, run_no, if(body IS NULL, 'failed', 'complete') AS status, page_no AS stop_page
  FROM stops LEFT JOIN contents USING (feed_id, run_no, page_no)),
fetched AS (
  SELECT * FROM (SELECT feed_id, run_no, unnest(json_extract(body, '$[*]')) AS record FROM unbroken)
  WHERE json_type(record) = 'OBJECT'),
records AS (SELECT fetched.* FROM fetched JOIN pulls USING (feed_id, run_no) WHERE status = 'complete')"""


def _record_field_sql(key: str, data_type: str) -> str:
    raw_value = f"(record ->> '{key}')"
    return f"{safe_cast_sql(raw_value, data_type)} AS {snake_case(key)}"


_RIDE_VALUES = ", ".join(
    _record_field_sql(key, data_type.simpleString())
    for key, data_type in RIDE_FIELDS.items()
)
_RIDES = f"""{_PULLS},
rides AS (SELECT feed_id, run_no AS load_id, {_RIDE_VALUES} FROM records),
current_rides AS (
  SELECT * FROM rides
  SEMI JOIN (SELECT feed_id, max(run_no) AS load_id FROM pulls WHERE status = 'complete' GROUP BY ALL)
  USING (feed_id, load_id)),
appended AS (
  SELECT * FROM rides
  QUALIFY load_id = min(load_id) OVER (PARTITION BY feed_id, {", ".join(map(snake_case, RIDE_FIELDS))})
    AND trip_dropoff_date_time >= greatest(TIMESTAMP '2009-06-15', max(trip_dropoff_date_time) OVER (
      PARTITION BY feed_id ORDER BY load_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))"""

PULL_REPORT = f"""
WITH {_PULLS}
SELECT p.*,
       (SELECT count(*) FROM fetched f WHERE f.feed_id = p.feed_id AND f.run_no = p.run_no) AS records_fetched,
       (SELECT count(*) FROM responses r
        WHERE r.feed_id = p.feed_id AND r.run_no = p.run_no AND r.page_no <= p.stop_page AND NOT r.is_good)
         AS failed_requests
FROM pulls p"""

CURRENT_RIDES = f"WITH {_RIDES} SELECT * FROM current_rides"

INCREMENTAL_RIDES = f"WITH {_RIDES} SELECT * FROM appended"

CURSOR_REPORT = f"""
WITH {_RIDES},
seen AS (SELECT feed_id, run_no, count(*) AS seen FROM records GROUP BY ALL),
loaded AS (
  SELECT feed_id, load_id AS run_no, count(*) AS loaded, min(trip_dropoff_date_time) AS earliest_loaded,
         max(trip_dropoff_date_time) AS latest FROM appended GROUP BY ALL)
SELECT feed_id, run_no,
       CASE WHEN status = 'failed' THEN status WHEN loaded.loaded > 0 THEN 'loaded' ELSE 'nothing_new' END AS status,
       coalesce(seen.seen, 0) AS records_seen, coalesce(loaded.loaded, 0) AS rows_loaded, earliest_loaded,
       coalesce(max(latest) OVER (PARTITION BY feed_id ORDER BY run_no), TIMESTAMP '2009-06-15') AS mark_after
FROM pulls LEFT JOIN seen USING (feed_id, run_no) LEFT JOIN loaded USING (feed_id, run_no)"""

RIDES_WITH_EVOLVED_SCHEMA = f"""
WITH {_PULLS}
SELECT feed_id, run_no AS load_id, {_record_field_sql("vendor_name", "string")},
       {_record_field_sql("Trip_Pickup_DateTime", "timestamp")}, {_record_field_sql("Total_Amt", "double")},
       {_record_field_sql("Cab_ModelYear", "bigint")}, {_record_field_sql("ShiftStart", "string")},
       {_record_field_sql("isShared", "boolean")}
FROM records"""

MEAN_RIDE_MINUTES = f"""
WITH {_RIDES}
SELECT count(*) AS rides, count(duration) AS timed_rides, avg(epoch(duration) / 60) AS avg_minutes
FROM (SELECT date_trunc('minute', trip_dropoff_date_time) - date_trunc('minute', trip_pickup_date_time) AS duration
      FROM current_rides)"""

FIELD_TYPES = rf"""
WITH {_PULLS},
cells AS (SELECT unnest(json_keys(record)) AS field_name, unnest(record ->> '$.*') AS cell FROM records)
SELECT field_name,
       lower(regexp_replace(regexp_replace(field_name, '([a-z0-9])([A-Z])', '\1_\2', 'g'), '[^A-Za-z0-9]', '_', 'g'))
         AS column_name,
       {infer_type_sql("cell")} AS detected_type, count(*) AS present_count, count(cell) AS non_null_count
FROM cells GROUP BY field_name"""

VENDOR_TOTALS_PER_FORMAT = f"""
WITH {_RIDES}
SELECT unnest(['parquet', 'csv', 'jsonl']) AS file_format, * FROM (
  SELECT vendor_name, count(*) AS rides, count(store_and_forward) AS flagged_rides,
         sum({money_sql("total_amt")}) AS total_amt, min(trip_pickup_date_time) AS first_pickup,
         max(trip_dropoff_date_time) AS last_dropoff
  FROM current_rides GROUP BY ALL)"""


def _product_columns_sql(*field_names: str) -> str:
    columns = (
        f"if(list_contains(json_keys(product), '{n}'), product ->> '{n}', 'N/A') AS {n}"
        for n in field_names
    )
    return f"""
SELECT response_id, product_idx, {", ".join(columns)} FROM (
  SELECT response_id, (generate_subscripts(products, 1) - 1)::INTEGER AS product_idx, unnest(products) AS product
  FROM (SELECT response_id, json_extract(if(json_valid(body), body, NULL), '$.products[*]') AS products
        FROM product_feeds))
WHERE json_type(product) = 'OBJECT'"""


PRODUCT_COLUMNS = _product_columns_sql("title", "brand", "stock", "warranty")

BRAND_PRICES = f"""
SELECT brand, sign(millionths) * ((abs(millionths) + 5000 * prices) // (10000 * prices)) / 100 AS avg_price FROM (
  SELECT brand, (sum(amount) * 1000000)::HUGEINT AS millionths, nullif(count(amount), 0) AS prices
  FROM (SELECT brand, {safe_cast_sql("price", "DECIMAL(24, 6)")} AS amount FROM ({_product_columns_sql("brand", "price")}))
  GROUP BY ALL)
ORDER BY avg_price DESC NULLS LAST"""

PASSENGERS = """
SELECT delivery_id, list_idx, passenger.name, passenger.rating FROM (
  SELECT delivery_id, (generate_subscripts(ride.passengers, 1) - 1)::INTEGER AS list_idx,
         unnest(ride.passengers) AS passenger
  FROM ride_documents)"""

FLAT_RIDES = f"""
SELECT delivery_id, ride.vendor_name, ride.record_hash, {safe_cast_sql("ride.time.pickup", "timestamp")} AS time__pickup,
       {safe_cast_sql("ride.time.dropoff", "timestamp")} AS time__dropoff,
       ride.coordinates.start.lon AS coordinates__start__lon, ride.coordinates.start.lat AS coordinates__start__lat,
       ride.coordinates."end".lon AS coordinates__end__lon, ride.coordinates."end".lat AS coordinates__end__lat
FROM ride_documents"""

_LATEST_RIDES = f"""
SELECT flat.*, load_no FROM ({FLAT_RIDES}) flat JOIN ride_documents USING (delivery_id) WHERE record_hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_hash ORDER BY load_no DESC, delivery_id DESC) = 1"""

MERGED_RIDES = f"""
SELECT record_hash, list_idx, load_no, delivery_id, vendor_name, time__dropoff, name, rating
FROM ({_LATEST_RIDES}) LEFT JOIN ({PASSENGERS}) USING (delivery_id)"""

RIDE_TABLE_GROWTH = """
SELECT *, (sum(rows_added) OVER (PARTITION BY table_name ORDER BY load_no))::BIGINT AS rows_total FROM (
  SELECT load_no, 'rides' AS table_name, count(*) AS rows_added FROM ride_documents GROUP BY load_no
  UNION ALL
  SELECT load_no, 'rides__passengers', sum(coalesce(len(ride.passengers), 0))::BIGINT
  FROM ride_documents GROUP BY load_no)"""

KEYED_RIDES = f"""
WITH RECURSIVE loads AS (
  SELECT load_no, row_number() OVER (ORDER BY load_no) AS turn, list(ride.record_hash) AS hashes,
         count(DISTINCT ride.record_hash) = count(*) AS is_clean
  FROM ride_documents GROUP BY load_no),
offers(turn, load_no, accepted, held) AS (
  SELECT 0::BIGINT, NULL::INTEGER, false, []::VARCHAR[]
  UNION ALL
  SELECT l.turn, l.load_no, is_clean AND NOT list_has_any(held, hashes),
         if(is_clean AND NOT list_has_any(held, hashes), held || hashes, held)
  FROM offers o JOIN loads l ON l.turn = o.turn + 1)
SELECT record_hash, vendor_name, time__pickup AS pickup_time, time__dropoff AS dropoff_time,
       coordinates__start__lon AS start_lon, coordinates__start__lat AS start_lat,
       coordinates__end__lon AS end_lon, coordinates__end__lat AS end_lat, load_no
FROM ({FLAT_RIDES}) JOIN ride_documents USING (delivery_id)
WHERE load_no IN (SELECT load_no FROM offers WHERE accepted)"""

CURRENT_PAYMENTS = """
SELECT record_hash, update_id, load_no, updated_at, payment_status, amount
FROM payment_updates WHERE record_hash IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY record_hash ORDER BY load_no DESC, updated_at DESC NULLS LAST, update_id DESC)"""

RIDE_PAYMENT_SUMMARY = f"""
SELECT vendor_name, payment_status, count(DISTINCT record_hash) AS rides,
       (sum(amount) FILTER (coalesce(list_idx, 0) = 0))::DECIMAL(38, 9) AS amount, count(list_idx) AS passengers,
       avg(rating) AS avg_rating
FROM ({MERGED_RIDES}) LEFT JOIN ({CURRENT_PAYMENTS}) USING (record_hash) GROUP BY vendor_name, payment_status"""

PAYMENT_MERGE_REPORT = """
WITH versions AS (
  SELECT * FROM payment_updates WHERE record_hash IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY record_hash, load_no ORDER BY updated_at DESC NULLS LAST, update_id DESC)),
outcomes AS (
  SELECT n.load_no,
         CASE WHEN o.load_no IS NULL THEN 'inserted'
              WHEN n.payment_status IS DISTINCT FROM o.payment_status OR n.amount IS DISTINCT FROM o.amount
              THEN 'updated' ELSE 'unchanged' END AS outcome
  FROM versions n ASOF LEFT JOIN versions o ON n.record_hash = o.record_hash AND n.load_no > o.load_no
  UNION ALL SELECT load_no, if(record_hash IS NULL, 'keyless', 'keyed') FROM payment_updates)
SELECT *, (sum(inserted) OVER (ORDER BY load_no))::BIGINT AS table_rows FROM (
  SELECT load_no, count(*) FILTER (outcome IN ('keyed', 'keyless')) AS rows_received,
         count(*) FILTER (outcome = 'keyless') AS keyless_rows, count(*) FILTER (outcome = 'inserted') AS inserted,
         count(*) FILTER (outcome = 'updated') AS updated, count(*) FILTER (outcome = 'unchanged') AS unchanged
  FROM outcomes GROUP BY load_no)"""

PICKUP_TIMES = f"""
SELECT DISTINCT update_id, coalesce(from_fields, from_epoch) AS pickup_at,
       CASE WHEN from_fields IS NOT NULL THEN 'fields' WHEN from_epoch IS NOT NULL THEN 'epoch' ELSE 'none' END
         AS time_source
FROM (SELECT update_id, {safe_cast_sql("pickup_date || ' ' || pickup_time", "timestamp")} AS from_fields,
             make_timestamp(if(pickup_epoch BETWEEN 0 AND 253402300799, pickup_epoch, NULL) * 1000000) AS from_epoch
      FROM payment_updates)"""

VEHICLE_HISTORY = """
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY load_no)::INTEGER AS version_no, load_no,
       plate, garage, vehicle_status, seats
FROM (SELECT * FROM (SELECT DISTINCT * FROM vehicle_lists)
      QUALIFY (plate, garage, vehicle_status, seats)
        IS DISTINCT FROM lag((plate, garage, vehicle_status, seats)) OVER (PARTITION BY vehicle_id ORDER BY load_no))"""

VEHICLE_RANGES = """
WITH loads AS (SELECT load_no, row_number() OVER (ORDER BY load_no) AS turn FROM vehicle_lists GROUP BY load_no),
stretches AS (
  SELECT vehicle_id, plate, garage, vehicle_status, seats, stretch, min(load_no) AS first_load, max(turn) + 1 AS turn
  FROM (SELECT *, turn - row_number() OVER (PARTITION BY vehicle_id, plate, garage, vehicle_status, seats ORDER BY turn)
                    AS stretch
        FROM (SELECT DISTINCT * FROM vehicle_lists) JOIN loads USING (load_no))
  GROUP BY 1, 2, 3, 4, 5, 6)
SELECT vehicle_id, first_load AS valid_from_load, load_no AS valid_to_load, load_no IS NULL AS is_current,
       plate, garage, vehicle_status, seats
FROM stretches LEFT JOIN loads USING (turn)"""
