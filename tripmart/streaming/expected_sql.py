"""DuckDB reference queries that give tests the expected contents of each streaming table after all input is processed."""

from tripmart.jobs.expected_sql import FLAT_RIDES, PASSENGERS
from tripmart.plans.expected_sql import RAW_TRIPS, join_known_zones_sql, money_sql

PROVISIONAL_ZONE_REVENUE = f"""
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup)::TIMESTAMP AS revenue_month, service_type,
       count(*) AS trips, sum({money_sql("fare_amount")}) AS fare_amount, sum({money_sql("total_amount")}) AS total_amount
FROM ({join_known_zones_sql(RAW_TRIPS)}) GROUP BY ALL"""

LATEST_PAYMENT_STATUS = """
SELECT record_hash, update_id, updated_at, payment_status, amount FROM payment_updates WHERE record_hash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_hash ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1"""

RIDES_WITH_RATINGS = f"""
SELECT delivery_id, record_hash, time__pickup, count(list_idx) AS passenger_rows, avg(rating) AS avg_rating
FROM ({FLAT_RIDES}) LEFT JOIN ({PASSENGERS}) USING (delivery_id) GROUP BY ALL"""
