"""Taxi service definitions and schemas for trip records and other inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()

# Data type and description of each trip record field. Each service prefixes the two timestamp fields.
_FIELDS: dict[str, tuple[DataType, str]] = {
    "vendorid": (_TEXT, "Code of the meter vendor that reported the trip"),
    "pickup_datetime": (_TIME, "Local time at which the meter started"),
    "dropoff_datetime": (_TIME, "Local time at which the meter stopped"),
    "passenger_count": (_INT, "Passengers, as keyed in by hand"),
    "trip_distance": (_DOUBLE, "Metered distance in miles"),
    "ratecodeid": (_TEXT, "Code of the tariff that applied when the trip ended"),
    "store_and_fwd_flag": (
        _TEXT,
        "Y if the cab was offline and sent the record later, else N",
    ),
    "pulocationid": (_TEXT, "Zone in which the trip began"),
    "dolocationid": (_TEXT, "Zone in which the trip ended"),
    "payment_type": (_INT, "Code of the means of payment"),
    "fare_amount": (_DOUBLE, "Metered fare for time and distance"),
    "extra": (_DOUBLE, "Peak-hour and night supplements"),
    "mta_tax": (_DOUBLE, "Transit tax"),
    "tip_amount": (_DOUBLE, "Tip paid by card; cash tips are not recorded"),
    "tolls_amount": (_DOUBLE, "Tolls paid on the way"),
    "ehail_fee": (_DOUBLE, "Fee for hailing the cab electronically"),
    "improvement_surcharge": (_DOUBLE, "Flat levy added when the meter starts"),
    "total_amount": (_DOUBLE, "Everything charged, except cash tips"),
    "trip_type": (_INT, "1 for a street hail, 2 for a dispatched trip"),
    "congestion_surcharge": (_DOUBLE, "Levy for entering the congestion area"),
}

# Column order in each service's source files.
_YELLOW_FIELDS = """vendorid pickup_datetime dropoff_datetime passenger_count trip_distance ratecodeid
    store_and_fwd_flag pulocationid dolocationid payment_type fare_amount extra mta_tax tip_amount
    tolls_amount improvement_surcharge total_amount congestion_surcharge"""
_GREEN_FIELDS = """vendorid pickup_datetime dropoff_datetime store_and_fwd_flag ratecodeid pulocationid
    dolocationid passenger_count trip_distance fare_amount extra mta_tax tip_amount tolls_amount ehail_fee
    improvement_surcharge total_amount payment_type trip_type congestion_surcharge"""

MONEY_TYPE = DecimalType(38, 9)


@dataclass(frozen=True)
class Service:
    """A taxi service with a declared trip record schema."""

    name: str
    time_prefix: str
    field_order: str

    @property
    def label(self) -> str:
        """The value of ``service_type`` in the warehouse."""
        return self.name.capitalize()

    @property
    def table(self) -> str:
        return f"{self.name}_tripdata"

    @property
    def pickup(self) -> str:
        return f"{self.time_prefix}_pickup_datetime"

    @property
    def dropoff(self) -> str:
        return f"{self.time_prefix}_dropoff_datetime"

    @property
    def journey_fields(self) -> tuple[str, ...]:
        """The natural key of a trip: the vendor plus the pickup and dropoff times and locations."""
        return ("vendorid", self.pickup, self.dropoff, "pulocationid", "dolocationid")

    @property
    def fare_fields(self) -> tuple[str, ...]:
        """The natural key plus fare and distance, so a fare correction counts as a separate trip."""
        return (*self.journey_fields, "fare_amount", "trip_distance")

    @property
    def layout(self) -> StructType:
        """The source schema in file order, with column comments."""
        prefixed_names = {
            "pickup_datetime": self.pickup,
            "dropoff_datetime": self.dropoff,
        }
        return StructType(
            [
                field_with_comment(prefixed_names.get(n, n), *_FIELDS[n])
                for n in self.field_order.split()
            ]
        )

    @property
    def warehouse_layout(self) -> StructType:
        """The warehouse schema, with decimals for doubles, 64-bit integers and ``trip_type`` as a string."""
        type_overrides = {_DOUBLE: MONEY_TYPE, _INT: LongType()}
        fields = []
        for field in self.layout:
            data_type = (
                _TEXT
                if field.name == "trip_type"
                else type_overrides.get(field.dataType, field.dataType)
            )
            fields.append(StructField(field.name, data_type, metadata=field.metadata))
        return StructType(fields)


def field_with_comment(name: str, data_type: DataType, description: str) -> StructField:
    """Return a nullable field with a column comment that appears in ``DESCRIBE``."""
    return StructField(name, data_type, metadata={"comment": description})


GREEN = Service("green", "lpep", _GREEN_FIELDS)
YELLOW = Service("yellow", "tpep", _YELLOW_FIELDS)
SERVICES = {service.name: service for service in (GREEN, YELLOW)}

# For-hire files have no declared schema. This read schema applies regardless of which columns a month contains.
FOR_HIRE_TRIP_SCHEMA = """base_code string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
    pulocationid double, dolocationid double, shared_ride boolean, affiliate_base string"""

_POINT_TYPE = "struct<lon: double, lat: double>"
RIDE_DELIVERY_SCHEMA = f"""delivery_id bigint, load_no int, ride struct<
    vendor_name: string,
    record_hash: string,
    time: struct<pickup: string, dropoff: string>,
    coordinates: struct<start: {_POINT_TYPE}, end: {_POINT_TYPE}>,
    passengers: array<struct<name: string, rating: double>>>"""

PAYMENT_CHANGE_SCHEMA = """record_hash string, update_id bigint, load_no int, updated_at timestamp_ntz,
    payment_status string, amount decimal(12, 2)"""
