"""Process product catalogue downloads, where ``body`` holds a JSON object with a ``products`` array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripmart.functions.parsing import parse_as
from tripmart.session import small_parquet_batches
from tripmart.sinks.files import write_files
from tripmart.sources.files import read_files
from tripmart.sources.json import explode_json_records, select_fields


def select_product_columns(
    downloads_df: DataFrame, columns: Sequence[str], default: str | None = "N/A"
) -> DataFrame:
    """Return each product's ``position`` and selected fields as strings, using ``default`` for missing fields."""
    return select_fields(
        explode_json_records(downloads_df, "products"), columns, default
    )


def summarize_brands(
    downloads_df: DataFrame,
    output_dir: str,
    columns: Sequence[str] = ("brand", "price"),
) -> DataFrame:
    """Write the selected columns to ``<output_dir>/products`` and the average price per brand to ``brand_prices``.

    Returns the written averages in descending order. Non-numeric prices are ignored.
    """
    if not {"brand", "price"} <= set(columns):
        raise ValueError("the columns have to include brand and price")
    spark = downloads_df.sparkSession
    products_df = select_product_columns(downloads_df.select("body"), columns).drop(
        "position"
    )
    with small_parquet_batches(spark):
        write_files(products_df, f"{output_dir}/products", "jsonl")

    stored_df = read_files(spark, f"{output_dir}/products", "jsonl", products_df.schema)
    avg_price = F.round(F.avg(parse_as("price", DecimalType(34, 15))), 2).cast("double")
    price_desc = F.desc_nulls_last("avg_price")
    prices_df = (
        stored_df.groupBy("brand").agg(avg_price.alias("avg_price")).orderBy(price_desc)
    )
    write_files(prices_df, f"{output_dir}/brand_prices")
    return read_files(
        spark, f"{output_dir}/brand_prices", "parquet", prices_df.schema
    ).orderBy(price_desc)
