"""Each reusable operator applied to the landing tables, as the pipelines use it.

These jobs show one operator at a time on whole tables, so its behaviour can
be inspected (and tested) apart from the pipeline that chains it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions import (
    coerce_numeric_columns,
    fill_null_text,
    join_names,
    null_if_zero,
    strip_edge_space,
    to_day,
)
from layercake.operators import (
    alias_headers,
    dedup_keep_first,
    distinct_rows,
    drop_null_rows,
    explode_with_parent,
    flatten_structs,
    rename_mapped,
    rename_positional,
    select_columns,
    sort_desc,
)
from layercake.plans.carts import (
    CUSTOMER_COLUMNS,
    LINE_RENAMES,
    MEASURES,
    READ_ORDER,
    USER_FIELDS,
    CartSalesJob,
    carts_record_raw,
    customer_details_raw,
    enriched_from_feeds,
    sales_by_country,
    sales_by_product,
)
from layercake.plans.survey import SILVER_SOURCES
from layercake.sources.envelopes import classify_responses
from layercake.sources.feeds import read_carts, read_responses, read_survey, read_users
from layercake.sources.layers import LAYERS, LayerStore


def json_envelope_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record out of usable users and carts envelopes, as JSON text with its position."""
    usable = classify_responses(read_responses(spark, data_dir)).where(F.col("status") == "ok")
    return usable.select("response_id", "endpoint", F.posexplode("_records").alias("record_pos", "r")).select(
        "response_id", "endpoint", F.col("record_pos").cast("int").alias("record_pos"),
        F.to_json("r").alias("record"))


def flatten_structs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """User records with every nested field as a dotted top-level column (arrays stay whole)."""
    return flatten_structs(read_users(spark, data_dir))


def explode_with_parent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product line with the cart's id, owner and total prefixed ``cart_``."""
    return explode_with_parent(read_carts(spark, data_dir), "products", meta=["id", "userId", "total"],
                               meta_prefix="cart_", position="line_pos")


def select_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve user fields the cart job keeps, by their flattened names."""
    return select_columns(flatten_structs(read_users(spark, data_dir)), USER_FIELDS)


def rename_positional_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve kept user fields renamed by position to the bronze names."""
    return rename_positional(select_columns(flatten_structs(read_users(spark, data_dir)), USER_FIELDS),
                             CUSTOMER_COLUMNS)


def rename_mapped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze cart lines with the line fields renamed to their silver names."""
    return rename_mapped(carts_record_raw(read_carts(spark, data_dir)), LINE_RENAMES)


def alias_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey answers selected by question and given their short names (no type change)."""
    pairs = [(short, silver) for silver, short, _ in SILVER_SOURCES]
    return alias_headers(read_survey(spark, data_dir), pairs)


def drop_null_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze cart lines that name an owner and a product title."""
    return drop_null_rows(carts_record_raw(read_carts(spark, data_dir)), ["cart_userId", "title"])


def dedup_keep_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first record of every user id in read order (names as sent, NULLs kept)."""
    return dedup_keep_first(customer_details_raw(read_users(spark, data_dir)), ["id"], READ_ORDER)


def distinct_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart pulls with exact repeats (replayed pages) removed."""
    return distinct_rows(read_carts(spark, data_dir))


def sort_desc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by revenue, highest first, ties by product id and name."""
    enriched = enriched_from_feeds(read_users(spark, data_dir), read_carts(spark, data_dir))
    return sort_desc(sales_by_product(enriched), "total_sales", ["product_id", "product_name"])


def fill_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """User records with missing first and last names as ''."""
    raw = customer_details_raw(read_users(spark, data_dir))
    return raw.withColumns({"first_name": fill_null_text("first_name"), "last_name": fill_null_text("last_name")})


def coerce_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze cart lines with price, quantity, totals and cart total parsed to double."""
    lines = rename_mapped(carts_record_raw(read_carts(spark, data_dir)), LINE_RENAMES)
    return coerce_numeric_columns(lines, MEASURES)


def concat_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user record's full name: first, space, last (NULL when a part is NULL), edges stripped."""
    raw = customer_details_raw(read_users(spark, data_dir))
    return raw.select("id", "first_name", "last_name", join_names("first_name", "last_name").alias("customer_name"))


def strip_whitespace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """User names and company places with white space (tabs, no-break and ideographic spaces) stripped at both ends."""
    raw = customer_details_raw(read_users(spark, data_dir))
    cols = ["first_name", "last_name", "city", "state", "country"]
    return raw.select("id", *[strip_edge_space(c).alias(c) for c in cols])


def null_if_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced line quantities with zero turned into NULL (the divisor of the unit price)."""
    lines = coerce_numeric_job(spark, data_dir)
    return lines.select("cart_id", "product_id", "product_quantity",
                        null_if_zero("product_quantity").alias("quantity_or_null"))


def cast_to_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each survey response's submission time and its calendar date."""
    return read_survey(spark, data_dir).select("submitted_at", to_day("submitted_at").alias("survey_date"))


def layer_table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the bronze customer table, then scan it whole from its layer."""
    store = LayerStore(spark)
    CartSalesJob(store, read_users(spark, data_dir), read_carts(spark, data_dir)).run(["cust"])
    return store.table("bronze_layer", "customer_details_raw")


def table_sink_replace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace one gold table's rows and schema: product sales first, then country sales in its place."""
    store = LayerStore(spark)
    enriched = enriched_from_feeds(read_users(spark, data_dir), read_carts(spark, data_dir)).cache()
    store.replace(sales_by_product(enriched), "gold_layer", "sales_report")
    store.replace(sales_by_country(enriched), "gold_layer", "sales_report")
    return store.table("gold_layer", "sales_report")


def layer_namespace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cart job (creating missing layers), then list each layer's tables and row counts."""
    manifest = CartSalesJob(LayerStore(spark), read_users(spark, data_dir), read_carts(spark, data_dir)).run()
    parts = F.split("table_name", r"\.")
    return manifest.select(parts.getItem(0).alias("layer"), parts.getItem(1).alias("table"), "row_count").where(
        F.col("layer").isin(*LAYERS))
