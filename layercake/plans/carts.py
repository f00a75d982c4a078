"""Shopping-cart sales: bronze, silver and gold tables, and the refresh job.

bronze_layer.customer_details_raw   one row per pulled user record
bronze_layer.carts_record_raw       one row per product line of each pulled cart
silver_layer.cart_user_enriched     cleaned lines with the owner's name and company place
gold_layer.sales_by_country         revenue, units and carts per company country
gold_layer.sales_by_product         revenue, units and carts per product id and name
gold_layer.customer_sales_summary   spend and carts per customer
gold_layer.state_sales_summary      buying customers and revenue per country and state
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions import (
    coerce_numeric_columns,
    fill_null_text,
    join_names,
    load_stamp,
    safe_divide,
)
from layercake.operators import (
    dedup_keep_first,
    distinct_rows,
    drop_columns,
    drop_null_rows,
    explode_with_parent,
    flatten_structs,
    group_aggregate,
    left_join_enrich,
    rename_mapped,
    rename_positional,
    select_columns,
)
from layercake.plans.refresh import RefreshJob
from layercake.sources.feeds import read_carts, read_users
from layercake.sources.layers import LayerStore

# Fields kept from a user record, and their bronze names (same order).
USER_FIELDS = [
    "id", "firstName", "lastName", "age", "gender", "email", "phone", "username",
    "company.address.city", "company.address.state", "company.address.stateCode",
    "company.address.country",
]
CUSTOMER_COLUMNS = [
    "id", "first_name", "last_name", "age", "gender", "email", "phone", "username",
    "city", "state", "state_code", "country",
]
# Columns that carry a user record's read order within the feed.
READ_ORDER = ["fetched_at", "page_no", "pos_in_page"]
# Name, contact and company place of a customer; the smallest values win among rows that tie on the read order.
CONTACT = ["first_name", "last_name", "email", "phone", "city", "state", "country"]

# Bronze line names to silver names.
LINE_RENAMES = {
    "cart_userId": "userId",
    "id": "product_id",
    "title": "product_name",
    "price": "product_price",
    "quantity": "product_quantity",
    "total": "product_total",
}
MEASURES = ["product_price", "product_quantity", "product_total", "cart_total"]
SILVER_COLUMNS = [
    "cart_id", "userId", "customer_name", "product_id", "product_name",
    "product_quantity", "product_price", "product_total", "cart_total",
    "email", "phone", "city", "state", "country",
]


# -- bronze -----------------------------------------------------------------
def customer_details_raw(users: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Flatten user records to twelve fields, the load stamp and the read order.

    City, state and country come from the company's address; a NULL company
    gives NULL places. Values are copied unchanged.
    """
    flat = flatten_structs(users)
    kept = rename_positional(select_columns(flat, USER_FIELDS + READ_ORDER), CUSTOMER_COLUMNS + READ_ORDER)
    return kept.select(*CUSTOMER_COLUMNS, load_stamp(load_time).alias("loading_datetime"), *READ_ORDER)


def carts_record_raw(carts: DataFrame, load_time: datetime | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """One row per product line, with the cart's id, owner and total; thumbnail dropped.

    Carts whose products are empty or NULL give no rows. Text measures stay text.
    The cart columns in ``extra`` are carried along, named like ``cart_id``.
    """
    element = carts.schema["products"].dataType.elementType
    kept = [f.name for f in element.fields if f.name != "thumbnail"]
    lines = explode_with_parent(carts, "products", meta=["id", "userId", "total", *extra], meta_prefix="cart_", fields=kept)
    return lines.withColumn("loading_datetime", load_stamp(load_time))


# -- silver -----------------------------------------------------------------
def clean_customers(customers_raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """First record per user id in read order, renamed to userId, NULL names as ''.

    Read order is (fetched_at, page_no, pos_in_page), then ``CONTACT`` for rows
    that tie on all three.

    ``keep`` limits the carried columns (besides id and those that decide the
    order), so the dedup shuffles and reads only what is needed.
    """
    if keep is not None:
        ordering = ["id", *READ_ORDER, *CONTACT]
        customers_raw = customers_raw.select(*ordering, *[c for c in keep if c not in ordering and c != "userId"])
    first = dedup_keep_first(customers_raw, ["id"], [*READ_ORDER, *CONTACT])
    first = rename_mapped(first, {"id": "userId"})
    names = {c: fill_null_text(c) for c in ("first_name", "last_name") if c in first.columns}
    return first.withColumns(names) if names else first


def typed_lines(lines_raw: DataFrame) -> DataFrame:
    """Lines with an owner and a title, measures coerced to double."""
    lines = rename_mapped(lines_raw, LINE_RENAMES)
    lines = drop_null_rows(lines, ["userId", "product_name"])
    return drop_columns(coerce_numeric_columns(lines, MEASURES), ["loading_datetime"])


def clean_lines(lines_raw: DataFrame) -> DataFrame:
    """Typed lines, repeats removed.

    The distinct runs on the wide line (every product field, coerced), before
    any projection: two lines that differ only in a pass-through field are
    both kept.
    """
    return distinct_rows(typed_lines(lines_raw))


def cart_user_enriched(customers_raw: DataFrame, lines_raw: DataFrame) -> DataFrame:
    """Clean cart lines joined to their owner's name, contact and company place.

    An owner that was never loaded leaves every customer column NULL; a loaded
    owner without names gets ''.
    """
    customers = clean_customers(customers_raw, keep=CONTACT).select("userId", *CONTACT)
    joined = left_join_enrich(clean_lines(lines_raw), customers, on="userId")
    joined = joined.withColumn("customer_name", join_names("first_name", "last_name"))
    return joined.select(*SILVER_COLUMNS)


def cart_line_unit_price(enriched: DataFrame) -> DataFrame:
    """Supplied line total over quantity; NULL for a zero or missing quantity."""
    return enriched.select(
        "cart_id", "product_id", "product_total", "product_quantity",
        safe_divide("product_total", "product_quantity").alias("unit_price"),
    )


# -- gold -------------------------------------------------------------------
def gold_input(enriched: DataFrame) -> DataFrame:
    """Silver rows that enter gold: measures re-coerced, product_total present."""
    return coerce_numeric_columns(enriched, MEASURES).where(F.col("product_total").isNotNull())


def sales_by_country(enriched: DataFrame) -> DataFrame:
    """Revenue, units and carts per company country (lines of unknown owners excluded)."""
    return group_aggregate(
        gold_input(enriched), ["country"],
        total_sales=("product_total", "exact_sum"),
        total_quantity=("product_quantity", "sum"),
        total_orders=("cart_id", "nunique"),
    )


def sales_by_product(enriched: DataFrame) -> DataFrame:
    """Revenue, units and carts per (product id, product name)."""
    return group_aggregate(
        gold_input(enriched), ["product_id", "product_name"],
        total_sales=("product_total", "exact_sum"),
        quantity_sold=("product_quantity", "sum"),
        total_orders=("cart_id", "nunique"),
    )


def customer_sales_summary(enriched: DataFrame) -> DataFrame:
    """Spend and carts per (userId, customer name, country); every customer, no cut."""
    return group_aggregate(
        gold_input(enriched), ["userId", "customer_name", "country"],
        total_spent=("product_total", "exact_sum"),
        total_orders=("cart_id", "nunique"),
    )


def state_sales_summary(enriched: DataFrame) -> DataFrame:
    """Buying customers and revenue per (country, state)."""
    return group_aggregate(
        gold_input(enriched), ["country", "state"],
        customers=("userId", "nunique"),
        sales=("product_total", "exact_sum"),
    )


GOLD_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sales_by_country": sales_by_country,
    "sales_by_product": sales_by_product,
    "customer_sales_summary": customer_sales_summary,
    "state_sales_summary": state_sales_summary,
}


def enriched_from_feeds(users: DataFrame, carts: DataFrame) -> DataFrame:
    """Silver straight from the raw feeds, without writing bronze."""
    return cart_user_enriched(customer_details_raw(users), carts_record_raw(carts))


# -- the refresh job --------------------------------------------------------
CART_STAGES = ("cust", "cart", "enrich", "summary")


class CartSalesJob(RefreshJob):
    """Rebuild the seven cart tables from raw user and cart pulls.

    Stages: ``cust`` and ``cart`` (the two bronze loads, run at once),
    ``enrich`` (silver, after both) and ``summary`` (four gold tables, after
    silver). See :class:`RefreshJob` for the commit and resume rules.
    """

    name = "cart_sales"
    stage_groups = (("cust", "cart"), ("enrich",), ("summary",))

    def __init__(self, store: LayerStore, users: DataFrame, carts: DataFrame,
                 run_id: str | None = None, load_time: datetime | None = None,
                 bronze: str = "bronze_layer", silver: str = "silver_layer", gold: str = "gold_layer"):
        for layer in (bronze, silver, gold):
            store.check_layer(layer)
        super().__init__(store, run_id)
        self.users = users
        self.carts = carts
        self.load_time = load_time or datetime.now()
        self.bronze, self.silver, self.gold = bronze, silver, gold
        self.tables = {
            "cust": [(bronze, "customer_details_raw")],
            "cart": [(bronze, "carts_record_raw")],
            "enrich": [(silver, "cart_user_enriched")],
            "summary": [(gold, name) for name in GOLD_TABLES],
        }

    def build(self, table: str) -> DataFrame:
        s = self.store
        if table == "customer_details_raw":
            return customer_details_raw(self.users, self.load_time)
        if table == "carts_record_raw":
            return carts_record_raw(self.carts, self.load_time)
        if table == "cart_user_enriched":
            return cart_user_enriched(
                s.table(self.bronze, "customer_details_raw"), s.table(self.bronze, "carts_record_raw")
            )
        return GOLD_TABLES[table](s.table(self.silver, "cart_user_enriched"))


# -- jobs over landing tables ----------------------------------------------
def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_from_feeds(read_users(spark, data_dir), read_carts(spark, data_dir))


def _write_and_read(spark: SparkSession, df: DataFrame, layer: str, table: str) -> DataFrame:
    store = LayerStore(spark)
    store.replace(df, layer, table)
    return store.table(layer, table)


def customer_details_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze_layer.customer_details_raw from the user feed and return it."""
    return _write_and_read(spark, customer_details_raw(read_users(spark, data_dir)),
                           "bronze_layer", "customer_details_raw")


def carts_record_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze_layer.carts_record_raw from the cart feed and return it."""
    return _write_and_read(spark, carts_record_raw(read_carts(spark, data_dir)),
                           "bronze_layer", "carts_record_raw")


def cart_user_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver_layer.cart_user_enriched from both feeds and return it."""
    return _write_and_read(spark, _enriched(spark, data_dir), "silver_layer", "cart_user_enriched")


def _gold_job(table: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _write_and_read(spark, GOLD_TABLES[table](_enriched(spark, data_dir)), "gold_layer", table)

    job.__name__ = f"{table}_job"
    job.__doc__ = f"Write gold_layer.{table} from both feeds and return it."
    return job


sales_by_country_job = _gold_job("sales_by_country")
sales_by_product_job = _gold_job("sales_by_product")
customer_sales_summary_job = _gold_job("customer_sales_summary")
state_sales_summary_job = _gold_job("state_sales_summary")


def cart_line_unit_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price of every enriched line."""
    return cart_line_unit_price(_enriched(spark, data_dir))


def cart_sales_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole cart job once into the session's layer namespaces."""
    job = CartSalesJob(LayerStore(spark), read_users(spark, data_dir), read_carts(spark, data_dir))
    return job.run()


def cart_refresh_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze stages, stop, then restart the same run to completion.

    The restart skips the committed bronze tables and builds silver and gold
    from them, ending with the tables of one uninterrupted run.
    """
    store = LayerStore(spark)
    users, carts = read_users(spark, data_dir), read_carts(spark, data_dir)
    first = CartSalesJob(store, users, carts)
    first.run(["cust", "cart"])
    return CartSalesJob(store, users, carts, run_id=first.run_id).run()


def sales_by_country_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three countries with the highest revenue, as the job logs them."""
    from layercake.operators import preview_rows

    return preview_rows(sales_by_country(_enriched(spark, data_dir)), 3, "total_sales", ["country"])
