"""Daily loads of the cart job: only days that were not loaded yet are read, and all tables follow.

A cart belongs to the day on which it landed, a user record to that of its pull.
Every run adds partitions of its own to four stored tables and then commits by one
row in a fifth. The silver table and the gold tables are views of what is committed,
so all of them change at once, and a run that stopped leaves nothing to be seen.

silver_layer.<name>_owners   the first record of each user, by the run that brought it
silver_layer.<name>_lines    lines by run; those still without a customer are open and move on to the next run
gold_layer.<name>_sums       sums of every group of the four gold tables, by run
silver_layer.<name>_days     what each loaded day brought
silver_layer.<name>_runs     committed runs
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions import join_names
from layercake.operators import left_join_enrich
from layercake.operators.aggregate import exact_parts
from layercake.operators.reshape import quote
from layercake.plans.carts import CONTACT, SILVER_COLUMNS, carts_record_raw, clean_customers, customer_details_raw, typed_lines
from layercake.session import partitions_for
from layercake.sources.feeds import read_carts, read_users
from layercake.sources.layers import LayerStore

LEDGER = ["load_date", "new_lines", "matched_lines", "touched_countries"]
#: The columns that make two lines the same.
IDENTITY = ["cart_id", "userId", "product_id", "product_name", "product_price", "product_quantity", "product_total",
            "cart_total", "discountPercentage", "discountedTotal"]
#: Gold tables: their groups, what is counted once in each, and how their columns are named.
SUMMARIES = {
    "sales_by_country": (["country"], "cart_id", ["sales AS total_sales", "quantity AS total_quantity", "members AS total_orders"]),
    "sales_by_product": (["product_id", "product_name"], "cart_id", ["sales AS total_sales", "quantity AS quantity_sold", "members AS total_orders"]),
    "customer_sales_summary": (["userId", "customer_name", "country"], "cart_id", ["sales AS total_spent", "members AS total_orders"]),
    "state_sales_summary": (["country", "state"], "userId", ["members AS customers", "sales"]),
}
GROUPS = ["country", "state", "product_id", "product_name", "userId", "customer_name"]


def entering(lines: DataFrame, summary: str) -> DataFrame:
    """The lines that count in a gold table: with a total, and with every column that it groups by."""
    keys = SUMMARIES[summary][0]
    return lines.dropna(subset=["product_total", *keys])


class CartDays:
    """The cart tables of one feed, kept up to date day by day.

    ``name`` tells the stored tables of one feed from those of another. They and
    the views need a catalog that outlives the session if later sessions are to go on.
    """

    def __init__(self, store: LayerStore, name: str = "cart"):
        self.store, self.name = store, name

    # -- what is committed --------------------------------------------------
    def _table(self, layer: str, part: str) -> DataFrame | None:
        table = f"{self.name}_{part}"
        return self.store.table(layer, table) if self.store.exists(layer, table) else None

    def committed(self) -> tuple[int, int]:
        """(last run, first run that counts); (0, 1) before any."""
        runs = self._table("silver_layer", "runs")
        last = runs.orderBy(F.desc("run")).first() if runs is not None else None
        return (last["run"], last["since"]) if last else (0, 1)

    def _rows(self, layer: str, part: str, since: int, last: int) -> DataFrame | None:
        rows = self._table(layer, part)
        return rows.where(F.col("run").between(since, last)) if rows is not None and last >= since else None

    def ledger(self) -> DataFrame:
        """One row for each loaded day: lines first present after it, earlier lines that it gave a customer, and countries of both."""
        last, since = self.committed()
        rows = self._rows("silver_layer", "days", since, last)
        if rows is None:
            return self.store.spark.createDataFrame([], "load_date date, new_lines long, matched_lines long, touched_countries long")
        return rows.select(*LEDGER)

    # -- one run ------------------------------------------------------------
    def load(self, users: DataFrame, carts: DataFrame) -> DataFrame:
        """Take in every day of the feeds that is not loaded yet, and return the ledger.

        All new days are loaded at once, with the tables and the ledger that one run
        for each would give. Without a new day nothing is written. If a day appears
        that is older than a loaded one, first records may change, so all days are
        loaded anew. A run that stopped can be repeated.
        """
        users = users.withColumn("day", F.col("fetched_at").cast("date"))
        carts = carts.withColumn("day", F.col("landed_at").cast("date"))
        # As many rows as the feeds have days, each with its number of users and cart lines.
        sizes = users.select("day", F.lit(1).alias("n")).union(carts.select("day", F.greatest(F.size("products"), F.lit(1))))
        days = {r["day"]: r["n"] for r in sizes.groupBy("day").agg(F.sum("n").alias("n")).collect()}
        last, since = self.committed()
        loaded = {r["load_date"]: r["new_lines"] for r in self.ledger().collect()}
        new = days.keys() - loaded.keys()
        if new:
            if loaded and min(new) < max(loaded):
                new, since = days.keys(), last + 1
            fresh = F.col("day").isin(*new)
            # New lines are compared with those of earlier runs.
            with partitions_for(self.store.spark, sum(days[d] for d in new) + sum(loaded.values())):
                self._run(last + 1, since, users.where(fresh), carts.where(fresh), sorted(new))
        if loaded or new:
            self._show()
        return self.ledger()

    def _run(self, run: int, since: int, users: DataFrame, carts: DataFrame, days: Sequence[date]) -> None:
        self._write("silver_layer", "owners", self._new_owners(users, since, run), run)
        self._write("silver_layer", "lines", self._lines(carts, since, run), run, "open")
        added = self.store.table("silver_layer", f"{self.name}_lines").where(F.col("run") == run)
        self._write("silver_layer", "days", self._new_days(added, days), run)
        self._write("gold_layer", "sums", self._sums(added, min(days), since, run), run)
        self._commit(run, since)

    def _write(self, layer: str, part: str, rows: DataFrame, run: int, *by: str) -> None:
        """Put ``rows`` into the run's own partitions, in the place of what a stopped attempt left there."""
        left = [f"run={run}/{by[0]}={v}" for v in ("true", "false")] if by else [f"run={run}"]
        self.store.replace_partitions(rows.withColumn("run", F.lit(run)), layer, f"{self.name}_{part}", ["run", *by], left)

    def _commit(self, run: int, since: int) -> None:
        row = self.store.spark.createDataFrame([(run, since)], "run int, since int").coalesce(1)
        self.store.append(row, "silver_layer", f"{self.name}_runs")

    def _new_owners(self, users: DataFrame, since: int, run: int) -> DataFrame:
        """The first record of every user that no earlier run brought, with its day."""
        first = clean_customers(customer_details_raw(users), keep=CONTACT)
        first = first.select("userId", *CONTACT, F.col("fetched_at").cast("date").alias("first_seen"))
        known = self._rows("silver_layer", "owners", since, run - 1)
        return first if known is None else first.join(known, "userId", "left_anti")

    def _lines(self, carts: DataFrame, since: int, run: int) -> DataFrame:
        """New lines and open ones of the run before, each with its owner if there is one by now."""
        raw = typed_lines(carts_record_raw(carts, extra=["day"]))
        lines = raw.groupBy(*IDENTITY).agg(F.min("cart_day").alias("load_date"))
        earlier = self._rows("silver_layer", "lines", since, run - 1)
        if earlier is not None:
            held = earlier.where(~F.col("open") | (F.col("run") == run - 1)).select(*(F.col(c).alias(f"{c}_held") for c in IDENTITY))
            same = [lines[c] == held[f"{c}_held"] if c == "cart_id" else lines[c].eqNullSafe(held[f"{c}_held"]) for c in IDENTITY]
            lines = lines.join(held, same, "left_anti")
            lines = lines.unionByName(earlier.where(F.col("open") & (F.col("run") == run - 1)).select(*lines.columns))
        owners = self._rows("silver_layer", "owners", since, run).select("userId", *CONTACT, "first_seen")
        joined = left_join_enrich(lines, owners, on="userId").withColumn("customer_name", join_names("first_name", "last_name"))
        settled = F.when(F.col("first_seen").isNotNull(), F.greatest("load_date", "first_seen"))
        return joined.select(
            *SILVER_COLUMNS, "discountPercentage", "discountedTotal", "load_date", settled.alias("settled_on"), F.col("first_seen").isNull().alias("open")
        )

    def _new_days(self, added: DataFrame, days: Sequence[date]) -> DataFrame:
        """The ledger's rows: a line counts on the day that it landed, and on the one that gave it a customer."""
        every = self.store.spark.createDataFrame([(d,) for d in days], "load_date date")
        new = added.groupBy("load_date").agg(F.count("*").alias("new_lines"))
        country = F.when(F.col("product_total").isNotNull(), F.col("country"))
        settled = added.where("NOT open").groupBy(F.col("settled_on").alias("load_date")).agg(
            F.count_if(F.col("load_date") < F.col("settled_on")).alias("matched_lines"), F.count_distinct(country).alias("touched_countries")
        )
        return every.join(new, "load_date", "left").join(settled, "load_date", "left").fillna(0).select(*LEDGER)

    def _sums(self, added: DataFrame, first_day: date, since: int, run: int) -> DataFrame:
        """The groups of all gold tables: those of the run before, with what the new lines add.

        A line enters the table of products when it lands and the others when it has
        a customer, and never leaves. A cart counts once in a group, so carts are
        compared with earlier lines of the same carts, and customers of a state with
        those who had bought before.
        """
        before = self._rows("gold_layer", "sums", run - 1, run - 1) if run > since else None
        earlier = self._rows("silver_layer", "lines", since, run - 1)
        if earlier is not None:
            earlier = earlier.where(~F.col("open") | (F.col("run") == run - 1)).join(added.select("cart_id").distinct(), "cart_id", "left_semi")
        exact, rest = exact_parts("product_total")
        parts = [] if before is None else [before.drop("run")]
        for summary, (keys, member, _) in SUMMARIES.items():
            fresh = F.col("load_date") >= F.lit(first_day)
            lines = entering(added.where(fresh if summary == "sales_by_product" else ~F.col("open")), summary)
            sums = lines.groupBy(*keys).agg(F.sum(exact).alias("exact"), F.sum(rest).alias("rest"), F.sum("product_quantity").alias("quantity"), F.lit(0).cast("long").alias("members"))
            met = lines.select(*dict.fromkeys([*keys, member])).distinct()
            if before is not None and member == "userId":
                met = met.join(before.where("summary = 'customer_sales_summary'").select("userId"), "userId", "left_anti")
            elif earlier is not None:
                met = met.join(entering(earlier, summary).select(*met.columns), met.columns, "left_anti")
            met = met.groupBy(*keys).agg(F.count("*").alias("members"))
            for rows in (sums, met):
                parts.append(rows.withColumn("summary", F.lit(summary)))
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part, allowMissingColumns=True)
        total = {c: F.sum(c).alias(c) for c in ("rest", "quantity", "members")}
        return rows.groupBy("summary", *GROUPS).agg(F.sum("exact").cast("decimal(38,10)").alias("exact"), *total.values())

    def country_history(self) -> DataFrame:
        """What sales_by_country held after each loaded day: load_date, country, total_sales, total_quantity, total_orders.

        A country has a row for every day from its first counted sale on. A line
        counts from the day on which it has landed and its customer is known.
        """
        last, since = self.committed()
        days = [r["load_date"] for r in self.ledger().select("load_date").collect()]
        lines = entering(self._rows("silver_layer", "lines", since, last).where("NOT open"), "sales_by_country")
        exact, rest = exact_parts("product_total")
        sums = lines.groupBy("country", "settled_on").agg(F.sum(exact).alias("exact"), F.sum(rest).alias("rest"), F.sum("product_quantity").alias("quantity"))
        carts = lines.groupBy("country", "cart_id").agg(F.min("settled_on").alias("settled_on")).groupBy("country", "settled_on").agg(F.count("*").alias("carts"))
        # One row for each day from the first on; a country has as many as there are days.
        later = F.explode(F.filter(F.array(*map(F.lit, days)), lambda day: day >= F.col("first")))
        every = sums.groupBy("country").agg(F.min("settled_on").alias("first")).select("country", later.alias("settled_on"))
        changes = every.join(sums, ["country", "settled_on"], "left").join(carts, ["country", "settled_on"], "left")
        so_far = lambda c: F.sum(c).over(Window.partitionBy("country").orderBy("settled_on"))
        return changes.select(
            F.col("settled_on").alias("load_date"), "country",
            (F.coalesce(so_far("exact").cast("double"), F.lit(0.0)) + F.coalesce(so_far("rest"), F.lit(0.0))).alias("total_sales"),
            F.coalesce(so_far("quantity"), F.lit(0.0)).alias("total_quantity"), so_far("carts").alias("total_orders"),
        )

    # -- what readers see ---------------------------------------------------
    def _show(self) -> None:
        """Have the silver and gold tables show the committed runs."""
        runs = f"`silver_layer`.{quote(self.name + '_runs')}"
        last, since = f"(SELECT max(run) FROM {runs})", f"(SELECT max_by(since, run) FROM {runs})"
        label = f"committed runs of {self.name}"
        lines = f"`silver_layer`.{quote(self.name + '_lines')}"
        self.store.publish_view("silver_layer", "cart_user_enriched", f"""SELECT {', '.join(SILVER_COLUMNS)} FROM {lines}
            WHERE run BETWEEN {since} AND {last} AND (NOT open OR run = {last})""", label)
        sums = f"`gold_layer`.{quote(self.name + '_sums')}"
        for summary, (keys, _, columns) in SUMMARIES.items():
            self.store.publish_view("gold_layer", summary, f"""SELECT {', '.join([*keys, *columns])} FROM (
                SELECT *, coalesce(CAST(exact AS DOUBLE), 0D) + coalesce(rest, 0D) AS sales FROM (
                    SELECT summary, {', '.join(GROUPS)}, exact, rest, coalesce(quantity, 0D) AS quantity, members FROM {sums} WHERE run = {last}))
                WHERE summary = '{summary}'""", label)


def cart_incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all days of the feeds but the last into new tables, then the one that is left, and return the ledger."""
    users, carts = read_users(spark, data_dir), read_carts(spark, data_dir)
    days = CartDays(LayerStore(spark), f"cart_{uuid.uuid4().hex[:12]}")
    last = users.select(F.max("fetched_at").alias("t")).union(carts.select(F.max("landed_at"))).agg(F.max("t").cast("date")).first()[0]
    days.load(users.where(F.col("fetched_at").cast("date") < F.lit(last)), carts.where(F.col("landed_at").cast("date") < F.lit(last)))
    return days.load(users, carts)


def sales_by_country_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold_layer.sales_by_country_history, a partition for each day, and return it.

    Writing a day again puts its rows in the place of the earlier ones.
    """
    store = LayerStore(spark)
    days = CartDays(store, f"cart_{uuid.uuid4().hex[:12]}")
    days.load(read_users(spark, data_dir), read_carts(spark, data_dir))
    history = days.country_history()
    with partitions_for(spark, days.ledger().agg(F.sum("new_lines")).first()[0] or 0):
        store.replace_partitions(history, "gold_layer", "sales_by_country_history", ["load_date"], None)
    return store.table("gold_layer", "sales_by_country_history").select(*history.columns)
