"""Named jobs over a folder of delivered tables.

Each job takes ``(spark, source_dir)``, reads the raw tables it needs from
``<source_dir>/<table>.parquet`` and returns its result as a DataFrame. Jobs
whose purpose is to store a table write it below a fresh folder of the
session's shared checkpoint location and return the stored rows read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import retail, wholesale
from starforge.functions.parsing import clean_text, parse_date
from starforge.operators import kpis, scd2
from starforge.operators.approx import approx_distinct_by, approx_quantiles_by, heavy_hitters
from starforge.operators.audit import changed_rows, column_inventory
from starforge.operators.baskets import bought_together
from starforge.operators.dedup import distinct_rows, first_per_key, survivor_order
from starforge.operators.dimensions import build_dimension, extend_dimension
from starforge.operators.clean import clean_table
from starforge.operators.facts import Lookup, build_fact, star_view
from starforge.operators.forecast import forecast_next_quarter
from starforge.operators.keys import assign_surrogate_keys, delivery_order_keys as keys_in_delivery_order
from starforge.operators.loads import late_arrivals, reconcile_loads, sales_vintages
from starforge.operators.propensity import purchase_probability
from starforge.operators.quality import change_feed_checks, duplicate_keys, orphan_report, profile_tables, rejects
from starforge.operators.segments import rfm_segments
from starforge.operators.synth import synthesize_sales
from starforge.plans import model
from starforge.plans.catalog import register_tables
from starforge.plans.model import Sources, Warehouse, read_source
from starforge.plans.warehouse import MONTH, StopRun, WarehouseRun, ingest_bronze, merge_partitions
from starforge.session import new_work_dir
from starforge.sources.lines import load_lines, read_lines
from starforge.sources.store import TableStore
from starforge.sources.tables import content_checksum, read_table, safe_null_token, write_table

AS_OF_DATE = dt.date(2025, 6, 30)
NEW_KEYS_SIGNUP_CUTOFF = dt.date(2025, 1, 1)


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(Sources.load(spark, source_dir))


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


# Silver layer -----------------------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean raw customers; store the silver table and return it."""
    df = model.silver_customers(read_source(spark, source_dir, retail.RAW_CUSTOMERS))
    return _store(spark, "silver-customers").publish(df, "silver", "customers")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    df = model.silver_products(read_source(spark, source_dir, retail.RAW_PRODUCTS))
    return _store(spark, "silver-products").publish(df, "silver", "products")


def silver_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    df = model.silver_stores(read_source(spark, source_dir, retail.RAW_STORES))
    return _store(spark, "silver-stores").publish(df, "silver", "stores")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    df = model.silver_sales(read_source(spark, source_dir, retail.RAW_SALES))
    return _store(spark, "silver-sales").publish(df, "silver", "sales")


def dedup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exactly repeated raw customer rows collapse to one."""
    return distinct_rows(read_source(spark, source_dir, retail.RAW_CUSTOMERS))


def dedup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw customer row per raw (untrimmed) id, the smallest by the other columns."""
    raw = read_source(spark, source_dir, retail.RAW_CUSTOMERS)
    others = [c for c in raw.columns if c != "customer_id"]
    return first_per_key(raw, ["customer_id"], survivor_order(others))


# Dimensions -------------------------------------------------------------------


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys over products whose id does not end in 7 (keys with gaps)."""
    products = model.silver_products(read_source(spark, source_dir, retail.RAW_PRODUCTS))
    subset = products.where(~F.col("product_id").endswith("7")).select("product_id")
    return assign_surrogate_keys(subset, ["product_id"], "product_sk")


def dim_customer_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = model.silver_customers(read_source(spark, source_dir, retail.RAW_CUSTOMERS))
    dim = model.dim_customer_initial(customers)
    return _store(spark, "dim-customer").publish(dim, "gold", "dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    products = model.silver_products(read_source(spark, source_dir, retail.RAW_PRODUCTS))
    return _store(spark, "dim-product").publish(model.dim_product(products), "gold", "dim_product")


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    stores = model.silver_stores(read_source(spark, source_dir, retail.RAW_STORES))
    return _store(spark, "dim-store").publish(model.dim_store(stores), "gold", "dim_store")


def dim_customer_new_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extend a dimension built from early sign-ups with every later customer."""
    customers = model.silver_customers(read_source(spark, source_dir, retail.RAW_CUSTOMERS))
    early = customers.where(F.col("signup_date") < F.lit(NEW_KEYS_SIGNUP_CUTOFF))
    store = _store(spark, "dim-customer-extend")
    d0 = store.publish(model.dim_customer_initial(early), "gold", "dim_customer")
    extended = extend_dimension(
        d0, customers, "customer_id", "customer_sk", retail.CUSTOMER_ATTRIBUTES, effective_from="signup_date"
    )
    return store.publish(extended, "gold", "dim_customer")


def delivery_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, products and stores numbered in the order in which their files deliver them."""
    parts = []
    for dimension, raw in (
        ("customer", retail.RAW_CUSTOMERS), ("product", retail.RAW_PRODUCTS), ("store", retail.RAW_STORES)
    ):
        key = f"{dimension}_id"
        keyed = keys_in_delivery_order(read_source(spark, source_dir, raw), key, "surrogate_key")
        parts.append(keyed.select(F.lit(dimension).alias("dimension"), F.col(key).alias("natural_key"), "surrogate_key"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Facts ------------------------------------------------------------------------


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact against the initial dimensions (before any address change)."""
    wh = _warehouse(spark, source_dir)
    dims = (wh.dim_customer_initial, wh.dim_product, wh.dim_store)
    fact = model.fact_sales(wh.silver_sales, *dims, versioned=False)
    return _store(spark, "fact-sales").publish(fact, "gold", "fact_sales")


def fact_sales_versioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact against the versioned customer dimension, after all changes."""
    wh = _warehouse(spark, source_dir)
    return _store(spark, "fact-sales-versioned").publish(wh.fact_sales(), "gold", "fact_sales")


def sales_summary_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the denormalised sales view (a session view named ``sales_summary``)."""
    view = _warehouse(spark, source_dir).sales_view()
    view.createOrReplaceTempView("sales_summary")
    return spark.table("sales_summary")


def orphan_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return orphan_report(
        wh.silver_sales,
        {
            "customer": (wh.silver_customers, "customer_id"),
            "product": (wh.silver_products, "product_id"),
            "store": (wh.silver_stores, "store_id"),
        },
    )


# Type 2 history ---------------------------------------------------------------


def _changed_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).dim_customer


def scd2_change_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _warehouse(spark, source_dir).change_status


def scd2_apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = _changed_dimension(spark, source_dir)
    return _store(spark, "scd2").publish(dim, "gold", "dim_customer")


def scd2_insert_unknown_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the change feed so that a change for an unknown customer creates the customer."""
    wh = _warehouse(spark, source_dir)
    counted = model.counted_changes(wh.sources.changes)
    dim, _ = scd2.apply_changes(
        wh.dim_customer_initial, counted, "customer_id", "customer_sk", retail.CUSTOMER_TRACKED, on_missing="insert"
    )
    return _store(spark, "scd2-insert").publish(dim, "gold", "dim_customer")


def scd2_replay_idempotent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the same feed to the already updated dimension; nothing changes."""
    sources = Sources.load(spark, source_dir)
    store = _store(spark, "scd2-replay")
    once = store.publish(_warehouse(spark, source_dir).dim_customer, "gold", "dim_customer")
    twice, _ = model.apply_customer_changes(once, sources.changes)
    return store.publish(twice, "gold", "dim_customer")


def scd2_late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct the stored customer history when changes arrive after their effective date."""
    wh = _warehouse(spark, source_dir)
    store = _store(spark, "scd2-late")
    published = store.publish(wh.dim_customer, "gold", "dim_customer")
    late = read_source(spark, source_dir, retail.LATE_CHANGES)
    named = late.select(clean_text("customer_id").alias("customer_id"))
    corrected = scd2.correct_history(
        published, wh.sources.changes.unionByName(late), named, "customer_id", "customer_sk", retail.CUSTOMER_TRACKED
    )
    return store.publish(corrected, "gold", "dim_customer")


def scd2_current_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return scd2.current_rows(_changed_dimension(spark, source_dir))


def scd2_latest_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return scd2.latest_rows(_changed_dimension(spark, source_dir), "customer_id", "customer_sk")


def scd2_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    hist = scd2.history(_changed_dimension(spark, source_dir), "customer_id", "customer_sk")
    return hist.drop("email").orderBy("customer_id", "customer_sk")


def customer_as_of_date(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = _changed_dimension(spark, source_dir)
    return scd2.as_of(dim, "customer_id", "customer_sk", AS_OF_DATE).select(
        "customer_id", "customer_sk", "city", "state"
    )


def scd2_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of broken history rules, all 0; the job fails when one is not."""
    return scd2.require_integrity(_changed_dimension(spark, source_dir), "customer_id", "customer_sk")


# Reports over the sales view --------------------------------------------------


CUSTOMER, PRODUCT, STORE = ("customer",), ("product",), ("store",)


def _view(spark: SparkSession, source_dir: str, dimensions=model.ALL_DIMENSIONS) -> DataFrame:
    """The sales view with only the dimensions a report reads."""
    return _warehouse(spark, source_dir).sales_view(dimensions)


def kpi_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_overall(_view(spark, source_dir, CUSTOMER))


def kpi_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_by_category(_view(spark, source_dir, PRODUCT))


def kpi_by_store_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_by_store_state(_view(spark, source_dir, STORE))


def kpi_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_top_customers(_view(spark, source_dir, CUSTOMER))


def kpi_by_customer_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_by_customer_state(_view(spark, source_dir, CUSTOMER))


def kpi_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_monthly_sales(_view(spark, source_dir, ()))


def kpi_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_by_store(_view(spark, source_dir, STORE))


def kpi_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_by_category_month(_view(spark, source_dir, PRODUCT))


def state_store_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.state_store_rollup(_view(spark, source_dir, STORE))


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.customer_lifetime_summary(_view(spark, source_dir, CUSTOMER))


def running_monthly_total(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.running_monthly_total(_view(spark, source_dir, ()))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.category_share(_view(spark, source_dir, PRODUCT))


def discount_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return kpis.discount_analysis(wh.sales_view(PRODUCT), wh.dim_product)


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.new_vs_returning_monthly(_view(spark, source_dir, CUSTOMER))


def buyers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different buyers in every span of months, answered from a stored monthly summary."""
    summary = kpis.monthly_buyers(_view(spark, source_dir, CUSTOMER))
    return kpis.buyers_by_period(_store(spark, "monthly-buyers").publish(summary, "gold", "monthly_buyers"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.cohort_retention(_view(spark, source_dir, CUSTOMER))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return bought_together(_view(spark, source_dir, CUSTOMER + PRODUCT))


def category_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.category_year_over_year(_view(spark, source_dir, PRODUCT))


def store_rank_within_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.store_rank_within_state(_view(spark, source_dir, STORE))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_products_per_category(_view(spark, source_dir, PRODUCT))


def sales_as_was_vs_as_is(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    return kpis.sales_as_was_vs_as_is(wh.sales_view(CUSTOMER), scd2.current_rows(wh.dim_customer))


# Data quality -----------------------------------------------------------------


def date_text_parsing(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every distinct delivered date text parses to."""
    texts = (
        read_source(spark, source_dir, retail.RAW_CUSTOMERS)
        .select(F.col("signup_date").alias("raw_text"))
        .unionByName(read_source(spark, source_dir, retail.RAW_SALES).select(F.col("sale_date").alias("raw_text")))
        .where(F.col("raw_text").isNotNull())
        .distinct()
    )
    return texts.select("raw_text", parse_date(clean_text("raw_text")).alias("parsed"))


def silver_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine raw rows the silver layer drops or cannot type; store and return them."""
    sources = Sources.load(spark, source_dir)
    tables = {name: (df, retail.SPEC_BY_RAW[name]) for name, df in sources.by_raw_name().items()}
    return _store(spark, "silver-rejects").publish(rejects(tables), "silver", "rejects")


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_keys(Sources.load(spark, source_dir).by_raw_name())


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = Sources.load(spark, source_dir)
    tables = {name: (df, retail.SPEC_BY_RAW[name]) for name, df in sources.by_raw_name().items()}
    tables[retail.CUSTOMER_CHANGES] = (sources.changes, None)
    return profile_tables(tables)


def change_feed_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count problems in the change feed before it is applied; store the report."""
    sources = Sources.load(spark, source_dir)
    customers = model.silver_customers(sources.customers)
    report = change_feed_checks(sources.changes, customers, "customer_id", retail.CUSTOMER_TRACKED)
    return _store(spark, "change-feed-validation").publish(report, "silver", "change_feed_validation")


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrivals(model.silver_sales(read_source(spark, source_dir, retail.RAW_SALES)))


def monthly_sales_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's revenue as it was known at the end of every later month."""
    raw = read_source(spark, source_dir, retail.RAW_SALES)
    return sales_vintages(raw, retail.SALES, "sale_date", "sales_amount", "loaded_at")


def sales_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every delivered sale row, by load day."""
    wh = _warehouse(spark, source_dir)
    lookups = model.sales_lookups(wh.dim_customer_initial, wh.dim_product, wh.dim_store, versioned=False)
    fact = build_fact(wh.silver_sales, lookups, [*retail.FACT_COLUMNS, "loaded_at"])
    return reconcile_loads(wh.sources.sales, fact, retail.SALES, [lk.sk for lk in lookups])


# Synthetic, approximate and modelled reports ------------------------------------

SYNTHETIC_ROWS = 1_000_000
SYNTHETIC_SEED = 42
SYNTHETIC_START = dt.date(2026, 1, 1)


def synthetic_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """A million reproducible sales drawn from the cleaned entities; stored and returned."""
    wh = _warehouse(spark, source_dir)
    sales = synthesize_sales(
        spark, wh.silver_customers, wh.silver_products, wh.silver_stores,
        SYNTHETIC_ROWS, SYNTHETIC_SEED, SYNTHETIC_START,
    )
    return _store(spark, "synthetic-sales").publish(sales, "silver", "synthetic_sales")


def approx_unique_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    view = _view(spark, source_dir, CUSTOMER + STORE)
    return approx_distinct_by(view, ["store_state"], "customer_id", "approx_customers")


def approx_sale_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_quantiles_by(
        _view(spark, source_dir, PRODUCT), ["category"], "sales_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitters(_view(spark, source_dir, PRODUCT), "product_id", "quantity", support=0.01)


def customer_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_segments(_view(spark, source_dir, CUSTOMER))


def monthly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_next_quarter(_view(spark, source_dir, PRODUCT))


PROPENSITY_DATE = dt.date(2026, 7, 1)


def purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer is to buy within 90 days, from sales before that date."""
    return purchase_probability(_view(spark, source_dir, CUSTOMER), PROPENSITY_DATE)


# Sources and sinks --------------------------------------------------------------


def bronze_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the layers and copy each raw table unchanged into bronze; count the copies."""
    copies = ingest_bronze(_store(spark, "bronze"), Sources.load(spark, source_dir).by_raw_name())
    parts = [
        copy.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name, copy in copies.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write raw customers as headered CSV and read it back as declared text."""
    raw = read_source(spark, source_dir, retail.RAW_CUSTOMERS)
    path = new_work_dir(spark, "customers-csv")
    token = safe_null_token(raw)
    write_table(raw, path, "csv", "errorifexists", null_token=token)
    schema = ", ".join(f"{c} string" for c in raw.columns)
    return read_table(spark, path, "csv", schema=schema, null_token=token)


SALES_FILE_FIELDS = [c for c in retail.SALES.column_names if c != "loaded_at"]


def sales_files_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load sales delivered as lines of files; malformed lines go to a quarantine table with their text."""
    lines = read_source(spark, source_dir, retail.SALES_FILES)
    read = read_lines(lines, "line", SALES_FILE_FIELDS, keys=["sale_id"], keep=["file_name"])
    return load_lines(_store(spark, "sales-files"), read, "sales_files", quarantine=True)


def table_overwrite_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite with one category, overwrite with another, then append a third."""
    products = model.silver_products(read_source(spark, source_dir, retail.RAW_PRODUCTS))
    path = new_work_dir(spark, "products-modes")
    write_table(products.where(F.col("category") == "Audio & Video"), path, "parquet", "overwrite")
    write_table(products.where(F.col("category") == "Kitchen"), path, "parquet", "overwrite")
    write_table(products.where(F.col("category") == "Garden"), path, "parquet", "append")
    return spark.read.parquet(path)


def gold_parquet_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the gold tables as Snappy Parquet and verify each copy against its source."""
    wh = _warehouse(spark, source_dir)
    gold = {
        "dim_customer": wh.dim_customer,
        "dim_product": wh.dim_product,
        "dim_store": wh.dim_store,
        "fact_sales": _store(spark, "fact").publish(wh.fact_sales(), "gold", "fact_sales"),
    }
    out_dir = new_work_dir(spark, "gold-export")
    parts = []
    for name, df in gold.items():
        write_table(df, f"{out_dir}/{name}", "parquet", "errorifexists")
        back = spark.read.parquet(f"{out_dir}/{name}")
        if back.dtypes != df.dtypes:
            raise ValueError(f"export of {name} changed its types: {back.dtypes} != {df.dtypes}")
        if content_checksum(back).first() != content_checksum(df).first():
            raise ValueError(f"export of {name} differs from the gold table")
        parts.append(back.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_sales_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the versioned fact partitioned by sale month; count the rows of each partition."""
    fact = _warehouse(spark, source_dir).fact_sales().withColumn("month", F.trunc("sale_date", "month"))
    path = new_work_dir(spark, "fact-by-month")
    fact.write.mode("errorifexists").partitionBy("month").parquet(path)
    stored = spark.read.schema(fact.schema).parquet(path)
    return stored.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))


# Stored warehouse runs ------------------------------------------------------------

INCREMENTAL_CUTOFF = dt.datetime(2026, 7, 1)


def _run(spark: SparkSession, label: str):
    return WarehouseRun(spark, new_work_dir(spark, label))


def warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every layer from the raw tables; return the audit of stored row counts."""
    return _run(spark, "warehouse").run(Sources.load(spark, source_dir), full_refresh=True)


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _run(spark, "warehouse-audit")
    wh.run(Sources.load(spark, source_dir), full_refresh=True)
    return wh.row_counts()


def warehouse_incremental_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load everything received before the cutoff, then everything since; return the fact."""
    sources = Sources.load(spark, source_dir)
    wh = _run(spark, "warehouse-incremental")
    wh.run(sources, loaded_before=INCREMENTAL_CUTOFF)
    wh.run(sources)
    return wh.fact()


def warehouse_late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load everything, then only address changes that arrived late; return the re-keyed fact."""
    sources = Sources.load(spark, source_dir)
    wh = _run(spark, "warehouse-late-changes")
    wh.run(sources)
    wh.run(replace(sources, changes=read_source(spark, source_dir, retail.LATE_CHANGES)))
    return wh.fact()


def warehouse_incremental_new_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """A second load that brings new customers, products and stores; return the re-keyed fact."""
    first = Sources.load(spark, source_dir)

    def with_later(df: DataFrame, name: str) -> DataFrame:
        return df.unionByName(read_source(spark, source_dir, name))

    grown = replace(
        first,
        customers=with_later(first.customers, retail.LATER_CUSTOMERS),
        products=with_later(first.products, retail.LATER_PRODUCTS),
        stores=with_later(first.stores, retail.LATER_STORES),
    )
    wh = _run(spark, "warehouse-new-entities")
    wh.run(first, loaded_before=INCREMENTAL_CUTOFF, judge_changes_once=True)
    wh.run(grown, judge_changes_once=True)
    return wh.fact()


def warehouse_second_run_unchanged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh twice over the same sources; count the rows that differ in each stored table."""
    sources = Sources.load(spark, source_dir)
    wh = _run(spark, "warehouse-twice")
    wh.run(sources, full_refresh=True)
    before = wh.tables()
    wh.run(sources, full_refresh=True)
    parts = [changed_rows(before[t], after, *t) for t, after in wh.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_tables_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the warehouse, register its tables in SQL and list the columns read by name."""
    wh = _run(spark, "warehouse-by-name")
    wh.run(Sources.load(spark, source_dir), full_refresh=True)
    parts = [
        column_inventory(spark.table(f"{layer}.{name}"), layer, name)
        for layer, name in register_tables(spark, wh.target)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_restart_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a run after the dimension step, restart it, and return the finished fact."""
    sources = Sources.load(spark, source_dir)
    wh = _run(spark, "warehouse-restart")
    try:
        wh.run(sources, run_id="restart", until="dimensions")
    except StopRun:
        pass
    wh.run(sources, run_id="restart")
    return wh.fact()


def fact_sales_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge sales loaded after the cutoff into the fact built from earlier loads.

    The fact is stored by sale month; the merge rewrites only the months that
    hold merged sales or the rows they replace.
    """
    wh = _warehouse(spark, source_dir)
    cutoff = F.lit(INCREMENTAL_CUTOFF)
    raw = wh.sources.sales
    early = model.silver_sales(raw.where(F.col("loaded_at") < cutoff))
    late = model.silver_sales(raw.where(F.col("loaded_at") >= cutoff))
    dims = (wh.dim_customer, wh.dim_product, wh.dim_store)
    store = _store(spark, "fact-upsert")
    month = F.trunc("sale_date", "month")
    store.publish_partitions(model.fact_sales(early, *dims).withColumn(MONTH, month), "gold", "fact_sales", MONTH)
    updates = model.fact_sales(late, *dims).withColumn(MONTH, month)
    merge_partitions(store, "gold", "fact_sales", updates, "sale_id", [F.col("sale_id")], MONTH, prefer_updates=True)
    return store.read_partitions("gold", "fact_sales").select(*retail.FACT_COLUMNS)


# A second business ------------------------------------------------------------------


def wholesale_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the wholesale star schema and return its sales view (named ``wholesale_sales``)."""
    store = _store(spark, "wholesale")

    def entities(spec) -> DataFrame:
        return clean_table(read_source(spark, source_dir, spec.name), spec)

    regions = entities(wholesale.REGIONS).select(F.col("r_regionkey").alias("n_regionkey"), F.col("r_name").alias("region"))
    nations = entities(wholesale.NATIONS).join(regions, "n_regionkey", "left")

    def dimension(spec, letter: str) -> DataFrame:
        source, key = entities(spec), spec.key
        attributes = [f"{letter}_name"]
        if f"{letter}_nationkey" in source.columns:
            places = nations.select(F.col("n_nationkey").alias(f"{letter}_nationkey"), F.col("n_name").alias("nation"), "region")
            source, attributes = source.join(places, f"{letter}_nationkey", "left"), [*attributes, "nation", "region"]
        return store.publish(build_dimension(source, key, f"{spec.name}_sk", attributes), "gold", f"dim_{spec.name}")

    customers, parts, suppliers = (
        dimension(spec, letter)
        for spec, letter in ((wholesale.CUSTOMERS, "c"), (wholesale.PARTS, "p"), (wholesale.SUPPLIERS, "s"))
    )
    lines = distinct_rows(read_source(spark, source_dir, "lineitem")).dropna(subset=list(wholesale.LINE_KEYS))
    sales = lines.join(entities(wholesale.ORDERS), F.col("l_orderkey") == F.col("o_orderkey"), "left").select(
        F.col("l_orderkey").alias("order_key"), F.col("l_linenumber").alias("line_number"),
        F.col("o_orderdate").cast("date").alias("order_date"), F.col("o_custkey").alias("c_custkey"),
        F.col("l_partkey").alias("p_partkey"), F.col("l_suppkey").alias("s_suppkey"), F.col("l_quantity").alias("quantity"),
        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("sales_amount"),
    )
    place = {"nation": "customer_nation", "region": "customer_region"}
    lookups = [
        Lookup(customers, "c_custkey", "customer_sk", attributes={"c_name": "customer_name", **place}),
        Lookup(parts, "p_partkey", "part_sk", attributes={"p_name": "part_name"}),
        Lookup(suppliers, "s_suppkey", "supplier_sk", attributes={"s_name": "supplier_name", "nation": "supplier_nation"}),
    ]
    keys = [replace(lookup, attributes={}) for lookup in lookups]
    fact = store.publish(build_fact(sales, keys, wholesale.FACT_COLUMNS), "gold", "fact_order_lines")
    star_view(fact, lookups, wholesale.VIEW_COLUMNS).createOrReplaceTempView("wholesale_sales")
    return spark.table("wholesale_sales")
