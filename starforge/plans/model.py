"""The retail warehouse as lazy DataFrame plans, layer by layer.

Each function maps DataFrames to DataFrames; the jobs in
:mod:`starforge.plans.jobs` and the runs in :mod:`starforge.plans.warehouse`
decide what is published. Dense key numbering materialises its tagged rows,
because its range bounds are sampled, and :class:`Warehouse` materialises
finished dimensions so that each is computed once per build.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge import retail
from starforge.operators import scd2
from starforge.operators.clean import clean_table
from starforge.operators.dimensions import build_dimension
from starforge.operators.facts import Lookup, build_fact
from starforge.session import materialise


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One delivered table of a source folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Sources:
    """The five delivered tables."""

    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    sales: DataFrame
    changes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> Sources:
        return cls(
            customers=read_source(spark, source_dir, retail.RAW_CUSTOMERS),
            products=read_source(spark, source_dir, retail.RAW_PRODUCTS),
            stores=read_source(spark, source_dir, retail.RAW_STORES),
            sales=read_source(spark, source_dir, retail.RAW_SALES),
            changes=read_source(spark, source_dir, retail.CUSTOMER_CHANGES),
        )

    def by_raw_name(self) -> dict[str, DataFrame]:
        return {
            retail.RAW_CUSTOMERS: self.customers,
            retail.RAW_PRODUCTS: self.products,
            retail.RAW_STORES: self.stores,
            retail.RAW_SALES: self.sales,
        }


def silver_customers(raw: DataFrame) -> DataFrame:
    return clean_table(raw, retail.CUSTOMERS)


def silver_products(raw: DataFrame) -> DataFrame:
    return clean_table(raw, retail.PRODUCTS)


def silver_stores(raw: DataFrame) -> DataFrame:
    return clean_table(raw, retail.STORES)


def silver_sales(raw: DataFrame) -> DataFrame:
    return clean_table(raw, retail.SALES)


def dim_customer_initial(customers: DataFrame) -> DataFrame:
    return build_dimension(
        customers, "customer_id", "customer_sk", retail.CUSTOMER_ATTRIBUTES, effective_from="signup_date"
    )


def dim_product(products: DataFrame) -> DataFrame:
    return build_dimension(products, "product_id", "product_sk", retail.PRODUCT_ATTRIBUTES)


def dim_store(stores: DataFrame) -> DataFrame:
    return build_dimension(stores, "store_id", "store_sk", retail.STORE_ATTRIBUTES)


def counted_changes(changes_raw: DataFrame) -> DataFrame:
    return scd2.clean_change_feed(changes_raw, "customer_id", retail.CUSTOMER_TRACKED)


def apply_customer_changes(dim_customer: DataFrame, changes_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dimension after all change dates, status of every counted change)."""
    return scd2.apply_changes(
        dim_customer, counted_changes(changes_raw), "customer_id", "customer_sk", retail.CUSTOMER_TRACKED
    )


def customer_status(dim_customer: DataFrame, changes_raw: DataFrame) -> DataFrame:
    return scd2.classify_changes(
        dim_customer, counted_changes(changes_raw), "customer_id", retail.CUSTOMER_TRACKED
    ).select("customer_id", "change_date", "status")


def sales_lookups(
    dim_customer: DataFrame, dim_product: DataFrame, dim_store: DataFrame, with_attributes: bool = False,
    versioned: bool = True,
) -> list[Lookup]:
    """The fact's three lookups; with attributes they also carry the view's columns."""
    cust = prod = store = {}
    if with_attributes:
        cust = {
            "customer_id": "customer_id",
            "customer_name": "customer_name",
            "city": "customer_city",
            "state": "customer_state",
        }
        prod = {"product_id": "product_id", "product_name": "product_name", "category": "category"}
        store = {"store_id": "store_id", "store_name": "store_name", "city": "store_city", "state": "store_state"}
    return [
        Lookup(dim_customer, "customer_id", "customer_sk", versioned=versioned, attributes=cust),
        Lookup(dim_product, "product_id", "product_sk", attributes=prod),
        Lookup(dim_store, "store_id", "store_sk", attributes=store),
    ]


def fact_sales(
    sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_store: DataFrame, versioned: bool = True
) -> DataFrame:
    """One fact row per silver sale, keyed against the customer version valid on its date.

    Without ``versioned`` the customer dimension has one row per customer, matched by id only.
    Stores, the smallest dimension, come first: a broadcast join then replaces their ids by short
    keys before the larger dimensions shuffle the sales. Measures are derived again after the joins,
    so that no shuffle carries them.
    """
    lookups = sales_lookups(dim_customer, dim_product, dim_store, versioned=versioned)
    measures = {m.name: m.expr().alias(m.name) for m in retail.SALES.measures}
    carried = [c for c in retail.FACT_COLUMNS if c not in measures]
    keyed = build_fact(sales, lookups[::-1], carried, event_date="sale_date")
    return keyed.select(*[measures.get(c, F.col(c)) for c in retail.FACT_COLUMNS])


ALL_DIMENSIONS = ("customer", "product", "store")
VIEW_COLUMNS_BY_DIMENSION = {
    "customer": ("customer_id", "customer_name", "customer_city", "customer_state"),
    "product": ("product_id", "product_name", "category"),
    "store": ("store_id", "store_name", "store_city", "store_state"),
}


def view_columns(dimensions=ALL_DIMENSIONS) -> list[str]:
    """The view's columns, in view order, for the dimensions joined."""
    wanted = {c for d in dimensions for c in VIEW_COLUMNS_BY_DIMENSION[d]}
    base = {"sale_id", "sale_date", "quantity", "unit_price", "sales_amount"}
    return [c for c in retail.VIEW_COLUMNS if c in base or c in wanted]


def sales_view_from_silver(
    sales: DataFrame,
    dim_customer: DataFrame | None,
    dim_product: DataFrame | None,
    dim_store: DataFrame | None,
    dimensions=ALL_DIMENSIONS,
) -> DataFrame:
    """The denormalised view computed in the same joins that key the fact.

    Each lookup returns both the surrogate key and the attributes of the row
    it matched, so this equals joining the fact back to its dimensions by
    surrogate key, with one join per dimension instead of two. Every lookup
    matches at most one row, so a report that needs only some dimensions can
    leave the other joins out (Spark does not remove an unused outer join by
    itself) without changing its rows. Customers, whose texts are the longest,
    are joined after products, so that no later shuffle carries their texts.
    """
    lookups = dict(zip(ALL_DIMENSIONS, sales_lookups(dim_customer, dim_product, dim_store, with_attributes=True)))
    chosen = [lookups[name] for name in ("product", "customer", "store") if name in dimensions]
    return build_fact(sales, chosen, view_columns(dimensions), event_date="sale_date")


class Warehouse:
    """Every layer of one warehouse build, computed on first use.

    Silver tables stay lazy plans. Key numbering materialises its rows, so a
    dimension is a projection over stored rows; the customer dimension after
    its history is applied is written once more, so later joins read a stored
    table instead of replanning the history.
    """

    def __init__(self, sources: Sources):
        self.sources = sources

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver_customers(self.sources.customers)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver_products(self.sources.products)

    @cached_property
    def silver_stores(self) -> DataFrame:
        return silver_stores(self.sources.stores)

    @cached_property
    def silver_sales(self) -> DataFrame:
        return silver_sales(self.sources.sales)

    @cached_property
    def dim_customer_initial(self) -> DataFrame:
        return dim_customer_initial(self.silver_customers)

    @cached_property
    def _applied(self) -> tuple[DataFrame, DataFrame]:
        dim, status = apply_customer_changes(self.dim_customer_initial, self.sources.changes)
        return materialise(dim, "dim-customer"), status

    @property
    def dim_customer(self) -> DataFrame:
        """The customer dimension after every change date."""
        return self._applied[0]

    @cached_property
    def change_status(self) -> DataFrame:
        return customer_status(self.dim_customer_initial, self.sources.changes)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self.silver_products)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dim_store(self.silver_stores)

    def prepare(self, dimensions=ALL_DIMENSIONS) -> None:
        """Build the needed dimensions as concurrent Spark jobs.

        The customer chain (initial load, then history) and the product and
        store dimensions do not depend on each other, so their small jobs
        share the cluster instead of queueing behind one another.
        """
        tasks = {
            "customer": lambda: self.dim_customer,
            "product": lambda: self.dim_product,
            "store": lambda: self.dim_store,
        }
        if not dimensions:
            return
        jobs = [tasks[d] for d in dimensions]
        with ThreadPoolExecutor(max_workers=4) as pool:
            for future in [pool.submit(j) for j in jobs]:
                future.result()

    def fact_sales(self) -> DataFrame:
        self.prepare()
        return fact_sales(self.silver_sales, self.dim_customer, self.dim_product, self.dim_store)

    def sales_view(self, dimensions=ALL_DIMENSIONS) -> DataFrame:
        """The sales view; with ``dimensions`` only those lookups are built and joined."""
        self.prepare(dimensions)
        dims = {
            "customer": self.dim_customer if "customer" in dimensions else None,
            "product": self.dim_product if "product" in dimensions else None,
            "store": self.dim_store if "store" in dimensions else None,
        }
        sales = self.silver_sales
        return sales_view_from_silver(sales, dims["customer"], dims["product"], dims["store"], dimensions)

