"""The retail star schema: four sources, three dimensions, one fact.

This is the library's first configuration. Table names, column kinds and
survivor rules are stated here once and read by every operator and job.
"""

from __future__ import annotations

from starforge.spec import DATE, KEEP, LONG, MONEY, TEXT, Measure, TableSpec

# Raw source table names, as delivered.
RAW_CUSTOMERS = "raw_customers"
RAW_PRODUCTS = "raw_products"
RAW_STORES = "raw_stores"
RAW_SALES = "raw_sales"
CUSTOMER_CHANGES = "customer_changes"
# Address changes that arrive after their effective date.
LATE_CHANGES = "late_changes"
# Sales of tills that were offline: lines of comma-separated files.
SALES_FILES = "sales_files"
# A second delivery of entities, laid out like the first.
LATER_CUSTOMERS = "later_customers"
LATER_PRODUCTS = "later_products"
LATER_STORES = "later_stores"
RAW_TABLES = (RAW_CUSTOMERS, RAW_PRODUCTS, RAW_STORES, RAW_SALES)

CUSTOMERS = TableSpec(
    name="customers",
    columns=(
        ("customer_id", TEXT),
        ("customer_name", TEXT),
        ("email", TEXT),
        ("city", TEXT),
        ("state", TEXT),
        ("signup_date", DATE),
    ),
    key="customer_id",
    required=("customer_id",),
)

PRODUCTS = TableSpec(
    name="products",
    columns=(("product_id", TEXT), ("product_name", TEXT), ("category", TEXT), ("price", MONEY)),
    key="product_id",
    required=("product_id",),
)

STORES = TableSpec(
    name="stores",
    columns=(("store_id", TEXT), ("store_name", TEXT), ("city", TEXT), ("state", TEXT)),
    key="store_id",
    required=("store_id",),
)

SALES = TableSpec(
    name="sales",
    columns=(
        ("sale_id", KEEP),
        ("sale_date", DATE),
        ("customer_id", TEXT),
        ("product_id", TEXT),
        ("store_id", TEXT),
        ("quantity", LONG),
        ("unit_price", MONEY),
        ("loaded_at", KEEP),
    ),
    key="sale_id",
    required=("sale_id", "customer_id", "product_id", "store_id"),
    # The latest delivery of a sale wins.
    survivor_first=(("loaded_at", True),),
    measures=(Measure("sales_amount", "quantity", "unit_price"),),
    measures_after="unit_price",
    few_copies=True,
)

# Source spec by raw table name, for reports that walk every raw table.
SPEC_BY_RAW = {
    RAW_CUSTOMERS: CUSTOMERS,
    RAW_PRODUCTS: PRODUCTS,
    RAW_STORES: STORES,
    RAW_SALES: SALES,
}

# Dimension layout.
CUSTOMER_ATTRIBUTES = ("customer_name", "email", "city", "state")
CUSTOMER_TRACKED = ("city", "state")
PRODUCT_ATTRIBUTES = ("product_name", "category", "price")
STORE_ATTRIBUTES = ("store_name", "city", "state")

DIM_CUSTOMER_COLUMNS = (
    "customer_sk",
    "customer_id",
    "customer_name",
    "email",
    "city",
    "state",
    "effective_date",
    "expiry_date",
    "is_current",
)
FACT_COLUMNS = (
    "sale_id",
    "sale_date",
    "customer_sk",
    "product_sk",
    "store_sk",
    "quantity",
    "unit_price",
    "sales_amount",
)
VIEW_COLUMNS = (
    "sale_id",
    "sale_date",
    "customer_id",
    "customer_name",
    "customer_city",
    "customer_state",
    "product_id",
    "product_name",
    "category",
    "store_id",
    "store_name",
    "store_city",
    "store_state",
    "quantity",
    "unit_price",
    "sales_amount",
)
