"""Stored warehouse tables by name in SQL.

A stored warehouse is a folder. :func:`register_tables` gives a session that knows only this folder
a database per layer with one view per table, for example ``gold.fact_sales``, and the joined view
``gold.sales_summary``. The views live in the session's catalog, so with a lasting catalog (a Hive
metastore) every later session sees them; with Spark's in-memory one a later application calls the
function again. They show the versions that were current at the call. Registering a second
warehouse in the same catalog replaces the views of the first.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starforge.plans.warehouse import LAYERS, LOAD_MONTH, MONTH, VIEW_NAME, WarehouseRun

SALES_SUMMARY = """
SELECT f.sale_id, f.sale_date,
       c.customer_id, c.customer_name, c.city AS customer_city, c.state AS customer_state,
       p.product_id, p.product_name, p.category,
       s.store_id, s.store_name, s.city AS store_city, s.state AS store_state,
       f.quantity, f.unit_price, f.sales_amount
FROM gold.fact_sales f
LEFT JOIN gold.dim_customer c ON c.customer_sk = f.customer_sk
LEFT JOIN gold.dim_product p ON p.product_sk = f.product_sk
LEFT JOIN gold.dim_store s ON s.store_sk = f.store_sk
"""


def register_tables(spark: SparkSession, target: str) -> list[tuple[str, str]]:
    """Create the views for the warehouse stored under ``target``; return their (layer, name)."""
    warehouse = WarehouseRun(spark, target)
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    names, released = [], warehouse.released()
    for (layer, name), table in warehouse.tables().items():
        shown = [(c, t) for c, t in table.dtypes if c not in (MONTH, LOAD_MONTH)]
        path = warehouse.store.data_path(layer, name, released.get(name) if layer == "gold" else None)
        if path is None:
            source = "SELECT " + ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in shown) + " WHERE false"
        else:
            source = "SELECT " + ", ".join(f"`{c}`" for c, _ in shown) + f" FROM parquet.`{path}`"
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {source}")
        names.append((layer, name))
    spark.sql(f"CREATE OR REPLACE VIEW gold.{VIEW_NAME} AS {SALES_SUMMARY}")
    return [*names, ("gold", VIEW_NAME)]
