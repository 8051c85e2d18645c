"""The wholesale star schema: order lines with their customers, parts and suppliers.

A second description for the same operators as the retail model. Entities have numeric keys, and
the place of a customer or supplier comes through its nation.
"""

from __future__ import annotations

from starforge.spec import KEEP, TEXT, TableSpec


def _entity(name: str, letter: str, columns: tuple[str, ...]) -> TableSpec:
    kinds = tuple((f"{letter}_{c}", TEXT if c == "name" else KEEP) for c in columns)
    return TableSpec(name=name, columns=kinds, key=kinds[0][0], required=(kinds[0][0],))


CUSTOMERS = _entity("customer", "c", ("custkey", "name", "nationkey"))
SUPPLIERS = _entity("supplier", "s", ("suppkey", "name", "nationkey"))
PARTS = _entity("part", "p", ("partkey", "name"))
NATIONS = _entity("nation", "n", ("nationkey", "name", "regionkey"))
REGIONS = _entity("region", "r", ("regionkey", "name"))
ORDERS = TableSpec(
    name="orders", columns=(("o_orderkey", KEEP), ("o_custkey", KEEP), ("o_orderdate", KEEP)),
    key="o_orderkey", required=("o_orderkey",),
)
LINE_KEYS = ("l_partkey", "l_suppkey")

FACT_COLUMNS = (
    "order_key", "line_number", "order_date", "customer_sk", "part_sk", "supplier_sk", "quantity", "sales_amount",
)
VIEW_COLUMNS = (
    "order_key", "line_number", "order_date", "customer_sk", "customer_name", "customer_nation", "customer_region",
    "part_sk", "part_name", "supplier_sk", "supplier_name", "supplier_nation", "quantity", "sales_amount",
)
