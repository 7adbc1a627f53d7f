"""Declared schemas of the stored tables.

Money is exact decimal (price decimal(12,2), order total decimal(18,2)), ids
and quantities are bigint, times are wall-clock ``timestamp_ntz`` with whole
seconds, and identity numbers and postal codes stay text to keep leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = ("customer_id bigint, name string, id_number string, phone string, email string, "
             "street string, city string, postal_code string")
PRODUCTS = ("product_id bigint, sku string, name string, category string, price decimal(12,2), "
            "quantity bigint, min_quantity bigint, creation_timestamp timestamp_ntz, "
            "last_updated_timestamp timestamp_ntz, last_ordered_timestamp timestamp_ntz")
SHOP_ORDERS = ("order_id bigint, customer_id bigint, date date, status string, total decimal(18,2), "
               "creation_timestamp timestamp_ntz, last_updated_timestamp timestamp_ntz")
ORDER_ITEMS = "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint"
ORDER_LOGS = "log_id bigint, order_id bigint, action string, timestamp timestamp_ntz"
PRODUCT_LOGS = "log_id bigint, product_id bigint, action string, quantity_change bigint, timestamp timestamp_ntz"
CHANGE_REQUESTS = "seq bigint, ts timestamp_ntz, method string, path string, body string"

TABLE_DDL = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_logs": ORDER_LOGS,
    "product_logs": PRODUCT_LOGS,
    "change_requests": CHANGE_REQUESTS,
}

# First column of each table: its key.
TABLE_KEYS = {name: ddl.split(" ", 1)[0] for name, ddl in TABLE_DDL.items()}

CUSTOMER_FIELDS = ("name", "id_number", "phone", "email", "street", "city", "postal_code")


def struct_type(table: str) -> T.StructType:
    """The declared schema of a stored table as a ``StructType`` (needs an active session)."""
    return T.StructType.fromDDL(TABLE_DDL[table])
