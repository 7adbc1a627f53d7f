"""Sample data generation as Spark jobs.

Values are drawn from ``xxhash64(seed, id, field)`` rather than a random
generator, so the same parameters give the same rows on any cluster layout,
and the job scales with ``n`` like any other Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.effects import rows_of
from orderlens.operators.ordering import dense_numbers, high_water, materialize, requested
from orderlens.sources.tables import Tables

# Statuses a generated order may have.
SEED_STATUSES = ["Delivered", "Shipped", "Pending", "Order Received", "Cancelled"]
SEED_CREATED = "Order created (Seed)"


def draw(seed: int, *parts, modulo: int | Column) -> Column:
    """A deterministic draw in [0, modulo) from the seed and the given columns or literals."""
    cols = [F.lit(seed).cast("bigint")] + [p if isinstance(p, Column) else F.lit(p) for p in parts]
    m = modulo if isinstance(modulo, Column) else F.lit(modulo)
    return F.pmod(F.xxhash64(*cols), m.cast("bigint"))


def _indexed(df: DataFrame, key: str) -> DataFrame:
    """Rows with a dense 0-based index in key order."""
    return dense_numbers(df.select(key), [key], -1, "_idx")


def generate_orders(spark: SparkSession, t: Tables, n: int, seed: int = 42,
                    as_of: str = "2026-01-01 00:00:00") -> tuple[dict[str, DataFrame], DataFrame]:
    """Generate ``n`` orders for stored customers and products, with lines, stock and seed logs.

    Each order gets a random customer and status, a date 1-180 days before
    ``as_of`` with a creation time 1-23 hours before that day's start offset,
    and 1-4 distinct products of 1-3 units each. The total is units x price,
    rounded half-up to cents. Stock falls by the units, last-ordered is set,
    and the order and product logs get seed entries. Without customers or
    products nothing is generated. Returns the changed rows of each table and
    the new orders.
    """
    customers = materialize(_indexed(t.customers, "customer_id"))
    products = materialize(_indexed(t.products, "product_id"))
    n_customers = customers.agg(F.count(F.lit(1))).scalar()
    n_products = products.agg(F.count(F.lit(1))).scalar()
    first_id = high_water(t.shop_orders, "order_id")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    statuses = F.array(*[F.lit(s) for s in SEED_STATUSES])
    base = spark.range(1, n + 1).where((n_customers > 0) & (n_products > 0))
    days = draw(seed, F.col("id"), "days", modulo=180) + 1
    hours = draw(seed, F.col("id"), "hours", modulo=23) + 1
    created = as_of_ts - F.make_dt_interval(days.cast("int"), hours.cast("int"))
    orders = base.select(
        (first_id + F.col("id")).alias("order_id"), F.col("id").alias("n"),
        draw(seed, F.col("id"), "customer", modulo=n_customers).alias("_cidx"),
        F.element_at(statuses, (draw(seed, F.col("id"), "status", modulo=len(SEED_STATUSES)) + 1).cast("int"))
        .alias("status"),
        F.date_sub(F.to_date(as_of_ts), days.cast("int")).alias("date"),
        created.alias("creation_timestamp"))
    orders = materialize(orders.join(customers.withColumnRenamed("_idx", "_cidx"), "_cidx"))
    k = F.least(draw(seed, F.col("n"), "lines", modulo=4) + 1, n_products)
    lines = orders.select("order_id", "n", "creation_timestamp",
                          draw(seed, F.col("n"), "start", modulo=n_products).alias("_start"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), k - 1)).alias("pos"))
    lines = (lines.withColumn("_pidx", F.pmod(F.col("_start") + F.col("pos"), n_products))
             .join(products.withColumnRenamed("_idx", "_pidx"), "_pidx")
             .withColumn("quantity", draw(seed, F.col("n"), F.col("pos"), "units", modulo=3) + 1)
             .join(t.products.select("product_id", "price"), "product_id"))
    first_line = high_water(t.order_items, "order_item_id")
    lines = dense_numbers(lines, ["order_id", "pos"], first_line, "order_item_id")
    totals = lines.groupBy("order_id").agg(
        F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0)).cast("decimal(18,2)").alias("total"))
    new_orders = materialize(
        orders.join(totals, "order_id", "left")
        .select("order_id", "customer_id", "date", "status",
                F.coalesce("total", F.lit(0).cast("decimal(18,2)")).alias("total"),
                "creation_timestamp", F.col("creation_timestamp").alias("last_updated_timestamp")))
    lines = materialize(lines)
    moved = lines.groupBy("product_id").agg(F.sum("quantity").alias("sold"), F.max_by("creation_timestamp", "order_id").alias("ordered"))
    products = requested(t.products, "product_id", moved).join(moved, "product_id")
    # One audit row per line and per order, numbered like the lines and orders themselves.
    first_product_log, first_order_log = high_water(t.product_logs, "log_id"), high_water(t.order_logs, "log_id")
    return {
        "shop_orders": rows_of(new_orders, "shop_orders"),
        "order_items": rows_of(lines, "order_items"),
        "products": rows_of(products, "products", quantity=F.col("quantity") - F.col("sold"), last_ordered_timestamp=F.col("ordered")),
        "product_logs": rows_of(
            lines, "product_logs", log_id=first_product_log + F.col("order_item_id") - first_line, quantity_change=-F.col("quantity"),
            action=F.concat(F.lit("Sale (Order #"), F.col("order_id").cast("string"), F.lit(")")), timestamp=F.col("creation_timestamp")),
        "order_logs": rows_of(new_orders, "order_logs", log_id=first_order_log + F.col("order_id") - first_id, action=F.lit(SEED_CREATED),
                              timestamp=F.col("creation_timestamp")),
    }, new_orders


# Catalogue categories with the price range (in shekels) of the generated items.
CATEGORY_PRICES = {
    "Jackets": (900, 3500),
    "Pants": (250, 900),
    "Shirts": (150, 600),
    "Vests": (200, 800),
    "Ties": (60, 250),
    "Fabrics": (80, 400),
}
# Words the invented product and customer names are built from.
STYLES = ["Classic", "Slim", "Tailored", "Relaxed", "Lightweight", "Heritage"]
MATERIALS = ["Wool", "Linen", "Cotton", "Tweed", "Silk", "Flannel"]
COLOURS = ["Navy", "Charcoal", "Ivory", "Olive", "Burgundy", "Sand"]
GIVEN_NAMES = ["Orin", "Tessa", "Marlo", "Fenna", "Jory", "Willa", "Cato", "Runa"]
FAMILY_NAMES = ["Ashdown", "Birkwell", "Corvane", "Dellmoor", "Elmhart", "Fernsby", "Grindal", "Hartwick"]


def number_catalog(items: DataFrame, order_col: str = "n") -> DataFrame:
    """First SKUs of a new catalogue: 1 to n within each category, in input order."""
    from orderlens.functions.skus import format_sku
    from orderlens.operators.ordering import number_within
    numbered = number_within(items, "category", [order_col], "__n")
    return numbered.withColumn("sku", format_sku(F.col("category"), F.col("__n"))).drop("__n")


def _pick(words: list[str], seed: int, key: Column, field: str) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (draw(seed, key, field, modulo=len(words)) + 1).cast("int"))


def generate_products(spark: SparkSession, n: int, seed: int = 42, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """``n`` catalogue products spread over the six categories, with SKUs numbered per category.

    Price is uniform in the category's range (whole shekels and agorot), stock
    20-100, reorder level 5, 10 or 15, created 200-365 days before ``as_of``.
    """
    cats = list(CATEGORY_PRICES)
    key = F.col("id")
    category = F.element_at(F.array(*[F.lit(c) for c in cats]), (F.col("id") % len(cats) + 1).cast("int"))
    low = F.element_at(F.array(*[F.lit(CATEGORY_PRICES[c][0]) for c in cats]), (F.col("id") % len(cats) + 1).cast("int"))
    high = F.element_at(F.array(*[F.lit(CATEGORY_PRICES[c][1]) for c in cats]), (F.col("id") % len(cats) + 1).cast("int"))
    cents = draw(seed, key, "price", modulo=((high - low) * 100 + 1).cast("bigint"))
    items = spark.range(1, n + 1).select(
        F.col("id").alias("product_id"), F.col("id").alias("n"), category.alias("category"),
        F.concat_ws(" ", _pick(STYLES, seed, key, "style"), _pick(MATERIALS, seed, key, "material"),
                    category, F.lit("-"), _pick(COLOURS, seed, key, "colour")).alias("name"),
        (low + cents / 100).cast("decimal(12,2)").alias("price"),
        (draw(seed, key, "stock", modulo=81) + 20).alias("quantity"),
        ((draw(seed, key, "min", modulo=3) + 1) * 5).alias("min_quantity"),
        (F.lit(as_of).cast("timestamp_ntz")
         - F.make_dt_interval((draw(seed, key, "age", modulo=166) + 200).cast("int"))).alias("creation_timestamp"))
    return number_catalog(items).select(
        "product_id", "sku", "name", "category", "price", "quantity", "min_quantity", "creation_timestamp",
        F.lit(None).cast("timestamp_ntz").alias("last_updated_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("last_ordered_timestamp"))


def generate_customers(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` customers with unique nine-digit id numbers and contact fields."""
    key = F.col("id")
    # A multiplier coprime to 10^9 makes the id numbers a permutation, hence unique.
    idn = F.format_string("%09d", F.pmod(key * F.lit(387_420_489) + F.lit(seed), F.lit(1_000_000_000)))
    given = _pick(GIVEN_NAMES, seed, key, "given")
    family = _pick(FAMILY_NAMES, seed, key, "family")
    return spark.range(1, n + 1).select(
        F.col("id").alias("customer_id"), F.concat_ws(" ", given, family).alias("name"), idn.alias("id_number"),
        F.format_string("05%d-%07d", draw(seed, key, "area", modulo=10), draw(seed, key, "phone", modulo=10_000_000))
        .alias("phone"),
        F.format_string("%s.%s%d@example.com", F.lower(given), F.lower(family), key).alias("email"),
        F.format_string("Main %d", draw(seed, key, "street", modulo=200) + 1).alias("street"),
        F.lit("Tel Aviv").alias("city"),
        F.format_string("%07d", draw(seed, key, "zip", modulo=10_000_000)).alias("postal_code"))
