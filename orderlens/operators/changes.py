"""Outcomes of a batch of change requests of one kind.

The back office applied one request at a time. Here a whole batch is decided at
once: which requests are accepted and which ids and SKUs they give out. Each
function takes the stored tables and validated commands and returns one row per
request of its kind: seq, kind, reject_reason and the ids. A rejected request
changes nothing; ``effects.changed_rows`` has what accepted ones change.

A batch of one kind keeps two careful rules that a one-by-one run
(``outcomes.decide``) doesn't: an id number or SKU that some request of the
batch has taken stays taken, and a category stops at its first SKU clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.skus import format_sku, sku_number
from orderlens.operators.ordering import dense_numbers, high_water, materialize, number_within, requested
from orderlens.sources.tables import Tables


def _reason(current: Column, new_reason: str, condition: Column) -> Column:
    return F.when(current.isNotNull(), current).when(condition, F.lit(new_reason))


def place_orders(t: Tables, commands: DataFrame) -> DataFrame:
    """Outcome of each placement: order_id, customer_id and whether it created the customer.

    A known id number reuses its customer unchanged; a new one creates a
    customer from its first accepted request, which must carry a name (earlier
    requests for that number without a name are rejected ``missing_data``).
    """
    cmds = commands.where(F.col("kind") == "place_order").select("seq", "kind", "reject_reason", "customer")
    cmds = cmds.withColumn("_idn", F.col("customer.id_number"))
    known = (requested(t.customers.select(F.col("id_number").alias("_idn"), "customer_id"), "_idn", cmds)
             .groupBy("_idn").agg(F.min("customer_id").alias("_known_id")))
    cmds = cmds.join(known, "_idn", "left")
    valid_new = cmds.where(F.col("reject_reason").isNull() & F.col("_known_id").isNull())
    first_named = (valid_new.where(F.col("customer.name").isNotNull())
                   .groupBy("_idn").agg(F.min("seq").alias("_creator_seq")))
    cmds = (cmds.join(first_named, "_idn", "left")
            .withColumn("reject_reason", _reason(
                F.col("reject_reason"), "missing_data",
                F.col("_known_id").isNull() & (F.col("_creator_seq").isNull() | (F.col("seq") < F.col("_creator_seq"))))))
    cmds = materialize(cmds)
    accepted = cmds.where("reject_reason is null")
    creators = accepted.where(F.col("seq") == F.col("_creator_seq"))
    new_ids = dense_numbers(creators.select("_idn", "seq"), ["seq"], high_water(t.customers, "customer_id"), "_new_id").drop("seq")
    accepted = (dense_numbers(accepted.select("seq", "_idn", "_known_id", "_creator_seq"), ["seq"], high_water(t.shop_orders, "order_id"), "order_id")
                .join(new_ids, "_idn", "left")
                .select("seq", "order_id", F.coalesce("_known_id", "_new_id").alias("customer_id"), (F.col("seq") == F.col("_creator_seq")).alias("new_customer")))
    return (cmds.select("seq", "kind", "reject_reason").join(accepted, "seq", "left")
            .withColumn("new_customer", F.coalesce("new_customer", F.lit(False))))


def _order_targets(t: Tables, cmds: DataFrame) -> DataFrame:
    """Commands with the owner (``_owner``) of the order that they name; ``order_not_found`` if it is not stored."""
    stored = requested(t.shop_orders.select(F.col("order_id").alias("target_id"), F.col("customer_id").alias("_owner"), F.lit(True).alias("_found")), "target_id", cmds)
    return cmds.join(stored, "target_id", "left").withColumn("reject_reason", _reason(F.col("reject_reason"), "order_not_found", F.col("_found").isNull()))


def update_order_statuses(t: Tables, commands: DataFrame) -> DataFrame:
    """Outcome of each status change: order_id and the status set. An unknown order is rejected ``order_not_found``."""
    cmds = _order_targets(t, commands.where(F.col("kind") == "set_status").select("seq", "kind", "reject_reason", "target_id", "status"))
    return cmds.select("seq", "kind", F.col("target_id").alias("order_id"), "reject_reason", F.when(F.col("reject_reason").isNull(), F.col("status")).alias("status"))


def edit_orders(t: Tables, commands: DataFrame) -> DataFrame:
    """Outcome of each edit: order_id, and the stored customer (``owner``) whose row it overwrites.

    Rejections: ``order_not_found``; ``duplicate_id_number`` when the sent id
    number belongs to another stored customer, or an earlier accepted edit set
    it for another customer (a number freed inside the batch is still taken).
    """
    cmds = materialize(_order_targets(t, commands.where(F.col("kind") == "edit_order").select(
        "seq", "kind", "reject_reason", "target_id", F.col("customer.id_number").alias("_idn"))))
    people = t.customers.select("customer_id", "id_number")
    stored_customers = requested(people.select(F.col("customer_id").alias("_owner"), F.lit(True).alias("_owner_stored")), "_owner", cmds)
    holders = (requested(people.select(F.col("id_number").alias("_idn"), "customer_id"), "_idn", cmds)
               .groupBy("_idn").agg(F.min("customer_id").alias("_holder"), F.max("customer_id").alias("_holder_max")))
    cmds = materialize(cmds.join(stored_customers, "_owner", "left").join(holders, "_idn", "left"))
    claims = (cmds.where(F.col("reject_reason").isNull() & F.col("_holder").isNull() & F.col("_owner_stored"))
              .groupBy("_idn").agg(F.min_by("_owner", "seq").alias("_claimer"), F.min("seq").alias("_claim_seq")))
    cmds = cmds.join(claims, "_idn", "left")
    other_holder = ~F.col("_holder").eqNullSafe(F.col("_owner")) | ~F.col("_holder_max").eqNullSafe(F.col("_owner"))
    clash = (F.col("_holder").isNotNull() & other_holder) | (
        F.col("_holder").isNull() & (F.col("_claim_seq") < F.col("seq")) & ~F.col("_claimer").eqNullSafe(F.col("_owner")))
    cmds = cmds.withColumn("reject_reason", _reason(F.col("reject_reason"), "duplicate_id_number", F.coalesce(clash, F.lit(False))))
    return cmds.select("seq", "kind", F.col("target_id").alias("order_id"), "reject_reason", F.when(F.col("_owner_stored"), F.col("_owner")).alias("owner"))


def _before_stop(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Requests numbered before the one at which their category stops (``stops``: category, _stop)."""
    return requests.join(stops, "category", "left").where("_stop is null or _n < _stop").drop("_stop")


def settle_clashes(requests: DataFrame) -> DataFrame:
    """The requests (seq, category, _n, sku) that get their SKU where categories share a prefix.

    The smallest seq gets a SKU. The other categories stop there, so their later numbers are in nobody's way. A
    category is stopped once the one that beat it is sure to come that far. Every turn settles the lowest open
    clash of each prefix at least.
    """
    while True:
        first = requests.groupBy("sku").agg(F.min_by(F.struct("seq", "category", "_n"), "seq").alias("_first"))
        lost = materialize(requests.join(first, "sku").where(F.col("seq") > F.col("_first.seq")).groupBy("category")
                           .agg(F.min("_n").alias("_stop"), F.min_by("_first", "_n").alias("_first")))
        if lost.isEmpty():
            return requests
        winners = lost.select(F.col("category").alias("_winner"), F.col("_stop").alias("_winner_stop"))
        sure = (lost.join(winners, F.col("_first.category") == F.col("_winner"), "left")
                .where(F.col("_winner_stop").isNull() | (F.col("_first._n") < F.col("_winner_stop")))
                .select("category", "_stop"))
        requests = materialize(_before_stop(requests, sure))


def add_products(t: Tables, commands: DataFrame) -> DataFrame:
    """Outcome of each new product: product_id and SKU.

    The n-th accepted request of an exact category gets the number after the
    SKU of the newest stored product of that category (all trailing digits),
    plus n, padded to at least three digits behind the prefix. A SKU that is
    stored, or given earlier in this batch to another category sharing the
    prefix, rejects that request and every later one of its category as
    ``duplicate_sku``.
    """
    cmds = commands.where(F.col("kind") == "add_product").select("seq", "kind", "reject_reason", "category")
    base = (requested(t.products, "category", cmds).groupBy("category")
            .agg(sku_number(F.max_by("sku", "product_id")).alias("_base")))
    valid = number_within(cmds.where(F.col("reject_reason").isNull()).join(base, "category", "left"),
                          "category", ["seq"], "_n")
    valid = materialize(valid.withColumn("sku", format_sku(F.col("category"), F.coalesce("_base", F.lit(0)) + F.col("_n"))))
    stored = requested(t.products.select("sku"), "sku", valid)
    stops = valid.join(stored, "sku", "left_semi").groupBy("category").agg(F.min("_n").alias("_stop"))
    accepted = dense_numbers(settle_clashes(_before_stop(valid, stops)), ["seq"], high_water(t.products, "product_id"),
                             "product_id")
    return (cmds.select("seq", "kind", "reject_reason")
            .join(accepted.select("seq", "product_id", "sku"), "seq", "left")
            .withColumn("reject_reason", _reason(F.col("reject_reason"), "duplicate_sku", F.col("product_id").isNull())))


def update_products(t: Tables, commands: DataFrame) -> DataFrame:
    """Outcome of each product update. An unknown product is ``product_not_found``; one whose stored stock is null
    cannot compute a change and rejects ``missing_data``."""
    cmds = commands.where(F.col("kind") == "update_product").select("seq", "kind", "reject_reason", "target_id")
    stored = requested(t.products.select(F.col("product_id").alias("target_id"), F.lit(True).alias("_found"), F.col("quantity").alias("_old")), "target_id", cmds)
    cmds = (cmds.join(stored, "target_id", "left")
            .withColumn("reject_reason", _reason(F.col("reject_reason"), "product_not_found", F.col("_found").isNull()))
            .withColumn("reject_reason", _reason(F.col("reject_reason"), "missing_data", F.col("_old").isNull())))
    return cmds.select("seq", "kind", F.col("target_id").alias("product_id"), "reject_reason")


def delete_products(t: Tables, commands: DataFrame) -> DataFrame:
    """Outcome of each delete: product_id and whether it was stored (``existed``). An unknown id is a silent success."""
    cmds = commands.where(F.col("kind") == "delete_product").select("seq", "kind", F.col("target_id").alias("product_id"))
    stored = requested(t.products.select("product_id"), "product_id", cmds).distinct().withColumn("existed", F.lit(True))
    return cmds.join(stored, "product_id", "left").select(
        "seq", "kind", "product_id", F.lit(None).cast("string").alias("reject_reason"), F.coalesce("existed", F.lit(False)).alias("existed"))
