"""Products that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256  # products of one order that meet in one group


def products_bought_together(active_items: DataFrame, block: int = BLOCK) -> DataFrame:
    """product_a, product_b (in code point order), orders, orders_a, orders_b and lift of every pair of
    different products that share an order.

    Lines are reduced to one row per order and product first.  An order with more than ``block``
    products (walk-in sales share one order per branch) is cut into blocks of products, and each two blocks
    meet in a group of their own: no task gets all pairs of a large order.
    """
    baskets = active_items.select("order_key", "product").distinct()
    sizes = baskets.groupBy("order_key").agg(F.count("*").alias("_size"))
    blocks = F.ceil(F.col("_size") / block).cast("int")
    dealt = (baskets.join(sizes.where("_size > 1"), "order_key")
             .withColumn("_own", F.pmod(F.xxhash64("product"), blocks).cast("int")))
    meetings = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(F.col("_own"), other).alias("_low"), F.greatest(F.col("_own"), other).alias("_high")))
    met = dealt.select("order_key", "product", "_own", F.inline(meetings))
    a, b = met.withColumnsRenamed({"product": "product_a", "_own": "_a"}), met.withColumnsRenamed({"product": "product_b", "_own": "_b"})
    pairs = a.join(b, ["order_key", "_low", "_high"]).where(
        (F.col("product_a") < F.col("product_b"))
        & (F.least("_a", "_b") == F.col("_low")) & (F.greatest("_a", "_b") == F.col("_high")))
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    alone = baskets.groupBy("product").agg(F.count("*").alias("_n"))
    total = sizes.agg(F.count("*")).scalar()
    return (together.join(alone.toDF("product_a", "orders_a"), "product_a").join(alone.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))
