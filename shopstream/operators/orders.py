"""Order feeds: the filtered union of two feeds and daily product totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import stripped
from shopstream.functions.time import utc_day_of_timestamp


def filtered_union(a: DataFrame, b: DataFrame, keep_a: Column, keep_b: Column) -> DataFrame:
    """``(a WHERE keep_a) UNION ALL (b WHERE keep_b)``, matched by column name.

    Duplicates stay.  Both inputs must be batch, or both streams.
    """
    return a.where(keep_a).unionByName(b.where(keep_b))


def large_a_small_b() -> tuple[Column, Column]:
    """The union's feed predicates: feed A keeps amount > 2, feed B amount < 2."""
    return F.col("amount") > 2, F.col("amount") < 2


def order_union(orders: DataFrame) -> DataFrame:
    """Large feed-A orders and small feed-B orders from one order table.

    When both feeds live in one table, the union is one scan with the two
    branch predicates OR-ed, instead of scanning the table twice.
    """
    keep_a, keep_b = large_a_small_b()
    return orders.where(((F.col("feed") == "A") & keep_a) | ((F.col("feed") == "B") & keep_b))


ORDER_UNION_SQL = """
SELECT * FROM shop_orders WHERE feed = 'A' AND amount > 2
UNION ALL
SELECT * FROM shop_orders WHERE feed = 'B' AND amount < 2
"""


def daily_product_orders(orders: DataFrame) -> DataFrame:
    """Orders, quantity and distinct buyers per (UTC day, feed, product).

    Redelivered orders (same ``seq``) are removed first.
    """
    rows = orders.select("seq", "ts", "feed", "product", "user", "amount").dropDuplicates(["seq"])
    return rows.groupBy(utc_day_of_timestamp("ts").alias("day"), "feed", "product").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("amount").cast("bigint")).alias("amount"),
        F.count_distinct("user").alias("buyers"))


DAILY_PRODUCT_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM shop_orders)
SELECT CAST(ts AS DATE) AS day, feed, product, count(*) AS orders,
       CAST(sum(amount) AS BIGINT) AS amount, count(DISTINCT user) AS buyers
FROM r GROUP BY 1, 2, 3
"""


def products_bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of products that share baskets, and how much more often than chance.

    A basket is what one user ordered on one UTC day, over both feeds; names are
    stripped and in lower case.  Orders without user, product or amount are left
    out.  ``lift`` is the pair's share of baskets over the product of both
    shares.  Equal baskets are counted before pairs are formed, so popular
    combinations cost one row each.
    """
    items = (orders.select("user", utc_day_of_timestamp("ts").alias("day"),
                           F.lower(stripped("product")).alias("product"), "amount")
             .where("user is not null and product != '' and amount >= 1"))
    baskets = (items.groupBy("user", "day").agg(F.sort_array(F.collect_set("product")).alias("products"))
               .groupBy("products").agg(F.count("*").alias("n")))
    single = baskets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    a, b = (single.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = (baskets.select(F.explode("products").alias("product_a"), "products", "n")
             .select("product_a", F.explode(F.filter("products", lambda other: other > F.col("product_a")))
                     .alias("product_b"), "n")
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("baskets")))
    lift = F.col("baskets").cast("double") * baskets.agg(F.sum("n")).scalar() / (F.col("n_a") * F.col("n_b"))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "baskets", lift.alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = r"""
WITH i AS (SELECT DISTINCT user, CAST(ts AS DATE) AS day,
                  lower(regexp_replace(product, '^[\s\x{3000}\x{a0}]+|[\s\x{3000}\x{a0}]+$', '', 'g')) AS product
           FROM shop_orders WHERE user IS NOT NULL AND amount >= 1),
k AS (SELECT * FROM i WHERE product <> ''),
t AS (SELECT count(*) AS n FROM (SELECT DISTINCT user, day FROM k)),
s AS (SELECT product, count(*) AS n FROM k GROUP BY 1),
p AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets
      FROM k a JOIN k b ON a.user = b.user AND a.day = b.day AND a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, baskets, baskets * t.n / (x.n * y.n) AS lift
FROM p JOIN s x ON x.product = product_a JOIN s y ON y.product = product_b, t
"""
