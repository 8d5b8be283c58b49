"""Order and counter-tick reports over ``shop_orders`` and ``keyed_ticks``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import orders, render, windows
from shopstream.session import new_run_dir
from shopstream.sinks.index import (
    FolderTransport,
    IndexSettings,
    index_documents,
    read_folder_index,
)
from shopstream.sources.tables import read_table

ORDERS = "shop_orders"
TICKS = "keyed_ticks"


def order_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_union(read_table(spark, tables_dir, ORDERS))


def order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render.order_documents(orders.order_union(read_table(spark, tables_dir, ORDERS)))


def daily_product_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.daily_product_orders(read_table(spark, tables_dir, ORDERS))


def tumbling_product_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.tumbling_product_max(read_table(spark, tables_dir, ORDERS))


def product_window_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    maxima = windows.tumbling_product_max(read_table(spark, tables_dir, ORDERS))
    return render.product_window_documents(maxima)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.products_bought_together(read_table(spark, tables_dir, ORDERS))


def sliding_key_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.sliding_key_sum(read_table(spark, tables_dir, TICKS))


def sliding_key_sum_whole_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.sliding_key_sum(read_table(spark, tables_dir, TICKS), with_rows=True)


def index_bulk_delivery(spark: SparkSession, tables_dir: str, index: str = "orders",
                        settings: IndexSettings | None = None, root: str | None = None,
                        flush_size: int = 1000) -> DataFrame:
    """Deliver the merged orders to a search index in bulk requests.

    One document per order, id = its ``seq`` (a redelivered order
    overwrites).  Overloaded items are resent with backoff, other rejections
    fail the job.  With the default file-backed index the held documents are
    read back.
    """
    if settings is None:
        settings = IndexSettings(FolderTransport(root or new_run_dir(spark, "index")),
                                 flush_size=flush_size)
    docs = render.order_documents(orders.order_union(read_table(spark, tables_dir, ORDERS)))
    docs = docs.select(F.col("seq").cast("string").alias("doc_id"), "data")
    index_documents(docs, settings, ["data"], index=index, id_col="doc_id")
    return read_folder_index(spark, settings.transport.root, index, "data STRING")
