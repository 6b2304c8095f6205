"""Shared inputs of the jobs: the order union, the enriched and base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallerflow.columns import DEFAULT_COMPANY
from tallerflow.operators.orders import enrich_orders, executed_only, union_orders
from tallerflow.sources.tables import read_orders


def order_union(spark: SparkSession, data_dir: str, empresa_id: str = DEFAULT_COMPANY) -> DataFrame:
    """Non-deleted rows of both order tables with their place among all orders."""
    prev, corr = read_orders(spark, data_dir, with_order=True)
    return union_orders(prev, corr, empresa_id)


def enriched_orders(spark: SparkSession, data_dir: str, empresa_id: str = DEFAULT_COMPANY) -> DataFrame:
    """Every non-deleted order with all derived columns (before the executed filter)."""
    return enrich_orders(order_union(spark, data_dir, empresa_id))


def base_orders(spark: SparkSession, data_dir: str, empresa_id: str = DEFAULT_COMPANY) -> DataFrame:
    """The base table: enriched executed orders.  Category frequencies are
    ranked over all non-deleted orders, executed or not."""
    return executed_only(enriched_orders(spark, data_dir, empresa_id))
