"""Access to a folder of Parquet tables, one file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

OPERATIONAL_TABLES = (
    "app_users",
    "stations",
    "piles",
    "pricing_rules",
    "pricing_periods",
    "recharges",
    "charge_orders",
    "request_log",
)
SESSION_TABLES = ("session_log", "site_registry", "weather_obs", "region_shapes")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).stations`` reads stations.parquet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
