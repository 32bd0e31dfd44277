"""Readers for the source tables.

``Tables`` binds a session to a folder holding one Parquet dataset per
table (``<root>/<name>.parquet`` or a partitioned folder ``<root>/<name>``)
and reads each with its declared schema. Reports receive a ``Tables``, so
the same plan runs over raw extracts or over the cleaned, tenant-
partitioned tables the loaders write.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.schemas import SCHEMAS


@dataclass
class Tables:
    """Source tables of one data folder.

    ``calls_distinct`` tells the reports that ``call_register`` already
    holds each row once (true for the cleaned table written by
    ``load_call_register``), so they skip their own de-duplication shuffle.
    ``frames`` replaces a table by a DataFrame (for example the newly
    arrived calls of an incremental refresh).
    """

    spark: SparkSession
    root: str
    paths: dict[str, str] = field(default_factory=dict)
    calls_distinct: bool = False
    assets_distinct: bool = False
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        single = f"{self.root.rstrip('/')}/{name}.parquet"
        folder = f"{self.root.rstrip('/')}/{name}"
        if "://" not in single and not os.path.exists(single) and os.path.exists(folder):
            return folder
        return single

    def read(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def with_frame(self, name: str, df: DataFrame, distinct: bool = False) -> "Tables":
        """A copy that reads ``df`` as table ``name``."""
        frames = dict(self.frames)
        frames[name] = df
        calls_distinct = distinct if name == "call_register" else self.calls_distinct
        return Tables(self.spark, self.root, dict(self.paths), calls_distinct,
                      self.assets_distinct, frames)

    # Named accessors keep report code readable.
    def call_register(self) -> DataFrame:
        return self.read("call_register")

    def call_status_history(self) -> DataFrame:
        return self.read("call_status_history")

    def asset_master(self) -> DataFrame:
        return self.read("asset_master")

    def asset_service_contract(self) -> DataFrame:
        return self.read("asset_service_contract")

    def customer_master(self) -> DataFrame:
        return self.read("customer_master")

    def equipment(self) -> DataFrame:
        return self.read("equipment")

    def category_type_link(self) -> DataFrame:
        return self.read("category_type_link")

    def employee(self) -> DataFrame:
        return self.read("employee")

    def users(self) -> DataFrame:
        return self.read("users")

    def dealer_mapping_to_employee(self) -> DataFrame:
        return self.read("dealer_mapping_to_employee")

    def dealer_company_location_mapping(self) -> DataFrame:
        return self.read("dealer_company_location_mapping")


def tables(spark: SparkSession, root: str, **kwargs) -> Tables:
    return Tables(spark, root, **kwargs)
