"""Shared table access for the entry points."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import masters
from ..tables import STORAGE_ORDER, current_runs, read_in_file_order, read_in_storage_order, read_table

# Where the secret of the pseudonyms is read from: the session's configuration, else the environment.
SECRET_CONF = "autolot.pseudonym.secret"
SECRET_ENV = "AUTOLOT_PSEUDONYM_SECRET"


class Tables:
    """Readers for one table folder; normalised masters are built on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def in_order(self, name: str) -> DataFrame:
        """A master table with its storage order (column ``STORAGE_ORDER``), for first-row-per-key work."""
        return read_in_storage_order(self.spark, self.root, name)

    def ordered(self, name: str) -> DataFrame:
        """A master table with each row's storage position (column ``position``)."""
        return read_in_file_order(self.spark, self.root, name)

    @property
    def listings(self) -> DataFrame:
        return self.raw("listings")

    @property
    def models(self) -> DataFrame:
        return self.raw("car_models")

    @property
    def brands(self) -> DataFrame:
        return self.raw("brands")

    @property
    def locations(self) -> DataFrame:
        return self.raw("locations")

    @property
    def runs(self) -> DataFrame:
        """Runs in their current state, one row per id (the table itself is append-only)."""
        return current_runs(self.raw("generation_runs"))

    @property
    def run_events(self) -> DataFrame:
        return self.raw("run_events")

    @property
    def changes(self) -> DataFrame:
        return self.raw("listing_changes")

    @property
    def pages(self) -> DataFrame:
        return self.raw("crawled_pages")

    def employees(self) -> DataFrame:
        return masters.normalize_employees(self.in_order("employee_master"), order=STORAGE_ORDER)

    def areas(self) -> DataFrame:
        return masters.normalize_areas(self.in_order("area_master"), order=STORAGE_ORDER)

    def deep_areas(self) -> DataFrame:
        """The same areas under reporting lines of any depth."""
        return masters.normalize_areas(self.in_order("area_deep"), order=STORAGE_ORDER)


def pseudonym_secret(spark: SparkSession, secret: str | None = None) -> str:
    """The secret given, else the configured one; without any, no pseudonym is made."""
    found = secret or spark.conf.get(SECRET_CONF, None) or os.environ.get(SECRET_ENV)
    if not found:
        raise RuntimeError(f"no secret for pseudonyms: set {SECRET_CONF} in the session or {SECRET_ENV} in the environment")
    return found
