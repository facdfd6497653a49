"""Entry points of the generation jobs, sized by the tables they read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import blank_to_null
from ..operators import generate, masters
from .context import Tables


def synth_employees(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """As many generated employees as the employee file has distinct keys."""
    t = Tables(spark, root)
    if n is None:
        n = t.raw("employee_master").select(F.count_distinct(blank_to_null("EMP_NO"))).first()[0]
    return generate.synth_employees(spark, int(n), t.employees())


def synth_areas(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """A two-level area hierarchy managed by the folder's employees, as many areas as the area file keys."""
    t = Tables(spark, root)
    if n is None:
        n = t.raw("area_master").select(F.count_distinct(blank_to_null("AREA_ID"))).first()[0]
    return generate.synth_areas(spark, int(n), t.employees(), t.areas())


def synth_listings(spark: SparkSession, root: str, start: int | None = None, n: int | None = None) -> DataFrame:
    """New listings after the highest listing id, as many as the folder holds, with valid keys."""
    t = Tables(spark, root)
    if start is None or n is None:
        hi, count = t.listings.agg(F.coalesce(F.max("id"), F.lit(0)), F.count(F.lit(1))).first()
        start = hi if start is None else start
        n = count if n is None else n
    eligible = masters.eligible_areas(t.areas(), t.employees())
    return generate.synth_listings(spark, int(start), int(n), t.models, t.brands, t.locations, eligible, t.listings)

