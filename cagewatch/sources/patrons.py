"""Patron lookups from the customer master and analyst reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cagewatch.operators.ranking import first_per_key
from cagewatch.sources.specs import CUSTOMERS, PATRON_REVIEWS
from cagewatch.sources.tables import Tables

REPORTED = "reported"
CLEARED = "cleared"


def patron_names(tables: Tables) -> DataFrame:
    """Return the latest ``customername`` per ``customernumber``; break ties by ascending name."""
    sort_order = [*CUSTOMERS.newest_first, F.asc_nulls_last("customername")]
    latest_df = first_per_key(tables.read(CUSTOMERS), CUSTOMERS.key, sort_order)
    return latest_df.select("customernumber", "customername")


def reported_patrons(tables: Tables) -> DataFrame:
    """Return each distinct ``ptnid`` reported by analysts, with ``is_reported`` set to true."""
    reported_df = tables.read(PATRON_REVIEWS).filter(F.col("outcome") == REPORTED)
    return reported_df.select("ptnid").distinct().withColumn("is_reported", F.lit(True))
