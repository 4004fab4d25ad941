"""Predicates for the 20% holdout set that is excluded from training."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmario.register import COMPANY_KEY


def is_held_out_company() -> Column:
    """Return whether a company is held out. Splitting by company prevents data leakage between its branches."""
    return F.substring(COMPANY_KEY, -1, 1).isin("0", "1")


def is_held_out_request() -> Column:
    """Return whether a customer request is held out."""
    return F.col("request_id") % 5 == 0
