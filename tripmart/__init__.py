"""A taxi trip warehouse on Apache Spark: cleaning, star schema, reports, audits and streaming jobs."""

from tripmart.period import DEFAULT_PERIOD, Period
from tripmart.sources.inputs import Inputs
from tripmart.warehouse.star import Star
from tripmart.warehouse.tables import Warehouse

__all__ = ["DEFAULT_PERIOD", "Inputs", "Period", "Star", "Warehouse"]
