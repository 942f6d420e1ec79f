"""Profile, audit, cleanse and publish retail invoice lines with Spark."""

from tillwash.operators.cleanse import clean_column, clean_retail
from tillwash.session import build_session
from tillwash.sources.warehouse import WarehouseTable

__all__ = ["WarehouseTable", "build_session", "clean_column", "clean_retail"]
