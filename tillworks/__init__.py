"""Retail and churn analytics on Apache Spark."""

from tillworks.session import build_session
from tillworks.sources.catalog import load_tables

__all__ = ["build_session", "load_tables"]
