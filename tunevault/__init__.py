"""Spark jobs for building, maintaining and querying a large music catalog."""

from tunevault.catalog import Catalog, load_catalog, read_table
from tunevault.session import create_session

__all__ = ["Catalog", "create_session", "load_catalog", "read_table"]
