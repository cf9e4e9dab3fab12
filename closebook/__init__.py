"""Month-end reporting and warehouse loads as PySpark jobs."""

from closebook.context import ReportingContext
from closebook.session import build_session
from closebook.sources.warehouse import Warehouse

__all__ = ["ReportingContext", "Warehouse", "build_session"]
