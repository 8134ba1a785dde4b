"""Spark jobs and reports for the finances and executive pay of US tax-exempt organizations."""

from exemptlake.session import build_session
from exemptlake.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
