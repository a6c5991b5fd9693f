"""Air-traffic data lake and analytics on Apache Spark."""

from aerolake.session import create_session
from aerolake.sources.lake import Lake
from aerolake.sources.table import MissingTableError

__all__ = ["Lake", "MissingTableError", "create_session"]
