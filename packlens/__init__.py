"""Spark jobs that relate prepaid recharge packs to subscriber usage and net revenue."""

from packlens.config import Study
from packlens.feeds import Feeds
from packlens.session import build_session
from packlens.sources.landing import ParquetLanding, Prepared, TextLanding
from packlens.sources.table import StoredTable

__all__ = [
    "Feeds",
    "ParquetLanding",
    "Prepared",
    "StoredTable",
    "Study",
    "TextLanding",
    "build_session",
]
