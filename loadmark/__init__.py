"""Incremental loads, dimensional models and data quality checks on Apache Spark."""

from loadmark.ledger.store import Ledger
from loadmark.operators.transform import Transform
from loadmark.plans.arguments import LoadRequest
from loadmark.plans.load import LoadJob
from loadmark.plans.settings import FeedSettings, LoadSettings, read_settings
from loadmark.plans.windows import WindowRules
from loadmark.session import build_session
from loadmark.sources.database import Database, DatabaseSource
from loadmark.sources.files import FileSource
from loadmark.sources.layout import Layout
from loadmark.sources.table import TableSpec
from loadmark.sources.warehouse import Warehouse
from loadmark.version import __version__

__all__ = [
    "Database",
    "DatabaseSource",
    "FeedSettings",
    "FileSource",
    "Layout",
    "Ledger",
    "LoadJob",
    "LoadRequest",
    "LoadSettings",
    "TableSpec",
    "Transform",
    "Warehouse",
    "WindowRules",
    "__version__",
    "build_session",
    "read_settings",
]
