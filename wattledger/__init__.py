"""Spark jobs that load, model and analyse daily capacity and outage readings of generating units."""

from wattledger.ingest.pulls import LivePull, RecordedPull
from wattledger.model.build import build_model, build_model_with_quarantine
from wattledger.model.tables import Model
from wattledger.refresh import refresh_feeds
from wattledger.session import build_session
from wattledger.sources.dataset import read_model
from wattledger.sources.http import PagedSource
from wattledger.sources.partitioning import Partitioning
from wattledger.sources.warehouse import Warehouse
from wattledger.views.pages import fetch_page, query_page
from wattledger.views.requests import ViewRequest

__all__ = [
    "LivePull",
    "Model",
    "PagedSource",
    "Partitioning",
    "RecordedPull",
    "ViewRequest",
    "Warehouse",
    "build_model",
    "build_model_with_quarantine",
    "build_session",
    "fetch_page",
    "query_page",
    "read_model",
    "refresh_feeds",
]
