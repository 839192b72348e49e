"""Governed gross-to-net revenue and market-share reporting for a drug manufacturer, built on Apache Spark."""

from rxledger.session import open_session
from rxledger.sources.ledgers import Ledgers
from rxledger.sources.tables import Warehouse

__all__ = ["Ledgers", "Warehouse", "open_session"]
