"""Layered order analytics on Apache Spark: landed CSV files to raw tables, enriched tables and marts."""

from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import run_streaming

__all__ = ["Warehouse", "build_session", "run_streaming"]
