"""Structured Streaming jobs: the resumable archive ingest and the volume monitor."""

from tidemark.streaming.ingest import ArchiveIngest, BatchReport, ingest_legacy
from tidemark.streaming.monitor import WindowCounts, run_records_per_window

__all__ = [
    "ArchiveIngest",
    "BatchReport",
    "ingest_legacy",
    "WindowCounts",
    "run_records_per_window",
]
