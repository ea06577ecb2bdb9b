"""Structured Streaming jobs over the feeds as streams of newly landed files."""
from alertscope.streaming.reports import STREAMING_REPORTS, read_streaming_report, start_streaming_report

__all__ = [
    "STREAMING_REPORTS",
    "read_streaming_report",
    "start_streaming_report",
]
