"""Structured Streaming jobs over the account feeds.

Exports arrive as daily Parquet files in one landing folder per feed (optionally in
``file_tdate=<yyyymmdd>`` subfolders). Each job reads the feeds with ``readStream`` while
the calendar, contracts, products and bars are static tables, and keeps its results in the
shared folder. Every query has a checkpoint, and each micro-batch writes under its own
batch id with an overwrite, so a restarted query neither loses nor repeats a file.
"""

from fundrisk.streaming.account_days import streaming_account_daily, streaming_fund_report
from fundrisk.streaming.late_rows import streaming_late_rows
from fundrisk.streaming.margin_alerts import streaming_margin_alerts
from fundrisk.streaming.monitor import streaming_feed_monitor
from fundrisk.streaming.sources import feed_stream

__all__ = ["feed_stream", "streaming_account_daily", "streaming_feed_monitor", "streaming_fund_report", "streaming_late_rows", "streaming_margin_alerts"]
