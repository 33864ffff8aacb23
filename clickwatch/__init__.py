"""Bot detection for advertising click streams, built on Spark DataFrames.

Ad events arrive as JSON lines. ``clickwatch`` parses and routes them into
click and view topics, sets malformed lines aside with a reason, profiles
every IP address over sliding event-time windows, flags addresses by event
rate, category spread and click-to-view ratio, and keeps expiring tables of
flagged addresses and their latest ratios. The same DataFrame functions run
on batch tables and on Structured Streaming inputs.
"""

from clickwatch.settings import DEFAULT_SETTINGS, DetectionSettings

__all__ = ["DEFAULT_SETTINGS", "DetectionSettings"]
