"""Detection settings: window geometry, rule thresholds and result expiry."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class DetectionSettings:
    """Parameters of one detection run.

    Windows are ``[start, start + window_s)`` with starts on multiples of
    ``slide_s``; equal values give tumbling windows. An IP window is a bot
    when its event count exceeds ``max_events``, its distinct categories
    exceed ``max_categories`` or its clicks per effective view exceed
    ``max_ctr``, where a window without views counts ``zero_views`` views.
    ``watermark_s`` is the lateness a streaming run tolerates and ``ttl_s``
    how long a written result stays live.
    """

    window_s: int = 6
    slide_s: int = 1
    watermark_s: int = 1
    max_events: int = 1000
    max_categories: int = 5
    max_ctr: float = 3.0
    zero_views: float = 0.5
    ttl_s: int = 600

    def __post_init__(self) -> None:
        if self.window_s <= 0 or self.slide_s <= 0:
            raise ValueError("window_s and slide_s must be positive")
        if self.slide_s > self.window_s:
            raise ValueError("slide_s must not exceed window_s")
        if self.zero_views <= 0:
            raise ValueError("zero_views must be positive, it divides the click count")
        if self.watermark_s < 0 or self.ttl_s <= 0:
            raise ValueError("watermark_s must be >= 0 and ttl_s > 0")

    @property
    def windows_per_event(self) -> int:
        """Upper bound on the number of windows one event falls into."""
        return -(-self.window_s // self.slide_s)

    def replace(self, **changes) -> "DetectionSettings":
        values = asdict(self)
        values.update(changes)
        return DetectionSettings(**values)


DEFAULT_SETTINGS = DetectionSettings()

SETTINGS_COLUMNS = (
    "window_s", "slide_s", "watermark_s", "max_events", "max_categories",
    "max_ctr", "zero_views", "ttl_s",
)


def settings_from_row(row) -> DetectionSettings:
    """Build settings from one row of a settings-profile table."""
    return DetectionSettings(
        window_s=int(row["window_s"]), slide_s=int(row["slide_s"]),
        watermark_s=int(row["watermark_s"]), max_events=int(row["max_events"]),
        max_categories=int(row["max_categories"]), max_ctr=float(row["max_ctr"]),
        zero_views=float(row["zero_views"]), ttl_s=int(row["ttl_s"]),
    )


def load_profiles(profiles: DataFrame) -> dict[str, DetectionSettings]:
    """Read a settings-profile table (one row per named profile).

    The table is configuration; its rows are brought to the driver one at a time.
    """
    return {r["profile"]: settings_from_row(r)
            for r in profiles.select("profile", *SETTINGS_COLUMNS).toLocalIterator()}


def load_profile(profiles: DataFrame, name: str) -> DetectionSettings:
    """Settings of the named profile."""
    rows = (profiles.filter(profiles.profile == name)
            .select("profile", *SETTINGS_COLUMNS).limit(2).collect())
    if len(rows) != 1:
        raise KeyError(f"settings profile {name!r} not found exactly once")
    return settings_from_row(rows[0])
