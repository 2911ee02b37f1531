"""Run parameters of the club pipeline.

Everything that the pipeline treats as a constant of the business lives
here, so that a caller can change opening hours, the calendar or the
booked types without touching an operator.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

SECONDS_PER_DAY = 86_400


def clock_seconds(text: str) -> int:
    """Seconds of day of an ``HH:mm[:ss]`` literal."""
    parts = [int(p) for p in text.split(":")]
    while len(parts) < 3:
        parts.append(0)
    h, m, s = parts
    return h * 3600 + m * 60 + s


@dataclass(frozen=True)
class ClubParams:
    """Calendar, opening hours and business vocabulary of one club.

    ``as_of`` is "today": every age, tenure and future-date check is
    computed against it, so runs are reproducible.
    """

    start_date: dt.date = dt.date(2022, 1, 1)
    as_of: dt.date = dt.date(2024, 6, 30)
    open_time: str = "08:00:00"
    close_time: str = "23:00:00"
    # Inclusive date ranges during which the outdoor courts are closed.
    winter_breaks: tuple[tuple[dt.date, dt.date], ...] = (
        (dt.date(2022, 1, 1), dt.date(2022, 3, 19)),
        (dt.date(2022, 12, 6), dt.date(2023, 3, 26)),
    )
    # Booking types that count as a booked slot in the utilization metrics.
    booked_types: tuple[str, ...] = ("Gereserveerd",)
    # Court numbers outside this inclusive range are flagged by the range audit.
    court_range: tuple[int, int] = (1, 5)
    # Precipitation in mm above which an hour raises a rain alert.
    rain_alert_mm: float = 2.0
    # Labels of the filler slots produced by the occupancy tiling.
    available_type: str = "Beschikbaar"
    closed_type: str = "Gesloten"
    not_booked_text: str = "Niet geboekt"
    club_closed_text: str = "Club niet open"

    @property
    def open_seconds(self) -> int:
        return clock_seconds(self.open_time)

    @property
    def close_seconds(self) -> int:
        return clock_seconds(self.close_time)

    @property
    def grid_days(self) -> int:
        """Number of days in the calendar spine, both ends included."""
        return max((self.as_of - self.start_date).days, 0) + 1


DEFAULT_PARAMS = ClubParams()
