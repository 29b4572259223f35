"""Run parameters shared by the jobs.

Jobs never read the wall clock: the run instant is an explicit parameter, so a
rerun of a day gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

# Default run instant of the jobs and its calendar day.
DEFAULT_AS_OF = datetime(2026, 3, 15, 12, 0, 0)
DEFAULT_DAY = DEFAULT_AS_OF.date()
# Instant of the previous daily run, used by the day-over-day jobs.
DEFAULT_PREVIOUS_AS_OF = datetime(2026, 3, 14, 12, 0, 0)

# Clubs whose clearance the daily feed publishes by default.
DEFAULT_CLUBS = (6279,)

# Offer sources, compared as exact text.
BROAD_SOURCES = ("BROADREACH",)
PERSONALIZED_SOURCES = ("Tetris", "TIO")
KNOWN_SOURCES = BROAD_SOURCES + PERSONALIZED_SOURCES

# Discount types a feed accepts, compared as exact text.
VALID_DISCOUNT_TYPES = ("DOLLAR_OFF_EACH", "AMOUNT_OFF", "PERCENT_OFF")

# Price action types.
BASE_PRICE = "BP"
MARKDOWN = "MD"
KNOWN_RETAIL_TYPES = ("BP", "MD", "TPR")

# Product status that counts as sellable.
ACTIVE_STATUS = "ACTIVE"

# Audiences above this many member rows are published in their own batch.
AUDIENCE_LIMIT = 50_000

# Default date range of the calendar reports.
DEFAULT_CALENDAR_FROM = date(2026, 3, 1)
DEFAULT_CALENDAR_TO = date(2026, 3, 31)

# Default seed of the random ids, so a rerun tags rows the same way.
DEFAULT_SEED = 20240710


@dataclass(frozen=True)
class RunParams:
    """The parameters of one daily run."""

    as_of: datetime = DEFAULT_AS_OF
    clubs: tuple[int, ...] | None = DEFAULT_CLUBS
    audience_limit: int = AUDIENCE_LIMIT
    seed: int = DEFAULT_SEED
    sources: tuple[str, ...] = field(default=KNOWN_SOURCES)

    @property
    def day(self) -> date:
        return self.as_of.date()
