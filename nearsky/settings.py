"""Configurable business rules: seed, year, time zone, thresholds and defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Thresholds:
    """Thresholds used by the weather condition rules."""

    rainfall: float = 20
    gust: float = 50
    pressure: float = 100
    humidity: float = 85
    dull_sunshine: float = 5
    bright_sunshine: float = 10


@dataclass(frozen=True)
class Defaults:
    """Default values used to impute missing readings."""

    temperature: float = 20.0
    pressure: float = 1001.0
    humidity: float = 55.0


@dataclass(frozen=True)
class Settings:
    """Configuration that, together with the input tables, fully determines a report's content.

    Attributes:
        seed: Random seed for sampling places and assigning their days.
        year: Year to sample days from.
        uniform_days: Sample days uniformly instead of using the classic rule, which is skewed towards early dates.
        zone: Time zone of the local midnight timestamp on each report line.
    """

    seed: int = 42
    year: int = 2016
    uniform_days: bool = False
    zone: str = "Australia/Sydney"
    thresholds: Thresholds = Thresholds()
    defaults: Defaults = Defaults()

    @property
    def first_day(self) -> date:
        return date(self.year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.year, 12, 31)

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1


DEFAULT_SETTINGS = Settings()
