"""Estimate plausible weather for any place from its nearest weather station, using Apache Spark."""

from nearsky.settings import Defaults, Settings, Thresholds

__all__ = ["Defaults", "Settings", "Thresholds"]
__version__ = "0.1.0"
