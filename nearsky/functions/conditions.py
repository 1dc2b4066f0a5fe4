"""Rules for deriving a weather label from a day's typed readings."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, get, lit, when

from nearsky.settings import Thresholds


class Rule(NamedTuple):
    """A predicate on one column and the label to assign when it matches."""

    label: str
    column: str
    test: Callable[[Column, Thresholds], Column]

    def holds(self, thresholds: Thresholds) -> Column:
        """Return whether a record matches the rule, or null if the reading is missing."""
        return self.test(col(self.column), thresholds)


# The report's labels and their rules, in order of priority. Rules are numbered from 1.
RULES = (
    Rule("Rainy", "rain_flag", lambda flag, thresholds: flag),
    Rule("Rainy", "rainfall", lambda depth, thresholds: depth > thresholds.rainfall),
    Rule(
        "Windy",
        "wind_gust_speed",
        lambda speed, thresholds: floor(speed) > thresholds.gust,
    ),
    Rule(
        "Windy",
        "pressure_9am",
        lambda pressure, thresholds: pressure < thresholds.pressure,
    ),
    Rule(
        "Humid",
        "humidity_9am",
        lambda humidity, thresholds: humidity > thresholds.humidity,
    ),
    Rule(
        "Cloudy", "sunshine", lambda hours, thresholds: hours < thresholds.dull_sunshine
    ),
    Rule(
        "Partial Cloudy",
        "sunshine",
        lambda hours, thresholds: (hours > thresholds.dull_sunshine)
        & (hours < thresholds.bright_sunshine),
    ),
    Rule(
        "Sunny",
        "sunshine",
        lambda hours, thresholds: hours > thresholds.bright_sunshine,
    ),
)
DEFAULT_LABEL = "Clear Sky"
LABELS = tuple(sorted({DEFAULT_LABEL, *(rule.label for rule in RULES)}))


@cache
def first_rule(thresholds: Thresholds) -> Column:
    """Return the number of the first matching rule, or null if none match."""
    return coalesce(
        *(
            when(rule.holds(thresholds), rule_no)
            for rule_no, rule in enumerate(RULES, 1)
        )
    )


def rule_label(rule_no: Column) -> Column:
    """Return the label for a rule number, or the default label if the number is null."""
    labels = lit([DEFAULT_LABEL, *(rule.label for rule in RULES)])
    return get(labels, coalesce(rule_no, lit(0)))
