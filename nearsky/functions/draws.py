"""Deterministic, hash-based random sampling.

Each draw is a hash of the seed and the row key. Unlike ``rand``, it does not depend on
partitioning, so task retries and reruns produce the same value for every row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, date_add, floor, lit, md5, substring

from nearsky.settings import Settings

# Classic day sampling maps a draw to one of 1000 buckets, then takes the bucket modulo 365.
_CLASSIC_STEPS = 1000
_CLASSIC_DAYS = 365


def digest(key: Column, seed: int, salt: str) -> Column:
    """Return the hex MD5 digest of ``seed|salt|key``. Different salts give independent draws."""
    return md5(concat(lit(f"{seed}|{salt}|"), key.cast("string")))


def uniform(key: Column, seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1) from the first 32 bits of the key's digest."""
    return conv(substring(digest(key, seed, salt), 1, 8), 16, 10).cast("long") / float(
        2**32
    )


def day_sampling_fraction(key: Column, settings: Settings) -> Column:
    """Return the value in [0, 1) used to sample a place's observation date."""
    return uniform(key, settings.seed, "date")


def classic_day(draw: Column, settings: Settings) -> Column:
    """Map a draw to a date by classic sampling, which is biased towards the first 270 days and omits day 366."""
    return date_add(
        lit(settings.first_day),
        (floor(draw * _CLASSIC_STEPS) % _CLASSIC_DAYS).cast("int"),
    )


def uniform_day(draw: Column, settings: Settings) -> Column:
    """Map a draw to a date, uniformly over the year."""
    return date_add(lit(settings.first_day), floor(draw * settings.days).cast("int"))


def drawn_day(key: Column, settings: Settings) -> Column:
    """Sample the observation date for a place key."""
    sampler = uniform_day if settings.uniform_days else classic_day
    return sampler(day_sampling_fraction(key, settings), settings)
