"""Number parsing, UTC time truncation and deterministic random values. Column arguments are SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, point and exponent. Spark's cast also accepts "nan", "1d" and hex.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), body)[0]


def double_literal(value: float) -> str:
    """Format ``value`` as a SQL literal that is parsed as DOUBLE rather than DECIMAL."""
    return f"{float(value)!r}D"


def is_finite(number: str) -> Column:
    """Check that ``number`` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.expr(f"abs({number}) < double('inf')")


def parse_finite_number(text: str) -> Column:
    """Parse ``text`` as a finite decimal number, ignoring surrounding spaces. Return null if it is invalid."""
    number = rf"try_cast(regexp_extract({text}, r'\A *+({DECIMAL_PATTERN}) *+\z', 1) AS DOUBLE)"
    return F.expr(f"nullif(nullif({number}, double('inf')), double('-inf'))")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    return F.expr(f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)")


def uniform(
    seed: int, salt: str, *keys: str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniform random value in [low, high) that depends only on the seed, the salt and the row's keys.

    Unlike ``rand``, it is deterministic across repartitioning and task retries.
    """
    hash_bits = (
        f"shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(keys)}, '{salt}'), 11)"
    )
    return F.expr(
        f"{double_literal(low)} + {double_literal(high - low)} * ({hash_bits} / {2**53}D)"
    )
