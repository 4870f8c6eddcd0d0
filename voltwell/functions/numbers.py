"""Identifier validation and exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A valid identifier: digits only, no leading zero.
ID_SHAPE = r"^[1-9][0-9]*$"


def parse_id(text: Column | str) -> Column:
    """Trimmed digit text -> BIGINT; anything else (or overflow) -> NULL."""
    s = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(s.rlike(ID_SHAPE), s.try_cast("bigint"))


def parse_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Trimmed numeric text -> DECIMAL(precision, scale); unparseable -> NULL."""
    s = F.trim(F.col(text) if isinstance(text, str) else text)
    return s.try_cast(f"decimal({precision},{scale})")


def round_dec(value: Column, scale: int, precision: int = 18) -> Column:
    """Round half up to ``scale`` places and type as DECIMAL(precision, scale)."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def _nearest(part: Column, whole: Column, places: int) -> Column:
    """``part / whole * 10**places`` as the nearest whole number, halves away from zero; NULL where ``whole`` is 0.

    Both sides are scaled to whole numbers (up to eight places) and divided with a remainder, so no quotient is rounded
    on the way.
    """
    units = lambda c: (F.abs(c).cast("decimal(26,8)") * F.lit(10**8).cast("decimal(9,0)")).cast("decimal(26,0)")
    twice = F.nullif((units(whole) * 2).cast("decimal(27,0)"), F.lit(0).cast("decimal(27,0)"))
    shifted = (units(part) * F.lit(2 * 10**places).cast("decimal(9,0)") + units(whole)).cast("decimal(36,0)")
    rounded = ((shifted - shifted % twice) / twice).cast("decimal(20,0)")
    return F.when((part < 0) != (whole < 0), -rounded).otherwise(rounded)


def quotient(part: Column, whole: Column, scale: int, precision: int = 18) -> Column:
    """``part / whole`` rounded half up once, away from zero if negative; NULL when ``whole`` is 0."""
    return (_nearest(part, whole, scale) / F.lit(10**scale).cast("decimal(9,0)")).cast(f"decimal({precision},{scale})")


def percent(part: Column, whole: Column, scale: int = 3, precision: int = 8) -> Column:
    """``part / whole * 100`` rounded half up once, away from zero if negative; 0 when ``whole`` is 0 or NULL."""
    share = _nearest(part, whole, scale + 2) / F.lit(10**scale).cast("decimal(9,0)")
    return F.when(F.coalesce(whole, F.lit(0)) == 0, F.lit(0)).otherwise(share).cast(f"decimal({precision},{scale})")


class Rounded:
    """Figures as reports store them: exact decimals, rounded half up once."""

    percent, quotient, amount = staticmethod(percent), staticmethod(quotient), staticmethod(round_dec)


class Unrounded:
    """The same figures as they come out, as doubles."""

    @staticmethod
    def percent(part: Column, whole: Column) -> Column:
        return F.when(F.coalesce(whole, F.lit(0)) == 0, F.lit(0.0)).otherwise(part.cast("double") * 100 / F.nullif(whole.cast("double"), F.lit(0.0)))

    @staticmethod
    def quotient(part: Column, whole: Column, scale: int = 0) -> Column:
        return part.cast("double") / F.nullif(whole.cast("double"), F.lit(0.0))

    @staticmethod
    def amount(value: Column, scale: int = 0, precision: int = 0) -> Column:
        return value.cast("double")


def dec_sum(value: Column, precision: int, scale: int) -> Column:
    """Exact decimal sum typed as DECIMAL(precision, scale), 0 for no rows."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(f"decimal({precision},{scale})")
