"""Exact money and ratio arithmetic.

Every helper takes and returns Spark SQL expression strings, so it can be nested inside
``selectExpr``, ``where`` and :func:`rxledger.functions.frames.with_columns` and supports codegen.
"""

from __future__ import annotations

from decimal import Decimal


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all published totals."""
    return f"CAST({amount} AS decimal(38,2))"


def cast_money_or_zero(amount: str) -> str:
    """Like :func:`cast_money`, but treat null as zero."""
    return cast_money(f"coalesce({amount}, 0)")


def whole_money(amount: str) -> str:
    """Round an amount to whole currency units, half away from zero."""
    return f"CAST({amount} AS decimal(38,0))"


def split_cent_parts(amount: str) -> tuple[str, str]:
    """Split a ledger amount into two integers: billions of cents (high) and the remaining cents (low).

    Spark stores a decimal sum as bytes that it decodes for every row, whereas it adds integers in place.
    A single bigint could overflow after ten amounts; the two parts can hold the sum of any nine billion.
    """
    cents = f"bigint({amount} * 100)"
    return f"{cents} div 1000000000", f"{cents} % 1000000000"


def combine_cent_parts(high: str, low: str) -> str:
    """Recombine the summed parts from :func:`split_cent_parts`, using the same type as a sum of ledger amounts."""
    return f"CAST({high} * 10000000BD + {low} * 0.01BD AS decimal(28,2))"


def exceeds_fraction(
    amount: str, base: str, fraction: Decimal | float, or_equals: bool = False
) -> str:
    """Build an exact predicate for whether ``amount`` exceeds ``fraction`` of ``base``.

    Both sides are scaled by integers. Multiplying by the fraction instead would add decimal
    places, which Spark rounds off when it compares two high-precision decimals.
    """
    numerator, denominator = Decimal(str(fraction)).as_integer_ratio()
    return f"({amount}) * {denominator} {'>=' if or_equals else '>'} ({base}) * {numerator}"


def exact_divide(dividend: str, divisor: str, scale: int) -> str:
    """Divide two amounts or counts exactly, rounding half away from zero. A zero divisor gives null.

    Spark rounds the quotient of two high-precision decimals to six places, and double rounding would turn
    0.00499999 into 0.01. To avoid that, the divisor is scaled up so Spark's sixth place is the last one needed.
    """
    multiplier = 10 ** (6 - scale)
    return f"round(try_divide({cast_money(dividend)}, {cast_money(divisor)} * {multiplier}) * {multiplier}, {scale})"


def percent(part: str, total: str, scale: int) -> str:
    """Compute ``part`` as a percentage of ``total``, rounded like :func:`exact_divide` and then cast to double.

    Double division has a relative error below 1e-15, so it rounds like the exact quotient unless it is about
    that close to a rounding tie. Only those rows, and very large quotients, fall back to slower decimal division.
    """
    scaled_ratio = f"try_divide(double({cast_money(part)}) * {10 ** (scale + 2)}, double({cast_money(total)}))"
    needs_exact = f"abs({scaled_ratio} - rint({scaled_ratio})) + abs({scaled_ratio}) * 1e-14 >= 0.5D"
    exact_percent = f"double({exact_divide(part, total, scale + 2)} * 100)"
    return f"IF({needs_exact}, {exact_percent}, bigint(rint({scaled_ratio})) / {10**scale}D)"


def deterministic_sum(value: str) -> str:
    """Sum doubles so that the result does not depend on row order.

    Values are rounded to multiples of 2**-24, which doubles add exactly until the total exceeds
    about 500 million. Beyond that, accuracy matches an ordinary floating-point sum.
    """
    return f"(sum(rint(({value}) * {2**24})) / {2**24})"
