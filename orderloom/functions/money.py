"""Rounding and aggregation of monetary amounts stored as doubles."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    concat,
    format_number,
    lit,
    lpad,
    rint,
    signum,
    substring,
    translate,
    when,
    zeroifnull,
)

from orderloom.functions.reuse import reusable

# At or above this magnitude, adjacent doubles are more than a cent apart, so rounding is a no-op.
_CENT_PRECISION_LIMIT = 2.0**46
# Amounts below this limit fit the decimal type used for exact sums.
_EXACT_LIMIT = 1e25
_EXACT_TYPE = "decimal(28,2)"
# Decimals with this many digits can be summed over a trillion rows and scaled by 100 without overflow.
_GROUP_DIGITS = 23


def round_to_cents(amount: Column) -> Column:
    """Round the exact binary value to two decimal places, ties to even: 2.675 becomes 2.67.

    Spark's `round` and `bround` use the decimal string representation instead and return 2.68.
    Scaling by 100 is only ambiguous when the product is an exact tie; the sign of its rounding
    error then determines the rounding direction. The error is computed exactly by splitting the
    amount into high and low parts before multiplying (Dekker, 1971).
    """
    scaled = amount * 100
    high = amount.cast("float").cast("double")
    error = (high * 100 - scaled) + (amount - high) * 100
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    cents = rint(when(is_tie, scaled + signum(error) / 2).otherwise(scaled))
    return when(F.abs(amount) < _CENT_PRECISION_LIMIT, cents / 100).otherwise(amount)


@reusable
def line_total(quantity: Column, unit_price: str) -> Column:
    """Multiply the quantity by the `unit_price` column and round to the cent."""
    return round_to_cents(quantity * col(unit_price))


def exact_part(amount: Column) -> Column:
    """Cast the amount to decimal, or return null if it is NaN, infinite or out of range."""
    return when(F.abs(amount) < _EXACT_LIMIT, amount).cast(_EXACT_TYPE)


def inexact_part(amount: Column) -> Column:
    """Return the amount if `exact_part` cannot represent it, otherwise null."""
    return when(F.abs(amount) >= _EXACT_LIMIT, amount)


def from_parts(exact: Column, inexact: Column) -> Column:
    """Add the exact and inexact totals, treating null as 0."""
    return zeroifnull(exact.cast("double")) + zeroifnull(inexact)


def sum_money(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum amounts to the cent regardless of row order, returning 0 for empty input.

    NaN and infinity propagate to the total. Pass `over` to sum over a window.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    totals = F.sum(exact_part(amount)), F.sum(inexact_part(amount))
    return from_parts(
        *(total if over is None else total.over(over) for total in totals)
    )


def digit_groups(amount: Column, largest: float) -> list[Column]:
    """Convert an amount in [0, `largest`] to cents as decimal digit groups, least significant first."""
    width = (len(f"{largest:.2f}") // _GROUP_DIGITS + 1) * _GROUP_DIGITS
    digits = lpad(translate(format_number(amount, 2), ",.", ""), width, "0")
    return [
        substring(digits, start + 1, _GROUP_DIGITS).cast(f"decimal({_GROUP_DIGITS},0)")
        for start in reversed(range(0, width, _GROUP_DIGITS))
    ]


def from_digit_groups(groups: Sequence[Column]) -> Column:
    """Reconstruct an amount as a double from summed `digit_groups`."""
    return sum(
        concat(group.cast("string"), lit(f"e{index * _GROUP_DIGITS - 2}")).cast(
            "double"
        )
        for index, group in enumerate(groups)
    )


def is_negative(groups: Sequence[Column]) -> Column:
    """Check whether a difference of `digit_groups` is negative, using exact carry propagation."""
    base = lit(Decimal(10**_GROUP_DIGITS))

    def propagate_carry(carry: Column, group: Column) -> Column:
        total = group + carry
        return call_function("div", total, base) - (total % base < 0).cast("long")

    return aggregate(array(*groups), lit(0).cast("long"), propagate_carry) < 0
