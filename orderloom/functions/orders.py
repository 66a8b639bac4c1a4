"""Order statuses, validation and promotion code parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    lit,
    sort_array,
    split,
    transform,
)

from orderloom.functions.text import strip

PENDING = "Pending"
PAID = "Paid"
ON_HOLD = "On Hold"
SHIPPED = "Shipped"
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
RETURNED = "Returned"
USUAL_STATUSES = (PENDING, PAID, ON_HOLD, SHIPPED, DELIVERED, CANCELLED, RETURNED)


def is_valid() -> Column:
    """Check that `qty` and `amount` are positive. A NaN amount passes; nulls fail."""
    return ((col("qty") > 0) & (col("amount") > 0)).eqNullSafe(True)


def promotion_codes() -> Column:
    """Return the distinct non-empty codes in `promotion_ids`, stripped and sorted by code point."""
    codes = transform(split("promotion_ids", ","), strip)
    return sort_array(array_except(codes, array(lit(""))))
