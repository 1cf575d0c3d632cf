"""Currency conversion and rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

from kinscope.functions.cleaning import clamp_non_negative, coerce_numeric
from kinscope.rules import BASE_CURRENCY, EXCHANGE_RATE


def round_half_even(number: Column, digits: int) -> Column:
    """Round a double to `digits` decimals by scaling, rounding half to even, and scaling back."""
    scale = 10**digits
    # Adding 0.0 normalizes the -0.0 produced by rounding a tiny negative amount.
    return rint(number * scale) / scale + 0.0


def convert_currency(
    amount: Column, currency: Column, rate: float = EXCHANGE_RATE
) -> Column:
    """Convert an amount to the base currency. A null currency is treated as foreign."""
    return amount / when(currency == BASE_CURRENCY, 1).otherwise(rate)


def payment_to_tenths(
    amount: Column, currency: Column, rate: float = EXCHANGE_RATE
) -> Column:
    """Convert a raw payment to whole tenths of the base currency; 0 for refunds or invalid values.

    Whole tenths sum exactly, so totals do not depend on partitioning or arrival order.
    """
    return rint(
        convert_currency(clamp_non_negative(coerce_numeric(amount)), currency, rate)
        * 10
    )
