"""Exact decimal arithmetic for monetary amounts and quantities."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A document with a null or zero exchange rate is assumed to be in euros already.
EURO_RATE = "coalesce(nullif(eurocambio, 0), 1)"

# Net stock change of a movement: receipts add, issues subtract, and nulls count as 0.
SIGNED_QUANTITY = "coalesce(quantita, 0) * (coalesce(qtacar, 0) - coalesce(qtascar, 0))"


def convert_to_euro(amount: str) -> Column:
    """Convert a line amount to euros at its header's exchange rate, without rounding."""
    return expr(f"{amount} * {EURO_RATE}")


def exact_product(total: str, factor: str) -> Column:
    """A sum of up to 8 decimal places times a decimal(18,6), as an unrounded decimal(38,14).

    A sum is too wide for a plain product, which Spark would cut to 6 places. Its whole and fractional parts are
    each narrow enough.
    """
    fractional_product = f"CAST({total} - floor({total}) AS decimal(9,8)) * {factor}"
    return exact_sum(f"floor({total}) * {factor}", "+", fractional_product)


def exact_sum(left: str, op: Literal["+", "-"], right: str) -> Column:
    """The sum or difference of two decimals of up to 14 places, as an unrounded decimal(38,14).

    Spark keeps all places only if a digit is to spare. Larger values are added as whole numbers of the last place.
    """
    direct_sum = (
        f"try_cast({left} AS decimal(37,14)) {op} try_cast({right} AS decimal(37,14))"
    )
    integer_sum = f"floor({left}) {op} floor({right})"
    fractional_sum = f"pmod({left}, 1) {op} pmod({right}, 1)"
    unscaled_sum = f"({integer_sum}) * {10**14} + bigint(({fractional_sum}) * {10**14})"
    return expr(
        f"coalesce({direct_sum}, CAST(string({unscaled_sum}) || 'E-14' AS decimal(38,14)))"
    )


def value_in_cents(quantity: str, cost: str) -> Column:
    """A decimal(38,6) quantity times a positive decimal(18,6) cost as a decimal(38,2), halves rounded away from zero.

    The product is put together from whole and fractional parts, so it is exact wherever the result fits. Cutting
    the smallest part to six places cannot carry it across half a cent.
    """
    integer_part = f"floor(abs({quantity}))"
    fractional_part = f"(abs({quantity}) % 1)"
    fractional_terms = (
        f"{integer_part} * ({cost} % 1) + floor({fractional_part} * {cost}, 6)"
    )
    magnitude = f"CAST({integer_part} * floor({cost}) AS decimal(38,2)) + CAST({fractional_terms} AS decimal(38,2))"
    return expr(f"if({quantity} < 0, 0 - ({magnitude}), {magnitude})")


def below_percent_sql(part: str, total: str, percent: int) -> str:
    """SQL for whether `part` is less than `percent` of `total`: exact for any two decimal(38,14) values.

    Multiplying those would cost decimal places, so their whole and fractional parts are compared apart.
    """
    integer_diff = f"100 * floor({part}) - {percent} * floor({total})"
    return (
        f"{integer_diff} < ceil({percent} * pmod({total}, 1) - 100 * pmod({part}, 1))"
    )
