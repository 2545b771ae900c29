"""Monetary amounts are summed as integer cents and output as ``decimal(18,2)``.

Sums of cents are exact in any order, and several times cheaper than sums of high-precision decimals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Below this magnitude every half cent has at most 15 significant digits, which is within double precision.
_ARITHMETIC_LIMIT = "1e12"


def round_to_cents(amount: str) -> Column:
    """Convert a double to integer cents, rounding its shortest decimal representation half away from zero.

    1.005 gives 101 although the double is slightly below 1.005. Comparing with the double nearest to the
    half cent avoids the per-row string conversion that a cast to decimal performs.
    """
    abs_amount = f"abs({amount})"
    floor_cents = f"floor({abs_amount} * 100)"
    should_round_up = f"{abs_amount} >= (2 * {floor_cents} + 1) / 200"
    return expr(f"""CASE WHEN {abs_amount} < {_ARITHMETIC_LIMIT}
                 THEN bigint(signum({amount})) * ({floor_cents} + int({should_round_up}))
                 ELSE bigint(CAST({amount} AS decimal(18,2)) * 100) END""")


def decimal_to_cents(amount: str) -> Column:
    """Convert a decimal with scale 2 to integer cents."""
    return expr(f"bigint(({amount}) * 100)")


def cents_to_decimal(cents: str) -> Column:
    """Convert integer cents to ``decimal(18,2)``."""
    return expr(f"CAST(CAST({cents} AS decimal(18,0)) * 0.01 AS decimal(18,2))")
