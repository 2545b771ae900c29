"""Helpers for the 14-digit company tax id (CNPJ): an 8-digit company root, a 4-digit unit and 2 check digits."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, when

TAX_ID_LENGTH = 14
COMPANY_DIGITS = 8

# The official weights for the first and second check digits.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def normalize_tax_id(raw_tax_id: str) -> Column:
    """Extract the ASCII digits of a raw tax id and left-pad them with zeros to 14; null if there are none.

    Longer values are not truncated, as that could cause a false match with another company.
    """
    digits = f"nullif(regexp_replace({raw_tax_id}, '[^0-9]+', ''), '')"
    return expr(f"lpad({digits}, greatest(length({digits}), {TAX_ID_LENGTH}), '0')")


def mask_tax_id(tax_id: str) -> Column:
    """Format 14 digits as ``NN.NNN.NNN/NNNN-NN``. Other values are returned unchanged."""
    return regexp_replace(
        expr(tax_id), r"\A(\d{2})(\d{3})(\d{3})(\d{4})(\d{2})\z", "$1.$2.$3/$4-$5"
    )


def parse_tax_id(tax_id: str) -> Column:
    """Parse a tax id of exactly 14 ASCII digits as a bigint; null for anything else."""
    return expr(
        rf"bigint(if({tax_id} RLIKE r'\A[0-9]{{{TAX_ID_LENGTH}}}\z', {tax_id}, NULL))"
    )


def company_root(tax_id: str) -> Column:
    """Return the prefix shared by all units of a company; null for a malformed or all-zero tax id."""
    return when(parse_tax_id(tax_id) > 0, expr(f"left({tax_id}, {COMPANY_DIGITS})"))


def compute_check_digits(parsed_tax_id: str) -> Column:
    """Compute the two check digits from the first twelve digits of a ``parse_tax_id`` result."""

    def build_check_digit_sql(digits: list[str], weights: tuple[int, ...]) -> str:
        weighted_sum = " + ".join(
            f"{digit} * {weight}" for digit, weight in zip(digits, weights, strict=True)
        )
        # Equals 0 for a remainder (mod 11) below 2, and 11 minus the remainder otherwise.
        return f"(({weighted_sum}) * 10 % 11 % 10)"

    base_digits = [
        f"({parsed_tax_id} div {10**power} % 10)"
        for power in range(TAX_ID_LENGTH - 1, 1, -1)
    ]
    first_check = build_check_digit_sql(base_digits, FIRST_CHECK_WEIGHTS)
    second_check = build_check_digit_sql(
        [*base_digits, first_check], SECOND_CHECK_WEIGHTS
    )
    return expr(f"concat(string({first_check}), string({second_check}))")
