"""Company name normalization for matching regardless of case, accents and punctuation."""

import re
import unicodedata
from functools import cache
from string import punctuation

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, translate, upper

_NON_ALPHANUMERIC_PATTERN = "[^A-Za-z0-9]+"

# The Angstrom sign is the highest code point whose canonical decomposition contains an ASCII letter.
_MAX_ACCENTED_CODE_POINT = 0x212B


@cache
def base_letters() -> dict[str, str]:
    """Map each accented character to the ASCII base letter in its NFD decomposition."""
    characters = map(chr, range(0x80, _MAX_ACCENTED_CODE_POINT + 1))
    bases = {
        char: re.sub(_NON_ALPHANUMERIC_PATTERN, "", unicodedata.normalize("NFD", char))
        for char in characters
    }
    return {char: base for char, base in bases.items() if base}


def normalize_name(name: str) -> Column:
    """Normalize a name to upper-case ASCII letters and digits, removing accents, spaces and punctuation."""
    accent_map = base_letters()
    # translate() deletes characters that have no replacement, leaving less work for the slower regex.
    unaccented = translate(
        expr(name),
        "".join([*accent_map, *punctuation, " "]),
        "".join(accent_map.values()),
    )
    return upper(regexp_replace(unaccented, _NON_ALPHANUMERIC_PATTERN, ""))
