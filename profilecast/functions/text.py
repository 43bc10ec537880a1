"""String trimming, boolean flag parsing and birth date formatting for contact files."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    nullif,
    regexp_like,
    regexp_replace,
    translate,
)

# Characters with the Unicode White_Space property. Spark's trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The ASCII file, group, record and unit separators.
_SEPARATORS = "\x1c\x1d\x1e\x1f"

_FALSE_PATTERN = (
    r"(?i)\A *+(?:false|f|no|n|[+-]?(?:0++\.?0*+|\.0++)(?:e[+-]?[0-9]++)?) *+\z"
)


def strip_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def strip_padding(text: Column | str) -> Column:
    """Trim leading and trailing whitespace and separator characters."""
    return btrim(text, lit(WHITE_SPACE + _SEPARATORS))


def clean_identifier(text: Column | str) -> Column:
    """Trim an ID or email, returning null if the result is empty."""
    return nullif(strip_padding(text), lit(""))


def parse_flag(text: Column | str) -> Column:
    """Parse a boolean: false for ``false``, ``f``, ``no``, ``n`` and zero, true for other text."""
    return ~regexp_like(text, lit(_FALSE_PATTERN))


def compose_dob(year: Column | str, month_day: Column | str) -> Column:
    """Combine ``YYYY`` and ``MMDD`` into ``YYYY-MM-DD``, without padding or date validation."""
    return concat(year, regexp_replace(month_day, r"(?s)\A(.{0,2})", "-$1-"))
