"""Column functions for trimming and truncating text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, octet_length, substring, when

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def truncate_text(column: str, max_length: int) -> Column:
    """Truncate to `max_length` code points. Skips counting characters when the byte length is within the limit."""
    return when(
        octet_length(column) > max_length, substring(column, 1, max_length)
    ).otherwise(col(column))
