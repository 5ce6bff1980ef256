"""Column expressions for text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.columns import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_REPLACEMENT_CHARACTER = 0xFFFD


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``F.trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def from_code_point(code_point: Column) -> Column:
    """Return the character for a Unicode code point, or U+FFFD if it is out of range or a surrogate."""
    is_valid = code_point.between(0, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    valid_code_point = F.when(is_valid, code_point).otherwise(_REPLACEMENT_CHARACTER)
    return F.decode(F.unhex(F.lpad(F.hex(valid_code_point), 8, "0")), "UTF-32")
