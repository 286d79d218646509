"""Text expressions that normalise keys and codes.

Keys arrive padded with all kinds of white space (tabs, no-break and ideographic spaces), so
trimming uses an explicit character list instead of Spark's ``trim``, which removes only ASCII
spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() holds, in code-point order: ASCII tab to
# carriage return, the four information separators, space, next line, no-break space, Ogham
# space mark, the en quad to hair space block, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Width of a municipality code.
MUNICIPALITY_KEY_WIDTH = 7


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c).cast("string"), F.lit(UNICODE_WHITESPACE))


def normalize_code(c: str | Column) -> Column:
    """A state code as text, stripped of Unicode white space and upper-cased; null stays null."""
    return F.upper(strip_unicode(c))


def zero_pad_key(c: str | Column, width: int = MUNICIPALITY_KEY_WIDTH) -> Column:
    """A key as text, stripped and left-padded with zeros to ``width``.

    Padding goes after a leading sign, and a value already ``width`` long or longer is kept
    whole, never truncated: ``12345`` gives ``0012345``, ``-12`` gives ``-000012``,
    ``3550308.0`` stays as it is and an empty value becomes all zeros. Null stays null.
    """
    s = strip_unicode(c)
    sign = F.substring(s, 1, 1)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(F.length(s) >= width, s)
        .when(sign.isin("+", "-"), F.concat(sign, F.lpad(F.substring(s, 2, width), width - 1, "0")))
        .otherwise(F.lpad(s, width, "0"))
    )


def strip_name(name: str) -> str:
    """A column name stripped of Unicode white space and lower-cased (plain Python, for schemas)."""
    return name.strip().lower()
