"""National-id cleaning.

National ids arrive dashed (5-7-1), plain, with trailing blanks or cut
short.  Persons are matched on the id with every dash removed and nothing
else changed, so a cut or padded id stays distinct from a clean one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_id(col: Column | str) -> Column:
    """The id as text with every '-' removed; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c.cast("string"), "-", "")


def valid_national_id(col: Column | str, digits_only: bool = False) -> Column:
    """True when the id, ignoring trailing blanks, has 13 characters.

    With ``digits_only`` all 13 characters must also be ASCII digits.  A
    null id is never valid (the expression is false, not null).
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c)
    ok = F.coalesce(F.length(trimmed) == 13, F.lit(False))
    if digits_only:
        # A negated class rather than an anchored pattern: '$' would accept
        # a trailing newline.
        ok = ok & ~F.coalesce(trimmed.rlike("[^0-9]"), F.lit(True))
    return ok


def person_key(normalized_id: Column | str) -> Column:
    """The first 12 characters of a normalized id read as an integer.

    Used to split persons between training and test sets deterministically.
    Null when those characters are not all digits.
    """
    c = F.col(normalized_id) if isinstance(normalized_id, str) else normalized_id
    return F.substring(c, 1, 12).try_cast("bigint")
