"""Field parsing expressions.

Numbers are accepted only in plain decimal notation, optionally signed and with
blanks around them; anything else (``NaN``, ``12,5``, ``7e``) becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Optionally signed decimal: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonempty(c: Column | str) -> Column:
    """The value, or NULL when it is the empty string."""
    return F.nullif(_col(c), F.lit(""))


def plain_integer(c: Column | str, type_name: str = "int") -> Column:
    """Integer of a plain signed integer text (blanks around ignored), else NULL.

    Values out of range of ``type_name`` are NULL as well.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def plain_decimal(c: Column | str) -> Column:
    """Double of a plain signed decimal text (blanks around ignored), else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def fixed_field(line: Column | str, start: int, end: int) -> Column:
    """Characters ``start`` to ``end`` (0-based, end excluded), trimmed.

    NULL when the line ends before ``end`` or the trimmed field is empty.
    Positions count characters, not bytes.
    """
    line = _col(line)
    field = F.trim(F.substring(line, start + 1, end - start))
    return F.when(F.length(line) >= end, F.nullif(field, F.lit("")))
