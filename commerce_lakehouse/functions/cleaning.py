"""Column expressions that clean and type raw feed text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. Every cast is a ``try_`` form: under ANSI mode a dirty value
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional point followed by digits.
# Commas, currency signs, exponents, 'NaN' and words fail.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An ISO calendar date; the day is then checked against the calendar.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An ISO local date-time with 'T' or a space and at most six fraction digits.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Spellings of a true and a false flag, compared in lower case.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim surrounding spaces; an empty result becomes NULL."""
    trimmed = F.trim(col_of(c))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def clean_code(c) -> Column:
    """Trimmed, upper-cased code; empty becomes NULL."""
    return F.upper(clean_text(c))


def is_plain_decimal(c) -> Column:
    """True when the (already cleaned) text is a plain decimal, NULL for NULL."""
    return col_of(c).rlike(PLAIN_DECIMAL)


def to_decimal(c, precision: int, scale: int) -> Column:
    """Plain decimal text to ``decimal(p,s)``, rounded half up; anything else NULL."""
    text = col_of(c)
    return F.when(is_plain_decimal(text), text.try_cast(f"decimal({precision},{scale})"))


def to_date_strict(c) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar day, else NULL."""
    text = col_of(c)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def is_valid_date(c) -> Column:
    return to_date_strict(c).isNotNull()


def to_timestamp_iso(c) -> Column:
    """ISO local date-time (``T`` or space, up to 6 fraction digits) to timestamp_ntz."""
    text = col_of(c)
    return F.when(text.rlike(ISO_DATETIME), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def to_flag(c) -> Column:
    """Yes/no spellings in any case to boolean; anything else NULL."""
    low = F.lower(clean_text(c))
    return (F.when(low.isin(TRUE_WORDS), F.lit(True))
            .when(low.isin(FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as double; NULL when the divisor is 0 or NULL."""
    num = col_of(numerator).cast("double")
    den = col_of(denominator).cast("double")
    return F.when(den != 0, num / den)


def text_sort_key(columns: list[str]) -> list[Column]:
    """Each column as text, for deterministic 'values sort last' tie-breaks."""
    return [F.col(c).cast("string") for c in columns]
