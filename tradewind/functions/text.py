"""Text column expressions used by the cleaners and the warehouse loaders.

Every function here returns a :class:`pyspark.sql.Column` built only from
built-in Spark expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at either end of a value: the characters Python's
# str.strip() treats as white space (ASCII spaces, tabs, line breaks, the
# file/group/record/unit separators, next-line, no-break space and the
# Unicode space separators), as code points.
WHITESPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITESPACE_CHARS = "".join(chr(cp) for cp in WHITESPACE_CODE_POINTS)

# Text values that mean "missing" when a warehouse table is loaded: the
# default missing-value markers of common CSV readers, matched exactly and
# case-sensitively.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    A character-set trim, not a regular expression: it scans only the ends
    of the value.
    """
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def normalize_text(c: Column | str) -> Column:
    """Trim, lower-case, and turn an empty result or exactly 'nan' into null."""
    v = F.lower(strip(c))
    return F.when(~v.isin("", "nan"), v)


def normalize_key(c: Column | str) -> Column:
    """Trim and lower-case a join key, keeping every value (no null mapping)."""
    return F.lower(strip(c))


def clean_free_text(c: Column | str) -> Column:
    """Free text such as a review message: trimmed with case kept.

    Null, an exact missing-value marker, or a value that is exactly 'nan'
    after trimming becomes the empty string.
    """
    c = col_of(c)
    trimmed = strip(c)
    missing = c.isNull() | c.isin(*MISSING_TOKENS) | (trimmed == F.lit("nan"))
    return F.when(missing, F.lit("")).otherwise(trimmed)


def missing_to_null(c: Column | str) -> Column:
    """A text value equal to one of MISSING_TOKENS becomes null."""
    c = col_of(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_plain_decimal(c: Column | str) -> Column:
    """True when text is an optionally signed decimal such as '-12.50'."""
    return col_of(c).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def numeric_or_zero(c: Column | str) -> Column:
    """Trimmed text that is a plain decimal number as a double, else 0.0."""
    t = strip(c)
    return F.when(is_plain_decimal(t), t.try_cast("double")).otherwise(F.lit(0.0))


def root_category(tree: Column | str) -> Column:
    """Root of a category path packed as text, e.g. '["Toys >> Cars"]' -> 'toys'.

    The list brackets and quotes are removed in a fixed order, the text before
    the first ' >> ' is kept and lower-cased without trimming; a missing path
    gives 'Uncategorized'.
    """
    t = col_of(tree)
    for mark in ('["', '"]', "['", "']"):
        t = F.replace(t, F.lit(mark), F.lit(""))
    root = F.lower(F.substring_index(t, " >> ", 1))
    return F.coalesce(root, F.lit("Uncategorized"))
