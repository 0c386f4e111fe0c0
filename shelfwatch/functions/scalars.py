"""Column expressions for typing raw listing text and for report arithmetic.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen; nothing calls into Python per row.  Regular expressions are evaluated
by the JVM, which gives them Java's semantics (``\\s`` excludes the no-break
space, ``.`` stops at line ends).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Snapshot text format shared by capture and parsing.
SNAPSHOT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Exact snapshot shape: four-digit year, two-digit month, day, hour (00-23),
# minute and second (00-59).  \A and \z anchor the whole text.
_SNAPSHOT_SHAPE = r"\A\d{4}-\d{2}-\d{2} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# Integer text after trimming: optional sign, then ASCII digits only.
_INTEGER_SHAPE = r"\A[+-]?[0-9]+\z"

# Characters a Java-style trim removes from both ends: U+0000 to U+0020.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edge_trim(c: ColumnOrName) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs,
    new lines and other controls).  No-break spaces are kept."""
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def parse_price(c: ColumnOrName) -> Column:
    """Price text to an int by keeping every ASCII digit, in order.

    ``2,35 €`` gives 235 and ``12 €`` gives 12: the unit depends on the
    decimals shown.  NULL for NULL text, text without digits, or a value above
    the int range.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("int")


def review_count_text_ok(c: ColumnOrName) -> Column:
    """True when non-NULL review count text is a valid int after trimming."""
    t = edge_trim(c)
    return t.rlike(_INTEGER_SHAPE) & t.try_cast("int").isNotNull()


def parse_review_count(c: ColumnOrName) -> Column:
    """Review count text to an int; NULL stays NULL, anything else that is
    not an optionally signed decimal integer (``''``, ``1.0``, out of range)
    also gives NULL and is flagged by :func:`review_count_rejected`."""
    t = edge_trim(c)
    return F.when(t.rlike(_INTEGER_SHAPE), t.try_cast("int"))


def review_count_rejected(c: ColumnOrName) -> Column:
    """True when the text is present but is not a valid review count."""
    return _col(c).isNotNull() & ~F.coalesce(review_count_text_ok(c), F.lit(False))


def parse_snapshot_time(c: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into a zone-less timestamp.

    Any other shape (single-digit fields, date only, trailing text) and any
    impossible calendar date (``2026-02-30``) gives NULL.  The type has no
    zone, so no session time zone is involved.
    """
    t = _col(c)
    return F.when(t.rlike(_SNAPSHOT_SHAPE), t.try_cast("timestamp_ntz"))


def format_snapshot_time(c: ColumnOrName) -> Column:
    """Format a capture time as snapshot text, dropping fractions of a second."""
    return F.date_format(_col(c), SNAPSHOT_FORMAT)


def year_month(c: ColumnOrName) -> Column:
    """``yyyy_MM`` label of a timestamp."""
    return F.date_format(_col(c), "yyyy_MM")


def couple_rating_nulls(ratings: ColumnOrName, stars: ColumnOrName) -> Column:
    """Stars as stored in the current ratings table: NULL whenever the review
    count is NULL."""
    return F.when(_col(ratings).isNotNull(), _col(stars))


def revenue_index(ratings: ColumnOrName, price: ColumnOrName) -> Column:
    """Review count times price as a 64-bit value (a revenue proxy)."""
    return _col(ratings).cast("bigint") * _col(price).cast("bigint")


def revenue_proportion(part: ColumnOrName, total: ColumnOrName) -> Column:
    """``part / total * 100`` unrounded; NULL when the total is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(total)) * F.lit(100.0)


def price_range_label(lo: ColumnOrName, hi: ColumnOrName) -> Column:
    """``"<min> - <max>"`` label of a price band."""
    return F.concat_ws(" - ", _col(lo).cast("string"), _col(hi).cast("string"))
