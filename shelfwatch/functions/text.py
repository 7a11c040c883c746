"""Text normalisation, hash keys and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a title: space, tab, newline,
# carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\u000b\u000c"
UUID_PATTERN = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def normalize_title(raw: Column) -> Column:
    """Trim surrounding white space and lower-case; empty becomes NULL.

    Inner spaces are kept, so ``"  The  Hobbit\\t"`` becomes ``"the  hobbit"``.
    """
    trimmed = F.btrim(raw, F.lit(WHITESPACE))
    return F.lower(F.nullif(trimmed, F.lit("")))


def book_key(normalized: Column) -> Column:
    """MD5 of the normalised title's UTF-8 bytes, as 32 upper-case hex digits."""
    return F.upper(F.md5(normalized))


def dashed(digits: str) -> Column:
    """The UUID of 32 digits."""
    parts = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(*[x for part in parts for x in (F.lit("-"), part)][1:])


def packed_id(name: str) -> Column:
    """An id as bytes: 16 for a UUID instead of 36 characters, at least 17 for any other text, so that
    different ids stay different."""
    text = F.col(name)
    return (F.when(text.rlike(UUID_PATTERN), F.unhex(F.translate(text, "-", "")))
            .otherwise(F.concat(F.lit(bytes(17)), text.cast("binary"))))


def unpacked_id(name: str) -> Column:
    """The text of a ``packed_id``."""
    return (F.when(F.length(name) == 16, dashed(F.lower(F.hex(name))))
            .otherwise(F.expr(f"substring({name}, 18)").cast("string")))


def plain_decimal(value: Column, places: int) -> Column:
    """A double already rounded to ``places`` as plain decimal text.

    Always at least one fractional digit and never exponent notation:
    3 -> ``3.0``, 2.25 -> ``2.25``, 12345678.5 -> ``12345678.5``.
    """
    scale = 10 ** places
    scaled = F.round(F.abs(value) * scale).cast("long")
    whole = F.floor(scaled / scale).cast("long").cast("string")
    frac = F.lpad((scaled % scale).cast("string"), places, "0")
    frac = F.regexp_replace(frac, "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(value.isNotNull(), F.concat(sign, whole, F.lit("."), frac))
