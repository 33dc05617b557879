"""Text normalisation and the hash function used for all warehouse keys."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lower, md5, trim


def normalise_text(column: Column | str) -> Column:
    """Lowercase the text and trim spaces, preserving tabs and non-breaking spaces."""
    return lower(trim(column))


def digest(*columns: Column | str) -> Column:
    """Return the hex MD5 of the columns joined without a separator. Skips nulls, so it never returns null."""
    return md5(concat_ws("", *columns))
