"""Pack hex hash keys into binary to halve their size.

A hex digest uses one byte per four bits, and Spark's default shuffle and file codecs do not
compress that overhead away. Digests make up most of a vault row, so they are packed into 16 bytes.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Parquet codec for digest-heavy tables: unlike Snappy, it compresses a hex digit to about four bits.
DIGEST_CODEC = "zstd"


def pack_digest_sql(column: str) -> str:
    """Return SQL that encodes a string as binary, preserving equality and the sort order of digests.

    Anything other than a lowercase MD5 is stored in full, prefixed with 17 spaces so it is never 16 bytes long.
    """
    is_digest = f"octet_length({column}) = 32 AND {column} NOT RLIKE '[^0-9a-f]'"
    return (
        f"IF({is_digest}, unhex({column}), CAST(concat(space(17), {column}) AS binary))"
    )


def unpack_digest_sql(column: str) -> str:
    """Return SQL that restores the string encoded by :func:`pack_digest_sql`."""
    return f"IF(length({column}) = 16, lower(hex({column})), CAST(substring({column}, 18) AS string))"


def pack_digests(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({name: expr(pack_digest_sql(name)) for name in columns})


def unpack_digests(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({name: expr(unpack_digest_sql(name)) for name in columns})
