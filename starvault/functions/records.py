"""Column expressions for parsing and serialising RFC 4180 CSV records.

Spark's CSV reader repairs malformed quoting instead of reporting it, so lines that need
individual validation are split here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_csv

# Field values treated as null, whether quoted or not.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Options that make Spark's CSV writer quote a field exactly when RFC 4180 requires it. Spark also quotes
# a first field that starts with the comment character, so use a comma, which needs quoting anyway.
RFC_4180 = {
    "escape": '"',
    "lineSep": "\n",
    "comment": ",",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches a quoted or unquoted field. Atomic groups keep matching linear and avoid stack overflows.
_FIELD_PATTERN = r'(?>"(?>[^"]*)(?>""[^"]*)*+"|[^",\r\n]*)'


def split_record(column: str) -> Column:
    """Split a CSV record into unquoted fields, or return null for malformed quoting or invalid UTF-8."""
    return expr(rf"""
        CASE
          WHEN NOT is_valid_utf8({column}) THEN NULL
          WHEN NOT (contains({column}, '"') OR contains({column}, chr(13))
                    OR contains({column}, chr(10)))
            THEN split({column}, ',')
          WHEN {column} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
            THEN transform(
              regexp_extract_all(',' || {column}, r',({_FIELD_PATTERN})', 1),
              field -> IF(startswith(field, '"'),
                          replace(substr(field, 2, length(field) - 2), '""', '"'),
                          field))
        END
        """)


def get_field_value(fields: str, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is missing or a null token."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    field = f"get({fields}, {index})"
    return expr(f"IF({field} IN ({tokens}), NULL, {field})")


def join_record(*columns: str) -> Column:
    """Serialise string columns as a CSV record, with minimal quoting and nulls as empty fields."""
    return to_csv(struct(*columns), RFC_4180)
