"""Column expressions for parsing string values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

# Strings treated as null in lookup files. Matched exactly, without trimming.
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

_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *\z"
)


def token_to_null(text: Column) -> Column:
    """Replace strings listed in ``MISSING_TOKENS`` with null."""
    return when(~text.isin(*MISSING_TOKENS), text)


def is_blank(text: Column) -> Column:
    """Return true if the string is null, empty or all spaces."""
    return text.isNull() | (trim(text) == "")


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, or return null if malformed.

    Accepts a ``T`` separator, up to six fractional digits and surrounding spaces. The format is
    validated first because a plain cast would accept truncated input and drop time zone suffixes.
    """
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
