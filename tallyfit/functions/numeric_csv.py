"""Parsing of CSV lines of decimal numbers, without a header or quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, split, when

# A decimal number with optional padding. Spark's cast alone would also accept "1f", "0x1p3" or "NaN".
NUMBER_PATTERN = r"\s*+[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+\s*+"

# Fast path: the cast is strict enough for lines that contain only digits and "+,-./".
PLAIN_LINE_PATTERN = r"^[+-9]+\z"


def parse_numeric_fields(line: Column) -> Column:
    """Parse a line into an array of doubles, ignoring trailing commas.

    If any field is non-numeric, the array is null or contains a null. A number that overflows a
    double becomes infinite.
    """
    trimmed = when(
        line.endswith(","), regexp_replace(line, r"(?<!,),++\z", "")
    ).otherwise(line)
    can_be_cast = line.rlike(PLAIN_LINE_PATTERN) | line.rlike(
        rf"^{NUMBER_PATTERN}(?:,{NUMBER_PATTERN})*+,*+\z"
    )
    return when(can_be_cast, split(trimmed, ",").try_cast("array<double>"))
