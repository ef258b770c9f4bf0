"""Parse typed values from source strings. Invalid input becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from takerate.functions.money import MONEY, RATE

# Value formats in the source files. All except IDs allow leading and trailing spaces.
TIME_PATTERN = r"\A *(?:19|20)\d\d-\d\d-\d\d(?: \d\d:\d\d:\d\d)? *\z"
AMOUNT_PATTERN = r"\A *-?\d{1,9}(?:\.\d\d?)? *\z"
QUANTITY_PATTERN = r"\A *-?\d{1,4} *\z"
ID_PATTERN = r"\A\d{1,18}\z"

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def read_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd[ HH:mm:ss]`` in 1900-2099 as ``timestamp_ntz``. The time defaults to midnight."""
    return _cast_if_matches(text, TIME_PATTERN, "timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a timestamp string and return its date."""
    return read_time(text).cast("date")


def read_amount(text: Column) -> Column:
    """Parse an exact monetary amount with up to nine integer digits and two decimal places."""
    return _cast_if_matches(text, AMOUNT_PATTERN, MONEY)


def read_quantity(text: Column) -> Column:
    """Parse an integer quantity of up to four digits. Refunds are negative."""
    return _cast_if_matches(text, QUANTITY_PATTERN, "int")


def read_id(text: Column) -> Column:
    """Parse a numeric ID of up to 18 digits."""
    return _cast_if_matches(text, ID_PATTERN, "bigint")


def parse_rate(text: Column) -> Column:
    """Parse a commission percentage, defaulting to zero if it is invalid or outside the range 0 to 100."""
    rate = read_amount(text)
    return F.when(rate.between(0, 100), rate).otherwise(0).cast(RATE)


def parse_json_int(text: Column, field: str) -> Column:
    """Extract a top-level ``field`` from a JSON object, or null if it is not a 32-bit integer literal."""
    # The JSON parser ignores content after the first value. To detect it, wrap the input in an array ending in a
    # sentinel that the input can't forge. The parser only reaches the sentinel if there is no trailing content.
    sentinel = F.to_json(F.struct(F.hash(text).alias(field)))
    json_array = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    parsed = F.from_json(json_array, f"array<struct<`{field}`:int>>", STRICT_JSON)
    is_single_object = (F.size(parsed) == 2) & (F.get(parsed, 1)[field] == F.hash(text))
    return F.when(is_single_object, F.get(parsed, 0)[field])


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive columns in a generator so that downstream filters don't recompute them.

    Predicate pushdown inlines an expression into every filter that references it, but can't cross a generator.
    """
    return F.inline(
        F.array(F.struct(*(col.alias(name) for name, col in columns.items())))
    )
