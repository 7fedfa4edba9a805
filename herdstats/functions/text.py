"""Column expressions for parsing collar sheets: lines, fields, dates, numbers and check codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from herdstats.models import ALIVE, DEAD_UNKNOWN

# The null marker in sheets and exported records, and the date format in records.
MISSING = "NA"
RECORD_DATE_FORMAT = "MM/dd/yyyy"

# Check codes used in a sheet's date columns.
CODE_UNSEEN, CODE_ALIVE, CODE_DEAD = 0, 10, 11

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'("{_QUOTED_TEXT}"|[^,]*+),'
_DATE = r"\A([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]((?!0000)[0-9]{4})\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *\z"
_CODE = r"\A *[0-9]{1,9} *\z"


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF line endings and drop empty lines."""
    return array_remove(split(text, r"\r?\n"), "")


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf'\A"{_QUOTED_TEXT}"\z'), unquoted).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Parse a CSV line into an array, converting empty and NA fields to null.

    ``from_csv`` requires one schema for all rows, but the number of columns varies by sheet.
    """
    unquoted_fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD)), _unquote
    )
    fields = when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))
    return transform(fields, lambda field: when(~field.isin("", MISSING), field))


def sheet_date(text: Column) -> Column:
    """Parse a date such as 1/15/2017, 01-15-2017 or X1.15.2017, returning null if it is invalid."""
    cleaned = replace(text, lit("X"))
    return when(
        cleaned.rlike(_DATE),
        regexp_replace(cleaned, _DATE, "$3-$1-$2").try_cast("date"),
    )


def decimal_number(text: Column) -> Column:
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def code_status(code: Column) -> Column:
    """Map a check code to a status, or null if unseen or malformed. Unknown numeric codes pass through."""
    numeric_code = code.try_cast("int")
    status = (
        when(numeric_code == CODE_ALIVE, ALIVE)
        .when(numeric_code == CODE_UNSEEN, None)
        .when(numeric_code == CODE_DEAD, DEAD_UNKNOWN)
        .otherwise(numeric_code)
    )
    return when(code.rlike(_CODE), status)
