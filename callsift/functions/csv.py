"""Column expressions for strict CSV validation and parsing.

Spark's CSV reader silently repairs stray quotes and by default reads a quoted empty field as null.
The loader must detect both cases to reject malformed files, so the format is validated here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.text import find_all

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'
_UNQUOTED_FIELD_PATTERN = r'(?:[^",\r\n]++|\r(?!\n))*+'
_FIELD_PATTERN = f"(?>{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"


def has_valid_quoting(text: Column | str) -> Column:
    """Check that every double quote encloses a whole field or is doubled inside a quoted field."""
    return F.regexp_like(
        text, F.lit(rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z")
    )


def split_records(text: Column | str) -> Column:
    """Split CSV text with valid quoting into raw records, skipping empty lines."""
    return find_all(text, r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++')


def split_fields(record: Column | str) -> Column:
    """Split a record with valid quoting into raw fields, preserving the quotes."""
    return find_all(
        F.concat(record, F.lit(",")), f"({_QUOTED_FIELD_PATTERN}|[^,]*+),", 1
    )


def unquote_field(field: Column) -> Column:
    """Unquote a field. An empty field becomes null if unquoted, or an empty string if quoted."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def parse_iso_date(value: Column) -> Column:
    """Parse a strict ``yyyy-mm-dd`` date, returning null for other formats and invalid dates."""
    is_well_formed = value.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(is_well_formed, value.try_cast("date"))
