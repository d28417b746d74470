"""Parse CSV lines into string arrays, for files whose schema is known only from their header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AFTER_COMMA = rf",({_QUOTED}(?=,|\z)|[^,]*+)"


def csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields. Fields may be double-quoted, with embedded quotes doubled.

    A field with malformed quoting is read verbatim up to the next comma.
    """
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"^{_QUOTED}\z"), unquoted).otherwise(field)
