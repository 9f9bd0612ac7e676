"""Strict parsing of individual CSV lines.

Spark's CSV parser silently repairs malformed quoting and does not report a line's field count.
Input validation needs to check both.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching time linear and stack depth constant, regardless of field length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a single leading byte order mark, if present."""
    return when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"^{_FIELD}(?:,{_FIELD})*+\z"), transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
