"""Expressions on JSON text that Spark's own decoding cannot give."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_OTHER = r'[^"0-9-]*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![0-9A-Za-z.+-])"
# Each match starts where the last one ended, so text inside strings is never taken for a number.
_NEXT_NUMBER = rf"(?s)\G({_OTHER}(?:{_STRING}{_OTHER})*+)({_NUMBER})"
# A number that decoding to text would write anew: 79999.0, 1299.10, 1e3.
_REWRITTEN = r"[\s:,\[]-?[0-9]++[.eE]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numbers_as_text(json: Column | str) -> Column:
    """JSON with its numbers put in quotes, so that decoding them as text keeps every digit.

    Spark decodes ``12345678.0`` as the text ``1.2345678E7`` and ``1299.10`` as
    ``1299.1``.  JSON without such a number comes back as it is.  Text that is
    not JSON stays that way.
    """
    text = _col(json)
    return F.when(text.rlike(_REWRITTEN), F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')).otherwise(text)


def is_json(text: Column | str) -> Column:
    """Whether a text is exactly one JSON value, with nothing after it; null counts as no.

    Repeated keys are allowed.  The text is read as the only element of an
    array.  The quick check takes single quotes for double ones, so a text with
    an apostrophe is decoded as well.
    """
    only = F.concat(F.lit("["), _col(text), F.lit("]"))
    strict = F.from_json(only, "array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce((F.json_array_length(only) == 1) & (~F.contains(only, F.lit("'")) | strict.isNotNull()), F.lit(False))
