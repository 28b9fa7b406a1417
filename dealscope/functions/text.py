"""Text expressions: white space, phrase cleaning, phrase keys and URL encoding.

Every function returns a Spark ``Column`` built from built-in functions, so the
work stays inside the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when phrases are cleaned or trimmed: the
# characters that Python's ``str.isspace`` accepts.  The class is written so
# that both Java regular expressions and RE2 (used by the SQL checks) read it
# the same way.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_LEADING_OR_TRAILING_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
_SPACE_RUN = rf"{WHITE_SPACE_CLASS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove white space (any Unicode kind) from both ends of a text."""
    return F.regexp_replace(_col(c), _LEADING_OR_TRAILING_SPACE, "")


def clean_phrase(c: Column | str) -> Column:
    """Collapse every run of white space into one space, then trim.

    A typed phrase such as ``" Big\\tTV "`` becomes ``"Big TV"``.  Null stays null.
    """
    return F.trim(F.regexp_replace(_col(c), _SPACE_RUN, " "))


def key_of_phrase(c: Column | str) -> Column:
    """Key that names a phrase's history and report.

    The phrase is trimmed of surrounding white space, each remaining space
    becomes ``_`` and the result is lower-cased.  Inner tabs are kept, so the
    key of a stored phrase only merges spellings that differ in case or in
    surrounding white space.
    """
    return F.lower(F.replace(strip_white_space(c), F.lit(" "), F.lit("_")))


def key_of_clean_phrase(c: Column | str) -> Column:
    """Key of an already cleaned phrase: spaces become ``_``, then lower case."""
    return F.lower(F.replace(_col(c), F.lit(" "), F.lit("_")))


def phrase_of_key(c: Column | str) -> Column:
    """Readable phrase of a key, as the tracked-products list shows it."""
    return F.replace(_col(c), F.lit("_"), F.lit(" "))


def percent_encode(c: Column | str) -> Column:
    """Percent-encode text as UTF-8 for a URL query value.

    Letters, digits, ``_ . - ~`` and ``/`` stay as they are; every other byte
    becomes ``%XX`` with upper-case hex, the space included.  Spark's
    ``url_encode`` follows the HTML form rules (space as ``+``, ``*`` kept,
    ``~`` and ``/`` escaped), so four replacements turn it into this form.  A
    literal ``+`` in the input is already ``%2B`` and is not touched.
    """
    encoded = F.url_encode(_col(c))
    for old, new in (("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", "/")):
        encoded = F.replace(encoded, F.lit(old), F.lit(new))
    return encoded
