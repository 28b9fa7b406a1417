"""Price expressions: validity, parsing of price text and the deal score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealscope.functions.text import strip_white_space

# Recommendation labels with the lowest rounded deal score that earns each,
# best first; a score under the last threshold is labelled OVERPRICED.
DEAL_LABELS = (
    (80.0, "Buy Now!"),
    (60.0, "Good Deal"),
    (40.0, "Average Price"),
)
OVERPRICED = "Overpriced"

# Characters removed from a price text before it is read as whole rupees:
# the rupee sign, the thousands separator and the ASCII space.
PRICE_NOISE = "[₹, ]"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# Number text as JSON and people write it; Spark's cast would also take ``12d`` and ``nan``.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_price(c: Column | str = "price") -> Column:
    """True for a usable price: not null, not NaN, finite and above zero.

    Spark orders NaN above every number, so ``0 < price < +inf`` rejects null,
    NaN, both infinities and non-positive prices in one range predicate that
    the Parquet reader can push down.
    """
    p = _col(c)
    return (p > F.lit(0.0)) & (p < F.lit(float("inf")))


def whole_rupees(text: Column | str) -> Column:
    """Whole rupees in a price text, or null when the text is not a price.

    ``₹1,299.99`` gives 1299: the rupee sign, commas and spaces are removed,
    the text after the first ``.`` is cut (never rounded) and surrounding
    white space is trimmed.  What is left must be an optionally signed run of
    ASCII digits with a non-zero value; ``$12.99``, ``Rs. 500``, ``nan``,
    ``1e3`` and non-ASCII digits all give null.  Negative prices are kept so
    that a later validity filter decides about them.
    """
    digits = strip_white_space(
        F.substring_index(F.regexp_replace(_col(text), PRICE_NOISE, ""), ".", 1)
    )
    value = F.when(digits.rlike(WHOLE_NUMBER), digits.try_cast("bigint"))
    return F.when(value != 0, value)


def _decimal(text: Column | str) -> Column:
    return F.when(_col(text).rlike(DECIMAL_NUMBER), _col(text).try_cast("double"))


def number_or_zero(text: Column | str) -> Column:
    """A rating read from JSON text: a number or numeric text, else 0."""
    return F.coalesce(_decimal(text), F.lit(0.0))


def count_or_zero(text: Column | str) -> Column:
    """A review count read from JSON text, cut to a whole number, else 0."""
    return F.coalesce(_decimal(text).try_cast("int"), F.lit(0))


def deal_score(price: Column | str, low: Column | str, high: Column | str) -> Column:
    """Deal score of a price within its phrase's range, rounded to 0.1.

    ``(1 - (price - low) / (high - low + 1)) * 100``: the cheapest price scores
    100, the dearest ``100 / (range + 1)``; the ``+ 1`` keeps a single price
    from dividing by zero.  Spark's ``round`` rounds half up.
    """
    p, lo, hi = _col(price), _col(low), _col(high)
    return F.round((F.lit(1.0) - (p - lo) / (hi - lo + F.lit(1.0))) * F.lit(100), 1)


def recommendation(score: Column | str) -> Column:
    """Label of a rounded deal score."""
    s = _col(score)
    expr = None
    for threshold, label in DEAL_LABELS:
        expr = (F.when if expr is None else expr.when)(s >= F.lit(threshold), F.lit(label))
    return expr.otherwise(F.lit(OVERPRICED))


def savings(price: Column | str, high: Column | str) -> Column:
    """Money saved against the phrase's dearest listing, in whole rupees."""
    return F.round(_col(high) - _col(price), 0)
