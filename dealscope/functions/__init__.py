"""Column expressions shared by the operators."""

from dealscope.functions.json import is_json, numbers_as_text
from dealscope.functions.prices import (
    DEAL_LABELS,
    OVERPRICED,
    count_or_zero,
    deal_score,
    is_valid_price,
    number_or_zero,
    recommendation,
    savings,
    whole_rupees,
)
from dealscope.functions.text import (
    WHITE_SPACE_CLASS,
    clean_phrase,
    key_of_clean_phrase,
    key_of_phrase,
    percent_encode,
    phrase_of_key,
    strip_white_space,
)

__all__ = [
    "DEAL_LABELS",
    "OVERPRICED",
    "WHITE_SPACE_CLASS",
    "clean_phrase",
    "count_or_zero",
    "deal_score",
    "is_json",
    "is_valid_price",
    "key_of_clean_phrase",
    "key_of_phrase",
    "number_or_zero",
    "numbers_as_text",
    "percent_encode",
    "phrase_of_key",
    "recommendation",
    "savings",
    "strip_white_space",
    "whole_rupees",
]
