"""Scalar column expressions for text and dates."""
from hoistline.functions.text import (
    WORD,
    WORD_WITH_APOSTROPHES,
    concat_text,
    differs,
    first_token,
    remove_term,
    slice_text,
    tokens,
    upper_text,
)

__all__ = [
     "WORD", "WORD_WITH_APOSTROPHES",
    "concat_text", "differs", "first_token",
     "remove_term",
    "slice_text", "tokens", "upper_text",
]
