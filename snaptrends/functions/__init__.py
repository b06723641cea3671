"""Column expressions shared by the jobs."""

from snaptrends.functions.exact import rounded_ratio, rounded_mean, rounded_mean_difference
from snaptrends.functions.text import (
    strict_int, digits_int, unwrap_embed, fit_text, text_too_long, padded_catalog_id, ntz_literal,
)

__all__ = [
    "rounded_ratio", "rounded_mean", "rounded_mean_difference", "strict_int", "digits_int",
    "unwrap_embed", "fit_text", "text_too_long", "padded_catalog_id", "ntz_literal",
]
