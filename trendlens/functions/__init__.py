"""Column expressions shared by the operators: dates, text and hashtag lists."""

from trendlens.functions.dates import millis_to_text, millis_to_timestamp, parse_post_date, whole_seconds
from trendlens.functions.text import (
    blank_to_null,
    client_name,
    fold_spaces,
    last_path_segment,
    link_domains,
    links,
    mentioned_handles,
    normalize_text,
    tokenize,
    word_set,
)

__all__ = [
    "blank_to_null", "client_name", "fold_spaces", "last_path_segment", "link_domains", "links",
    "mentioned_handles", "millis_to_text", "millis_to_timestamp", "normalize_text",
    "parse_post_date", "tokenize", "whole_seconds", "word_set",
]
