"""Text normalisation and extraction for post content.

The normalised text is the key of copy-paste detection: two posts are copies when their
normalised texts are equal. Normalisation is deliberately narrow: only letter case and the
plain space character are folded. Tabs, newlines, no-break spaces, emoji and combining marks
keep texts apart, as they did in the archive's analysis.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; everything else is unchanged."""
    return F.nullif(_col(c), F.lit(""))


def fold_spaces(c: str | Column) -> Column:
    """Runs of U+0020 become one space; leading and trailing U+0020 are removed."""
    return F.btrim(F.regexp_replace(_col(c), " +", " "), F.lit(" "))


def normalize_text(c: str | Column, all_whitespace: bool = False) -> Column:
    """Copy-paste key of a post: '' to NULL, then lower case, then folded spaces.

    The blank check runs first, so a text of spaces ends as '' rather than NULL. By default
    only the space character folds, so tabs and newlines still tell texts apart; with
    `all_whitespace` every run of white space folds to one space and edges are trimmed.
    """
    lowered = F.lower(blank_to_null(c))
    if all_whitespace:
        return F.trim(F.regexp_replace(lowered, r"\s+", " "))
    return fold_spaces(lowered)


def tokenize(c: str | Column) -> Column:
    """Split text at every single white-space character, keeping inner empty tokens.

    Trailing white space is removed first, so it yields no empty tokens; leading and inner
    runs do. A non-empty text of only white space gives [], '' gives [''], NULL gives NULL.
    Only ASCII white space splits (space, tab, newline, carriage return, form feed,
    vertical tab).
    """
    text = F.lower(_col(c))
    stripped = F.regexp_replace(text, r"[ \t\n\r\f\x0B]+\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when((text != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, r"[ \t\n\r\f\x0B]", -1))
    )


def word_set(c: str | Column) -> Column:
    """Distinct non-empty tokens of a text."""
    return F.array_distinct(F.filter(tokenize(c), lambda t: t != F.lit("")))


# A mention: '@' not preceded by a letter, digit or underscore, then a greedy run of ASCII
# word characters.
MENTION_PATTERN = r"(?<![\p{L}\p{Nd}_])@([A-Za-z0-9_]+)"

# A link: http:// or https:// (any ASCII case) up to the next white space.
LINK_PATTERN = r"(?i)https?://\S*"
# The host part of a link: after '//' up to the first '/', ':', '?' or '#'.
LINK_DOMAIN_PATTERN = r"(?i)^https?://([^/:?#]*)"


def mentioned_handles(c: str | Column) -> Column:
    """Lower-cased handles mentioned in a text, one element per occurrence."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(MENTION_PATTERN), 1), F.lower)


def links(c: str | Column) -> Column:
    """The links in a text as written, one element per occurrence."""
    return F.regexp_extract_all(_col(c), F.lit(LINK_PATTERN), 0)


def link_domains(c: str | Column) -> Column:
    """Lower-cased web domains of the links in a text, one element per occurrence."""
    return F.transform(links(c), lambda u: F.lower(F.regexp_extract(u, LINK_DOMAIN_PATTERN, 1)))


# The client application sits between the first '>' and the following '</a>' of an anchor.
CLIENT_PATTERN = r">(.*?)</a>"


def client_name(c: str | Column) -> Column:
    """Client application name of a `source` anchor; the whole text when it is no anchor."""
    src = _col(c)
    return F.when(src.rlike(r"(?s)>.*?</a>"), F.regexp_extract(src, "(?s)" + CLIENT_PATTERN, 1)).otherwise(src)


def last_path_segment(c: str | Column) -> Column:
    """Last non-empty segment of a URL path, e.g. the handle of a profile URL."""
    return F.regexp_extract(_col(c), r"([^/]+)/*$", 1)
