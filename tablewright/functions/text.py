"""Text cleaning and tokenisation as Column expressions (JVM regexes, no Python UDFs).

Patterns avoid look-around so they mean the same in Java and RE2 engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup removed from reviews: any '<...>' tag.
TAG_PATTERN = r"<[^>]*>"
# HTML entities decoded in reviews, applied in this order.
ENTITIES = [("&quot;", '"'), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">")]
# A token of review text: a maximal run of Unicode letters.
LETTER_RUN = r"\p{L}+"
# A TF-IDF term: two or more word characters (letters, digits, underscore).
WORD_TERM = r"[\p{L}\p{Nd}_]{2,}"
# Tweet cleaning patterns.
URL_PATTERN = r"https?://\S*"
RETWEET_PREFIX = r"^RT "
HANDLE_PATTERN = r"@[\p{L}\p{Nd}_]+"
USER_TOKEN = "<USR>"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(text: Column | str, decode_entities: bool = True) -> Column:
    """Remove tags, then decode the common entities."""
    out = F.regexp_replace(_c(text), TAG_PATTERN, "")
    if decode_entities:
        for entity, char in ENTITIES:
            out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def letter_tokens(text: Column | str) -> Column:
    """Lower-cased maximal letter runs of review text after markup removal; NULL text gives []."""
    cleaned = F.lower(strip_html(text))
    return F.coalesce(F.regexp_extract_all(cleaned, F.lit(LETTER_RUN), 0), F.array().cast("array<string>"))


def word_terms(text: Column | str) -> Column:
    """Lower-cased runs of 2+ word characters after tag removal (no entity decoding)."""
    cleaned = F.lower(F.regexp_replace(_c(text), TAG_PATTERN, ""))
    return F.coalesce(F.regexp_extract_all(cleaned, F.lit(WORD_TERM), 0), F.array().cast("array<string>"))


def clean_tweet(text: Column | str) -> Column:
    """Drop links and a leading retweet marker, mask handles, drop '#'; collapse white space."""
    t = F.regexp_replace(_c(text), URL_PATTERN, "")
    t = F.regexp_replace(t, RETWEET_PREFIX, "")
    t = F.regexp_replace(t, HANDLE_PATTERN, USER_TOKEN)
    t = F.replace(t, F.lit("#"), F.lit(""))
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def tweet_tokens(clean_text: Column | str) -> Column:
    """Lower-cased white-space pieces of cleaned tweet text; empty text gives []."""
    t = _c(clean_text)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(F.lower(t), " "))


def letters_only(token: Column | str) -> Column:
    return _c(token).rlike(r"^\p{L}+$")


def ngrams(tokens: Column | str, n: int, sep: str = " ") -> Column:
    """Contiguous n-grams of a token array, joined by ``sep``; [] when there are fewer than n tokens."""
    t = _c(tokens)
    count = F.greatest(F.size(t) - n + 1, F.lit(0))
    grams = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(t, i, n), sep))
    return F.when(count > 0, grams).otherwise(F.array().cast("array<string>"))
