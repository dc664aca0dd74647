"""Text cleaning, tokenising and framing as ``Column -> Column`` functions.

Every function is a built-in Spark expression, so cleaning runs inside the
JVM with no Python worker and no shuffle, and the same functions serve batch
tables and streams. Null text stays null throughout.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentiflow import settings as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _string_array(values: Iterable[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def strip_urls(c: Column | str) -> Column:
    """Delete web addresses (http://, https://, www.) up to the next whitespace."""
    return F.regexp_replace(_col(c), S.URL_PATTERN, "$1")


def strip_mentions(c: Column | str) -> Column:
    """Delete '@' followed by ASCII letters, digits and underscores."""
    return F.regexp_replace(_col(c), S.MENTION_PATTERN, "")


def lowercase(c: Column | str) -> Column:
    """Full Unicode, locale-independent lowercase."""
    return F.lower(_col(c))


def split_whitespace(c: Column | str) -> Column:
    """Split on runs of Unicode whitespace (and \\x1c-\\x1f); drop empty pieces."""
    return F.filter(F.split(_col(c), S.WHITESPACE_PATTERN), lambda t: t != F.lit(""))


def drop_stopwords(
    c: Column | str, stop_words: Iterable[str] = S.CLEANING_STOP_WORDS
) -> Column:
    """Split on whitespace, drop exact stop words, rejoin with single spaces."""
    stops = _string_array(stop_words)
    kept = F.filter(split_whitespace(c), lambda t: ~F.array_contains(stops, t))
    return F.array_join(kept, " ")


def strip_punctuation(c: Column | str) -> Column:
    """Delete the 32 ASCII punctuation characters, inserting no space."""
    return F.regexp_replace(_col(c), S.PUNCTUATION_PATTERN, "")


def strip_digits(c: Column | str) -> Column:
    """Delete the ASCII digits 0-9, also inside words."""
    return F.regexp_replace(_col(c), S.DIGITS_PATTERN, "")


def clean_text(
    c: Column | str, stop_words: Iterable[str] = S.CLEANING_STOP_WORDS
) -> Column:
    """The six cleaning steps in their fixed order.

    URLs, mentions, lowercase, stop words, punctuation, digits. Stop words go
    before punctuation, so ``it,`` survives as ``it``; punctuation and digits go
    last and may leave runs of spaces.
    """
    text = strip_mentions(strip_urls(c))
    text = drop_stopwords(lowercase(text), stop_words)
    return strip_digits(strip_punctuation(text))


def tokenize(c: Column | str) -> Column:
    """Lowercase and split into whitespace-separated tokens; null stays null."""
    return split_whitespace(lowercase(c))


def clean_tokens(
    c: Column | str, stop_words: Iterable[str] = S.CLEANING_STOP_WORDS
) -> Column:
    """Clean then tokenize: the token list the classifiers see for a text."""
    return tokenize(clean_text(c, stop_words))


def split_on_spaces(c: Column | str) -> Column:
    """Split on each single space; consecutive spaces give empty words."""
    return F.split(_col(c), " ", -1)


def keep_token(
    token: Column,
    stop_words: Iterable[str] = S.TOKEN_STOP_WORDS,
    punctuation: str = S.PUNCTUATION,
) -> Column:
    """Whether a lowercased streamed word survives per-token filtering.

    Dropped: words starting with www, http or @; stop words; any substring of
    the punctuation string (including the empty word); digit-only words.
    """
    stops = _string_array(stop_words)
    return ~(
        token.startswith("www")
        | token.startswith("http")
        | token.startswith("@")
        | F.array_contains(stops, token)
        | F.contains(F.lit(punctuation), token)
        | token.rlike(r"\A\p{Nd}+\z")
    )


def filter_tokens(
    words: Column | str, stop_words: Iterable[str] = S.TOKEN_STOP_WORDS
) -> Column:
    """Lowercase each word and keep those that pass :func:`keep_token`."""
    lowered = F.transform(_col(words), lambda w: F.lower(w))
    return F.filter(lowered, lambda w: keep_token(w, stop_words))


def restore_token_list(c: Column | str) -> Column:
    """Parse a printed Python list of strings back into ``array<string>``.

    Single and double quotes are accepted, backslash escapes decoded, and
    ``\\xhh`` escapes are rewritten to JSON's ``\\u00hh`` first. Text that is
    not such a list gives null.
    """
    text = F.regexp_replace(
        _col(c), r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", "$1\\\\u00$2"
    )
    parsed = F.from_json(
        text,
        "array<string>",
        {
            "allowSingleQuotes": "true",
            "allowBackslashEscapingAnyCharacter": "true",
            "mode": "PERMISSIVE",
        },
    )
    # Without its strings, a list is a pair of brackets around commas and blanks.
    frame = F.regexp_replace(text, r"""(?s)'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\"""", "")
    return F.when(frame.rlike(r"\A\s*\[[\s,]*\]\s*\z"), parsed)


def extract_client(source: Column | str) -> Column:
    """Client name: the text of the last ``<a ...>...</a>`` element.

    Nested tags are removed and HTML entities decoded; no anchor gives null.
    """
    inner = F.try_element_at(
        F.regexp_extract_all(_col(source), F.lit(S.ANCHOR_PATTERN), F.lit(1)), F.lit(-1)
    )
    text = F.regexp_replace(inner, r"<[^>]*>", "")
    # HTML 4 entities plus &apos;; text the decoder rejects (an entity naming
    # no valid character) is kept as it is rather than failing the job.
    decoded = F.try_reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        F.replace(text, F.lit("&apos;"), F.lit("'")),
    )
    return F.when(text.contains("&"), F.coalesce(decoded, text)).otherwise(text)


def decode_frame(value: Column | str) -> Column:
    """Text of a framed relay line (the sixth field), null if not framed."""
    parts = F.split(_col(value), r"\|~\|", S.FRAME_FIELDS)
    return F.when(F.size(parts) == S.FRAME_FIELDS, F.element_at(parts, S.FRAME_FIELDS))


def is_framed(value: Column | str) -> Column:
    """Whether a relay line splits into the full six fields."""
    return F.coalesce(F.size(F.split(_col(value), r"\|~\|", S.FRAME_FIELDS)) == S.FRAME_FIELDS, F.lit(False))


def encode_frame(text: Column | str) -> Column:
    """Frame post text for the stream receiver: five placeholders, then text."""
    return F.concat(F.lit(S.FRAME_PREFIX), _col(text))


def annotate_score(text: Column | str, prediction: Column | str) -> Column:
    """Text, two spaces, 'SENTIMENT SCORE: ' and the label with one decimal."""
    label = F.concat(_col(prediction).cast("long").cast("string"), F.lit(".0"))
    return F.concat(_col(text), F.lit(S.SCORE_MARKER), label)


def hashtags(text: Column | str) -> Column:
    """Lowercased hashtags of a text, in order of appearance."""
    return F.transform(
        F.regexp_extract_all(_col(text), F.lit(S.HASHTAG_PATTERN), F.lit(0)),
        lambda t: F.lower(t),
    )
