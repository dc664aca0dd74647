"""Plain-Python versions of the library's semantics, row by row, for tests.

Each function restates a rule directly (regular expressions, loops, dicts) so
the Spark expressions can be checked against it on whole test tables.
"""

from __future__ import annotations

import html
import json
import math
import re
from collections import Counter

STOP_28 = set(
    "a am an and are be could for from had has he i in is it my of or our she the to was "
    "were with would you".split()
)
STOP_23 = set(
    "a am an and are could for from had has in is it my of or our the to was were with would".split()
)
PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Unicode white space (White_Space property) plus \x1c-\x1f.
_WS_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
_WS = "[" + re.escape(_WS_CHARS) + "]+"
_NOT_WS = "[^" + re.escape("".join(c for c in _WS_CHARS if c not in "\x1c\x1d\x1e\x1f")) + "]"
URL_RE = re.compile(r"\b(?:https?://|www\.)" + _NOT_WS + "+", re.IGNORECASE)


def split_ws(text: str) -> list[str]:
    return [t for t in re.split(_WS, text) if t]


def strip_urls(t):
    return None if t is None else URL_RE.sub("", t)


def strip_mentions(t):
    return None if t is None else re.sub(r"@[A-Za-z0-9_]+", "", t)


def lowercase(t):
    return None if t is None else t.lower()


def drop_stopwords(t, stops=STOP_28):
    return None if t is None else " ".join(w for w in split_ws(t) if w not in stops)


def strip_punctuation(t):
    return None if t is None else "".join(ch for ch in t if ch not in PUNCT)


def strip_digits(t):
    return None if t is None else re.sub(r"[0-9]+", "", t)


def clean_text(t):
    for step in (strip_urls, strip_mentions, lowercase, drop_stopwords, strip_punctuation, strip_digits):
        t = step(t)
    return t


def tokenize(t):
    return None if t is None else split_ws(t.lower())


def filter_tokens(text: str) -> list[str]:
    kept = []
    for w in text.split(" "):
        w = w.lower()
        if w.startswith(("www", "http", "@")) or w in STOP_23 or w in PUNCT:
            continue
        if w and all(ch.isdecimal() for ch in w):
            continue
        kept.append(w)
    return kept


def decode_frame(value):
    if value is None:
        return None
    parts = value.split("|~|", 5)
    return parts[5] if len(parts) == 6 else None


def extract_client(source):
    if source is None:
        return None
    anchors = re.findall(r"<a\b[^>]*>(.*?)</a\s*>", source, flags=re.I | re.S)
    if not anchors:
        return None
    return html.unescape(re.sub(r"<[^>]*>", "", anchors[-1]))


def validate(line: str):
    """(status, reason, post dict or None, client) of one raw feed line."""
    if line.strip() == "" or re.fullmatch(r"[\s\x1c-\x1f]*", line):
        return "rejected", "blank", None, None
    try:
        post = json.loads(line)
    except ValueError:
        return "rejected", "malformed", None, None
    if not isinstance(post, dict):
        return "rejected", "malformed", None, None
    text, source, place = post.get("text"), post.get("source"), post.get("place")
    client = extract_client(source) if isinstance(source, str) else None
    if text is None:
        return "rejected", "no_text", post, client
    if source is None:
        return "rejected", "no_source", post, client
    if not isinstance(place, dict) or place.get("country_code") is None:
        return "rejected", "no_place", post, client
    if client is None:
        return "rejected", "no_client", post, client
    if place.get("country_code") != "US":
        return "rejected", "country", post, client
    if "tter" not in client:
        return "rejected", "client", post, client
    if "\n" in text:
        return "rejected", "newline", post, client
    return "accepted", None, post, client


# -- MurmurHash3 x86 32-bit and Naive Bayes ------------------------------------


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(term: str, num_features: int = 262144) -> int:
    return murmur3_32(term.encode("utf-8")) % num_features


class BruteNaiveBayes:
    """Multinomial Naive Bayes fitted and applied with dictionaries."""

    def __init__(self, rows, num_features=262144, smoothing=1.0):
        self.f, self.lam = num_features, smoothing
        self.labels = sorted({label for label, _ in rows})
        n_rows = Counter(label for label, _ in rows)
        self.counts = {c: Counter() for c in self.labels}
        for label, words in rows:
            for w in words:
                self.counts[label][bucket(w, num_features)] += 1
        self.tokens = {c: sum(self.counts[c].values()) for c in self.labels}
        n, k = len(rows), len(self.labels)
        self.n_rows = n_rows
        self.prior = {c: math.log((n_rows[c] + smoothing) / (n + k * smoothing)) for c in self.labels}

    def log_lik(self, c, j):
        return math.log((self.counts[c].get(j, 0) + self.lam) / (self.tokens[c] + self.f * self.lam))

    def scores(self, words):
        tf = Counter(bucket(w, self.f) for w in words)
        return {c: self.prior[c] + sum(n * self.log_lik(c, j) for j, n in tf.items()) for c in self.labels}

    def predict(self, words):
        s = self.scores(words)
        best = max(s.values())
        return min(c for c in self.labels if s[c] == best)

    def margin(self, words):
        s = sorted(self.scores(words).values(), reverse=True)
        return s[0] - s[1] if len(s) > 1 else math.inf


def parse_printed_list(text):
    import ast

    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return None
    return value if isinstance(value, list) else None
