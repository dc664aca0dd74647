"""Porter stemming of token arrays.

The rules follow M.F. Porter, "An algorithm for suffix stripping" (1980), as
published: steps 1a to 5b, applied to every token whatever its length.
Characters other than a-z count as consonants. Spark has no stemmer, so this is
the one place the cleaning recipe runs Python: an Arrow UDF that stems each
distinct token of a batch once (results cached per worker) and rebuilds the
lists from the batch's offsets, so no Python loop runs per row.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VOWELS = "aeiou"


@lru_cache(maxsize=100_000)
def _consonant_flags(word: str) -> tuple[bool, ...]:
    """Whether each character is a consonant: anything but a, e, i, o, u, and
    'y' only when it starts the word or follows a vowel."""
    flags: list[bool] = []
    for i, ch in enumerate(word):
        if ch in _VOWELS:
            flags.append(False)
        elif ch == "y":
            flags.append(i == 0 or not flags[i - 1])
        else:
            flags.append(True)
    return tuple(flags)


def _is_consonant(word: str, i: int) -> bool:
    return _consonant_flags(word)[i]


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    m = 0
    prev_vowel = False
    for consonant in _consonant_flags(stem):
        if prev_vowel and consonant:
            m += 1
        prev_vowel = not consonant
    return m


def _has_vowel(stem: str) -> bool:
    return not all(_consonant_flags(stem))


def _ends_double_consonant(stem: str) -> bool:
    return len(stem) >= 2 and stem[-1] == stem[-2] and _consonant_flags(stem)[-1]


def _ends_cvc(stem: str) -> bool:
    if len(stem) < 3:
        return False
    c = _consonant_flags(stem)
    return c[-3] and not c[-2] and c[-1] and stem[-1] not in "wxy"


# Step 2 rules of the 1980 paper, applied when m(stem) > 0.
_STEP2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)

# Step 3 rules, applied when m(stem) > 0.
_STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
)

# Step 4 suffixes, removed when m(stem) > 1 ("ion" also needs stem ending s or t).
_STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)


def _longest_suffix(word: str, suffixes):
    best = None
    for entry in suffixes:
        suffix = entry[0] if isinstance(entry, tuple) else entry
        if word.endswith(suffix) and (best is None or len(suffix) > len(best[0])):
            best = (suffix, entry)
    return best


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _ends_double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _ends_cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _replace_rules(w: str, rules, min_measure: int) -> str:
    hit = _longest_suffix(w, rules)
    if hit is None:
        return w
    suffix, (_, replacement) = hit
    stem = w[: -len(suffix)]
    return stem + replacement if _measure(stem) > min_measure else w


def _step4(w: str) -> str:
    hit = _longest_suffix(w, _STEP4)
    if hit is None:
        return w
    suffix = hit[0]
    stem = w[: -len(suffix)]
    if _measure(stem) <= 1:
        return w
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            w = stem
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w


@lru_cache(maxsize=200_000)
def porter_stem(word: str) -> str:
    """Stem one lowercase token with Porter's 1980 rules."""
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _replace_rules(w, _STEP2, 0)
    w = _replace_rules(w, _STEP3, 0)
    w = _step4(w)
    return _step5(w)


def _stem_lists(lists: pa.Array) -> pa.Array:
    tokens = lists.flatten().to_pandas()
    codes, uniques = pd.factorize(tokens)
    stems = np.array([porter_stem(u) for u in uniques] + [None], dtype=object)
    stemmed = stems[np.where(codes >= 0, codes, len(uniques))]
    offsets = np.asarray(lists.offsets)
    return pa.ListArray.from_arrays(
        pa.array(offsets - offsets[0], pa.int32()),
        pa.array(stemmed, pa.string()),
        mask=lists.is_null(),
    )


_stem_udf = F.arrow_udf(_stem_lists, T.ArrayType(T.StringType()))


def stem_tokens(words: Column | str) -> Column:
    """Replace every token of an ``array<string>`` by its Porter stem.

    Order and repeats are kept; null stays null and [] stays [].
    """
    c = F.col(words) if isinstance(words, str) else words
    return _stem_udf(c)
