"""Fixed values of the sentiment workload, kept in one place.

Every value here is a default; the functions that use them take them as
parameters so a job can override them.
"""

# Label values of the corpus: 0 negative, 2 neutral, 4 positive.
NEGATIVE, NEUTRAL, POSITIVE = 0, 2, 4

# Stop words removed by whole-text cleaning (28 words, exact match).
CLEANING_STOP_WORDS = (
    "a", "am", "an", "and", "are", "be", "could", "for", "from", "had", "has",
    "he", "i", "in", "is", "it", "my", "of", "or", "our", "she", "the", "to",
    "was", "were", "with", "would", "you",
)

# Stop words blanked by per-token filtering of streamed words (23 words).
TOKEN_STOP_WORDS = (
    "a", "am", "an", "and", "are", "could", "for", "from", "had", "has", "in",
    "is", "it", "my", "of", "or", "our", "the", "to", "was", "were", "with",
    "would",
)

# The 32 ASCII punctuation characters, in code-point order.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Java regular expressions used by the cleaning steps.
# Web addresses: http://, https:// or www. at the start of a word, up to
# whitespace. Word characters are Unicode letters, numbers (any numeric
# category, so '½' counts) and '_'. Group 1 is the start of the text or the
# one non-word character before the address (never half of a surrogate
# pair); replacements put it back.
URL_PATTERN = r"(?iU)(^|[^\p{L}\p{N}_\uD800-\uDFFF])(?:https?://|www\.)\S+"
# Mentions: '@' plus ASCII letters, digits and underscores.
MENTION_PATTERN = r"@[A-Za-z0-9_]+"
# Whitespace runs: Unicode white space plus the separators \x1c-\x1f.
WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"
# ASCII punctuation (POSIX class, ASCII-only without the U flag).
PUNCTUATION_PATTERN = r"\p{Punct}"
# ASCII digits.
DIGITS_PATTERN = r"[0-9]+"
# Anchor elements of an HTML fragment; group 1 is the inner HTML.
ANCHOR_PATTERN = r"(?is)<a\b[^>]*>(.*?)</a\s*>"
# Hashtags: '#' and a maximal run of Unicode letters, digits or '_'.
HASHTAG_PATTERN = r"#[\p{L}\p{Nd}_]+"

# Framing of relay lines: five placeholder fields, then the post text.
FRAME_SEPARATOR = "|~|"
FRAME_FIELDS = 6
FRAME_PREFIX = "0|~|0|~|0|~|0|~|0|~|"

# Suffix appended to scored text lines.
SCORE_MARKER = "  SENTIMENT SCORE: "

# Feature hashing and Naive Bayes defaults.
NUM_FEATURES = 262144
SMOOTHING = 1.0

# Logistic regression defaults.
LOGISTIC_MAX_ITER = 10
LOGISTIC_REG_PARAM = 0.01

# Feed subscription: language, location box (lon/lat, inclusive), keyword.
SUBSCRIPTION_LANGUAGE = "en"
SUBSCRIPTION_BOX = (-160.0, 17.0, -65.0, 50.0)
SUBSCRIPTION_KEYWORD = "iphone"

# Relay acceptance: country code, client-name substring, cap on accepted posts.
ACCEPTED_COUNTRY = "US"
ACCEPTED_CLIENT_SUBSTRING = "tter"
ACCEPTED_CAP = 1000

# Capture runs: micro-batch interval in seconds.
BATCH_INTERVAL_SECONDS = 2
