"""Porter stemming against the examples published with the 1980 algorithm."""

from __future__ import annotations

from sentiflow.functions.stemming import porter_stem, stem_tokens

# Word and stem pairs given as examples in Porter's 1980 paper, steps 1a to 5b.
PAPER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat",
    "conditional": "condit", "rational": "ration", "valenci": "valenc", "hesitanci": "hesit",
    "digitizer": "digit", "conformabli": "conform", "radicalli": "radic", "differentli": "differ",
    "vileli": "vile", "analogousli": "analog", "vietnamization": "vietnam", "predication": "predic",
    "operator": "oper", "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope",
    "callousness": "callous", "formaliti": "formal", "sensitiviti": "sensit", "sensibiliti": "sensibl",
    "triplicate": "triplic", "formative": "form", "formalize": "formal", "electriciti": "electr",
    "electrical": "electr", "hopeful": "hope", "goodness": "good", "revival": "reviv",
    "allowance": "allow", "inference": "infer", "airliner": "airlin", "gyroscopic": "gyroscop",
    "adjustable": "adjust", "defensible": "defens", "irritant": "irrit", "replacement": "replac",
    "adjustment": "adjust", "dependent": "depend", "adoption": "adopt", "homologou": "homolog",
    "communism": "commun", "activate": "activ", "angulariti": "angular", "homologous": "homolog",
    "effective": "effect", "bowdlerize": "bowdler", "probate": "probat", "rate": "rate",
    "cease": "ceas", "controll": "control", "roll": "roll", "generalizations": "gener",
    "oscillators": "oscil",
}

# Corpus words and their stems; "phone" keeps its e (m=1 and the stem ends cvc).
CORPUS_WORDS = {
    "phone": "phone", "phones": "phone", "today": "todai", "awesome": "awesom", "iphone": "iphon", "coffee": "coffe",
    "enjoy": "enjoi", "love": "love", "hate": "hate", "is": "i", "as": "a", "running": "run",
}


def test_paper_examples():
    for word, stem in PAPER_EXAMPLES.items():
        assert porter_stem(word) == stem, word


def test_corpus_words_and_short_tokens():
    for word, stem in CORPUS_WORDS.items():
        assert porter_stem(word) == stem, word
    assert porter_stem("") == ""
    assert porter_stem("a") == "a"


def test_non_letters_are_consonants():
    assert porter_stem("café") == "café"
    assert porter_stem("#phones") == "#phone"
    assert porter_stem("3.5") == "3.5"


def test_stem_tokens_on_spark(spark):
    df = spark.createDataFrame(
        [(["phones", "phones", "running"],), ([],), (None,)], "w array<string>"
    )
    got = [r.s for r in df.select(stem_tokens("w").alias("s")).collect()]
    assert got == [["phone", "phone", "run"], [], None]


def test_long_tokens_stem_without_recursion():
    # a run of y's alternates consonant and vowel, so step 1c applies
    assert porter_stem("y" * 5000) == "y" * 4999 + "i"
    assert porter_stem("abcdefghij" * 600).startswith("abcdefghij")
