"""Scalar helpers: strict times, text cleaning, tokens and the Porter stemmer."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.functions.porter import stem
from tidewater.functions.text import clean_markup, count_words, word_tokens
from tidewater.functions.times import strict_utc_timestamp


def test_strict_timestamps(spark):
    cases = {
        "2024-01-05T03:04:05Z": "2024-01-05 03:04:05",
        "2024-1-5T3:4:5Z": "2024-01-05 03:04:05",
        "2024-01-05T03:04:05.123Z": None,
        "2024-01-05T03:04:05+00:00": None,
        "2024-02-30T00:00:00Z": None,
        "2024-001-05T03:04:05Z": None,
        "02024-01-05T03:04:05Z": None,
        "2024-01-05 03:04:05Z": None,
        "not-a-date": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", F.date_format(strict_utc_timestamp(F.col("s")), "yyyy-MM-dd HH:mm:ss").alias("t")).collect()}
    assert got == cases


def test_clean_markup_and_law(spark):
    rows = [
        ("<p>Hi &amp;lt; &#233;t&#xE9;</p><script>var a='</p>';</script><!-- c --> <b>x</b>  y",),
        ("<STYLE>a{}</style>ok <3 &",),
        ("&lt;p&gt;kept as text&lt;/p&gt;",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t string").select(clean_markup(F.col("t")).alias("c"))
    out = [r.c for r in df.collect()]
    assert out[0] == "Hi &lt; été x y"
    assert out[1] == "ok <3 &"
    assert out[2] == "<p>kept as text</p>"
    assert out[3] is None
    twice = spark.createDataFrame([(out[1],)], "t string").select(clean_markup(F.col("t"))).first()[0]
    assert twice == out[1]


def test_words_and_tokens(spark):
    df = spark.createDataFrame([("Ünïcode wörds, 42 x_y  end",), (None,)], "t string")
    r = df.select(count_words(F.col("t")).alias("n"), word_tokens(F.col("t")).alias("w")).collect()
    assert r[0].n == 5
    assert r[0].w == ["ünïcode", "wörds", "42", "x", "y", "end"]
    assert r[1].n == 0 and r[1].w == []


def test_porter_full_stems_of_the_papers_examples():
    # Words from the paper's step tables, with the stem after all five steps.
    pairs = {
        "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
        "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
        "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
        "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
        "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat",
        "conditional": "condit", "rational": "ration", "valenci": "valenc", "hesitanci": "hesit",
        "digitizer": "digit", "conformabli": "conform", "radicalli": "radic", "differentli": "differ",
        "vileli": "vile", "analogousli": "analog", "vietnamization": "vietnam", "predication": "predic",
        "operator": "oper", "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope",
        "callousness": "callous", "formaliti": "formal", "sensitiviti": "sensit",
        "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form", "formalize": "formal",
        "electriciti": "electr", "electrical": "electr", "hopeful": "hope", "goodness": "good",
        "revival": "reviv", "allowance": "allow", "inference": "infer", "airliner": "airlin",
        "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
        "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
        "homologou": "homolog", "communism": "commun", "activate": "activ", "angulariti": "angular",
        "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler", "probate": "probat",
        "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
        "generalizations": "gener", "oscillators": "oscil", "a": "a", "is": "is",
    }
    assert {w: stem(w) for w in pairs} == pairs
