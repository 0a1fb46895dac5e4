import pandas as pd
from pyspark.sql import functions as F

from wordmill.functions.text import abbreviate, pack_terms, tokenize_lower, tokenize_spaces, word_spans


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("t")).alias("r")).first()["r"]


def test_lower_split_keeps_leading_and_inner_empties(spark):
    assert _one(spark, tokenize_lower, " A  b,\tC  ") == ["", "a", "", "b,", "c"]
    assert _one(spark, tokenize_lower, "") == [""]
    assert _one(spark, tokenize_lower, "  ") == []
    assert _one(spark, tokenize_lower, None) == []
    # non-breaking and zero-width spaces are not separators
    assert _one(spark, tokenize_lower, "a b​c d") == ["a b​c", "d"]


def test_single_space_split(spark):
    assert _one(spark, tokenize_spaces, " A  b\tC\n ") == ["", "A", "", "b\tC\n"]
    assert _one(spark, tokenize_spaces, "") == [""]
    assert _one(spark, tokenize_spaces, "   ") == []
    assert _one(spark, tokenize_spaces, None) == []


def test_abbreviate_counts_code_points(spark):
    short = "가" * 30
    decomposed = "가" * 16  # 32 code points, 16 syllables when composed
    assert _one(spark, abbreviate, short) == short
    assert _one(spark, abbreviate, short + "a") == "length:31"
    assert _one(spark, abbreviate, decomposed) == "length:32"
    assert _one(spark, abbreviate, None) is None


def test_pack_terms(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],)], "t array<string>")
    assert [r[0] for r in df.select(pack_terms(F.col("t"))).collect()] == ["a|b", ""]


def test_stopwords_keep_order_and_empties(spark):
    from pyspark.ml.feature import StopWordsRemover

    words = StopWordsRemover.loadDefaultStopWords("english")
    assert len(words) == 181
    df = spark.createDataFrame([(["I", "saw", "the", "", "red", "balloon"],)], "tokens array<string>")
    out = StopWordsRemover(inputCol="tokens", outputCol="f", stopWords=words, caseSensitive=False)
    assert out.transform(df).first()["f"] == ["saw", "", "red", "balloon"]


def test_words_of_long_texts_are_handed_over_in_parts():
    texts = pd.Series(["ab " * 50_000, None, "", "c d"] * 6)
    parts = list(word_spans.func(iter([texts, pd.Series([None, None], dtype=object)])))
    assert max(part.map(len).sum() for part in parts) <= 150_000
    found = pd.concat(parts)
    assert found.map(len).tolist() == [50_000, 0, 0, 2] * 6 + [0, 0]
    assert found.iloc[3] == [("c", 0, 1), ("d", 2, 3)]
