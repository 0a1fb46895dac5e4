import unicodedata

from pyspark.sql import functions as F

from wordmill.operators.tagging import (
    noun_tokens,
    page_token_arrays,
    tag_pages,
    with_token_index,
)

LEX = [  # made up for the test: morph, tag, frequency
    ("사과", "NNG", 10),
    ("사", "NNG", 3),
    ("는", "JX", 100),
    ("를", "JKO", 100),
    ("먹", "VV", 5),
    ("었다", "EF", 5),
    ("AI", "SL", 4),
    ("AI", "NNP", 9),
    (" 서울 ", "NNP", 7),
    ("시", "NNB", 2),
]


def _tokens(spark, texts, user=None):
    pages = spark.createDataFrame(list(enumerate(texts, start=1)), "crawl_no long, page_text string")
    lex = spark.createDataFrame(LEX, "morph string, pos string, freq long")
    ud = spark.createDataFrame(user, "term string, pos string") if user is not None else None
    toks = with_token_index(tag_pages(pages, lex, ud))
    return [
        (r.crawl_no, r.idx, r.morph, r.pos, r.begin, r.end)
        for r in toks.orderBy("crawl_no", "idx").collect()
    ]


def test_longest_prefix_then_rest(spark):
    got = _tokens(spark, ["사과를 먹었다"])
    assert got == [
        (1, 0, "사과", "NNG", 0, 2),
        (1, 1, "를", "JKO", 2, 3),
        (1, 2, "먹", "VV", 4, 5),
        (1, 3, "었다", "EF", 5, 7),
    ]


def test_unknown_words_tags_and_offsets(spark):
    # full-width letters normalise (NFKC) to AI; the tag with more frequency wins;
    # the trimmed lexicon entry matches; punctuation separates words
    got = _tokens(spark, ["ＡＩ는, 서울시 zz"])
    assert got == [
        (1, 0, "AI", "NNP", 0, 2),
        (1, 1, "는", "JX", 2, 3),
        (1, 2, "서울", "NNP", 5, 7),
        (1, 3, "시", "NNB", 7, 8),
        (1, 4, "zz", "NA", 9, 11),
    ]


def test_rest_unknown_and_decomposed_text(spark):
    decomposed = unicodedata.normalize("NFD", "사과요")
    got = _tokens(spark, [decomposed, None, ""])
    assert got == [(1, 0, "사과", "NNG", 0, 2), (1, 1, "요", "NA", 2, 3)]


def test_user_dictionary_priority_and_phrases(spark):
    user = [
        ("사과주스", "NNG"),  # longer user prefix wins
        ("사", "NNP"),  # user tag replaces the lexicon tag
        ("서울 시청", "NNP"),
        ("시청 앞", "NNG"),  # overlaps the phrase before it
        (" 먹 \t", "NNG"),  # padded
    ]
    got = _tokens(spark, ["사과주스를 서울 시청 앞 사", "시청 앞 서울"], user)
    assert got == [
        (1, 0, "사과주스", "NNG", 0, 4),
        (1, 1, "를", "JKO", 4, 5),
        (1, 2, "서울 시청", "NNP", 6, 11),
        (1, 3, "앞", "NA", 12, 13),
        (1, 4, "사", "NNP", 14, 15),
        (2, 0, "시청 앞", "NNG", 0, 4),
        (2, 1, "서울", "NNP", 5, 7),
    ]


def test_page_arrays_keep_empty_pages(spark):
    pages = spark.createDataFrame([(1, "사과를 사과"), (2, None), (3, "는")], "crawl_no long, page_text string")
    lex = spark.createDataFrame(LEX, "morph string, pos string, freq long")
    nouns = noun_tokens(tag_pages(pages, lex))
    arrays = page_token_arrays(pages.select("crawl_no"), nouns, F.col("morph"))
    got = {r.crawl_no: r["values"] for r in arrays.collect()}
    assert got == {1: ["사과", "사과"], 2: [], 3: []}


def test_concatenated_tokens_rebuild_words(spark, odd):
    from wordmill.sources.tables import read_table

    pages = read_table(spark, odd, "crawl_pages").limit(40)
    toks = tag_pages(pages, read_table(spark, odd, "morph_lexicon"))
    words = toks.groupBy("crawl_no", "wpos").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("sub", "morph"))), lambda x: x["morph"]), "").alias("w"),
        F.min("begin").alias("b"),
        F.max("end").alias("e"),
    )
    assert words.where(F.char_length("w") != F.col("e") - F.col("b")).count() == 0
