"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

CRAWL_SCHEMA = T.StructType(
    [
        T.StructField("crawl_no", T.LongType(), False),
        T.StructField("url", T.StringType()),
        T.StructField("anchor_text", T.StringType()),
        T.StructField("anchor_img", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("seed_no", T.LongType(), False),
        T.StructField("page_date", T.StringType()),
        T.StructField("reg_date", T.TimestampType()),
        T.StructField("upd_date", T.TimestampType()),
        T.StructField("page_text", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("parsed_page_date", T.TimestampType()),
    ]
)

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType(), False),
        T.StructField("measurement", T.StringType(), False),
        T.StructField("seed_id", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("field", T.StringType(), False),
        T.StructField("value", T.LongType(), False),
    ]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("rated_at", T.LongType(), False),
    ]
)

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("morph", T.StringType(), False),
        T.StructField("pos", T.StringType(), False),
        T.StructField("freq", T.LongType(), False),
    ]
)

USER_DICTIONARY_SCHEMA = T.StructType(
    [T.StructField("term", T.StringType(), False), T.StructField("pos", T.StringType(), False)]
)

WORD_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType(), False),
        T.StructField("vector", T.ArrayType(T.FloatType()), False),
    ]
)

TOPIC_WORDS_SCHEMA = T.StructType([T.StructField("topic", T.StringType(), False)])

TABLE_SCHEMAS = {
    "crawl_pages": CRAWL_SCHEMA,
    "term_points": POINTS_SCHEMA,
    "movie_ratings": RATINGS_SCHEMA,
    "morph_lexicon": LEXICON_SCHEMA,
    "user_dictionary": USER_DICTIONARY_SCHEMA,
    "word_vectors": WORD_VECTORS_SCHEMA,
    "topic_words": TOPIC_WORDS_SCHEMA,
}

CRAWL_COLUMNS = [f.name for f in CRAWL_SCHEMA.fields]
POINT_COLUMNS = [f.name for f in POINTS_SCHEMA.fields]
SERIES_KEYS = ["measurement", "field", "seed_id", "term"]
