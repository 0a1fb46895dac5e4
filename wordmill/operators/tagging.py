"""Dictionary tagging of page text.

Each page's NFKC-normalised text is split into words (maximal runs of
letters and digits).  A word is tagged by the longest dictionary morph that
is a prefix of it; the rest of the word, if any, becomes a second token
tagged by exact lookup or ``NA``.  With a user dictionary, user entries win
over lexicon entries, and multi-word user phrases are matched greedily left
to right over whole words.

Plan shape, chosen for very large crawls:

* word finding is one Arrow-batched UDF per page (Spark SQL has no NFKC),
  run once: small inputs are first spread over all task slots, and the
  occurrence table is checkpointed because several branches read it;
* prefix matching runs on the *distinct* words only, so the shuffle is
  vocabulary-sized and partially aggregated before it; the dictionary side
  is small and is broadcast by the planner when its size allows;
* occurrences meet their word tags in one equi-join on ``word``, always by
  shuffle (see :func:`shuffled_side`); adaptive execution splits hot words;
* phrase candidates are joined as word n-grams, and only pages with a match
  are regrouped to apply the left-to-right rule;
* token positions (``idx``) need a per-page order, so only operators that
  expose positions pay for the per-page window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordmill.functions.text import squeeze_space, trim_space, word_spans
from wordmill.operators.parallel import shuffled_side, splittable, spread
from wordmill.session import ensure_checkpoint_dir

NOUN_TAGS = ("NNG", "NNP")
UNKNOWN_TAG = "NA"


def lexicon_dictionary(lexicon: DataFrame) -> DataFrame:
    """``(morph, pos)``: trimmed morphs, each with the tag of largest summed freq.

    Ties go to the smaller tag string.  Empty morphs are dropped.
    """
    lex = lexicon.select(trim_space(F.col("morph")).alias("morph"), "pos", "freq").where(
        F.col("morph") != ""
    )
    per_tag = lex.groupBy("morph", "pos").agg(F.sum("freq").alias("f"))
    return per_tag.groupBy("morph").agg(
        F.min_by("pos", F.struct((-F.col("f")).alias("nf"), F.col("pos"))).alias("pos")
    )


def user_terms(user_dictionary: DataFrame) -> DataFrame:
    """``(term, pos, n_words)``: trimmed user terms, one tag each (the smaller)."""
    terms = user_dictionary.select(squeeze_space(F.col("term")).alias("term"), "pos").where(
        F.col("term") != ""
    )
    return (
        terms.groupBy("term")
        .agg(F.min("pos").alias("pos"))
        .withColumn("n_words", F.size(F.split("term", " ")))
    )


def tagging_dictionary(lexicon: DataFrame, user_dictionary: DataFrame | None = None) -> DataFrame:
    """``(morph, pos, user)``: the lexicon, with single-word user terms on top."""
    lex = lexicon_dictionary(lexicon)
    if user_dictionary is None:
        return lex.withColumn("user", F.lit(False))
    single = (
        user_terms(user_dictionary)
        .where(F.col("n_words") == 1)
        .select(F.col("term").alias("morph"), F.col("pos").alias("user_pos"))
    )
    return lex.join(single, "morph", "full_outer").select(
        "morph",
        F.coalesce("user_pos", "pos").alias("pos"),
        F.col("user_pos").isNotNull().alias("user"),
    )


def word_tags(words: DataFrame, dictionary: DataFrame, max_morph_len: int) -> DataFrame:
    """Tag distinct words: ``(word, head_len, head_pos, rest, rest_pos)``.

    ``head_len`` is the length of the chosen prefix (the whole word when no
    prefix matches, then tagged NA).  Only prefixes up to the longest morph
    are generated, which loses no match.
    """
    dict_prefix = dictionary.select(F.col("morph").alias("prefix"), "pos", "user")
    length = F.char_length("word")
    if max_morph_len > 0:
        prefixes = words.select(
            "word",
            F.explode(F.sequence(F.lit(1), F.least(length, F.lit(max_morph_len)))).alias("k"),
        ).withColumn("prefix", F.expr("substring(word, 1, k)"))
        best = (
            prefixes.join(dict_prefix, "prefix")
            .groupBy("word")
            .agg(F.max_by(F.struct("k", "pos"), F.struct("user", "k")).alias("b"))
        )
        tagged = words.join(shuffled_side(best), "word", "left")
        head_len = F.coalesce(F.col("b.k"), length)
        head_pos = F.coalesce(F.col("b.pos"), F.lit(UNKNOWN_TAG))
    else:
        tagged = words
        head_len = length
        head_pos = F.lit(UNKNOWN_TAG)
    tagged = tagged.select(
        "word",
        head_len.alias("head_len"),
        head_pos.alias("head_pos"),
        F.when(head_len < length, F.expr("substring(word, head_len + 1)")).alias("rest"),
    )
    exact = dictionary.select(F.col("morph").alias("rest"), F.col("pos").alias("rest_pos"))
    return tagged.join(exact, "rest", "left").select(
        "word",
        "head_len",
        "head_pos",
        "rest",
        F.when(F.col("rest").isNotNull(), F.coalesce("rest_pos", F.lit(UNKNOWN_TAG))).alias(
            "rest_pos"
        ),
    )


def _max_len(dictionary: DataFrame) -> int:
    row = dictionary.agg(F.max(F.char_length("morph")).alias("m")).first()
    return int(row["m"] or 0)


def word_occurrences(
    pages: DataFrame, text_col: str, keys: list[str], gram_sizes: tuple[int, ...] = ()
) -> DataFrame:
    """``(key, wpos, word, begin, end[, g<n>, e<n>])``: one row per word of each page.

    ``g<n>`` is the n words starting here joined by a space and ``e<n>`` the
    end offset of the n-th of them (null near the end of the page).
    """
    pages = spread(pages)
    spans = pages.select(*keys, word_spans(F.col(text_col)).alias("w"))
    if gram_sizes:
        # n-grams from shifted copies of the word array: linear in page length
        words, ends = F.col("w.word"), F.col("w.end")
        cols = [F.col("w")]
        gram = words
        for n in range(2, max(gram_sizes) + 1):
            shifted = F.slice(words, n, F.greatest(F.size(words) - (n - 1), F.lit(0)))
            gram = F.zip_with(gram, shifted, lambda a, b: F.concat(a, F.lit(" "), b))
            if n in gram_sizes:
                cols.append(gram.alias(f"g{n}"))
                cols.append(F.slice(ends, n, F.greatest(F.size(ends) - (n - 1), F.lit(0))).alias(f"e{n}"))
        zipped = F.arrays_zip(*cols)
        fields = [F.col("z.w.word").alias("word"), F.col("z.w.begin").alias("begin"), F.col("z.w.end").alias("end")]
        for n in gram_sizes:
            fields += [F.col(f"z.g{n}").alias(f"g{n}"), F.col(f"z.e{n}").alias(f"e{n}")]
        return (
            spans.select(*keys, F.posexplode(zipped).alias("wpos", "z"))
            .where(F.col("z.w").isNotNull())
            .select(*keys, "wpos", *fields)
        )
    return spans.select(*keys, F.posexplode("w").alias("wpos", "s")).select(*keys, "wpos", "s.*")


def _phrase_spans(
    occ: DataFrame, phrases: DataFrame, keys: list[str], sizes: tuple[int, ...]
) -> DataFrame:
    """Accepted phrases ``(key, wpos, n, morph, pos, begin, end)`` by the left-to-right rule."""
    matches = None
    for n in sizes:
        side = phrases.where(F.col("n_words") == n).select(
            F.col("term").alias(f"g{n}"), F.col("pos").alias("ppos")
        )
        m = occ.where(F.col(f"g{n}").isNotNull()).join(side, f"g{n}").select(
            *keys,
            "wpos",
            F.lit(n).alias("n"),
            F.col(f"g{n}").alias("morph"),
            "ppos",
            "begin",
            F.col(f"e{n}").alias("end"),
        )
        matches = m if matches is None else matches.unionByName(m)
    cand = F.struct("wpos", "n", "morph", "ppos", "begin", "end")
    # the longest phrase at each start, then a left-to-right fold per page
    longest = matches.groupBy(*keys, "wpos").agg(F.max_by(cand, F.col("n")).alias("c"))
    per_page = longest.groupBy(*keys).agg(F.array_sort(F.collect_list("c")).alias("cs"))
    elem_type = "array<struct<wpos:int,n:int,morph:string,ppos:string,begin:int,end:int>>"
    init = F.struct(F.lit(0).alias("next"), F.array().cast(elem_type).alias("acc"))
    folded = F.aggregate(
        "cs",
        init,
        lambda s, c: F.when(
            c["wpos"] >= s["next"],
            F.struct(
                (c["wpos"] + c["n"]).alias("next"),
                F.concat(s["acc"], F.array(c)).alias("acc"),
            ),
        ).otherwise(s),
    )
    return per_page.select(*keys, F.explode(folded["acc"]).alias("p")).select(
        *keys,
        "p.wpos",
        "p.n",
        "p.morph",
        F.col("p.ppos").alias("pos"),
        "p.begin",
        "p.end",
    )


def tag_pages(
    pages: DataFrame,
    lexicon: DataFrame,
    user_dictionary: DataFrame | None = None,
    text_col: str = "page_text",
    key: str = "crawl_no",
    carry: tuple[str, ...] = (),
    materialize: bool = True,
) -> DataFrame:
    """Token rows ``(key, *carry, wpos, sub, morph, pos, begin, end)``, without ``idx``.

    ``(wpos, sub)`` orders a page's tokens; use :func:`with_token_index`
    for consecutive positions.  Pages with null or empty text give no rows.
    ``carry`` names page columns passed through to every token.

    With ``materialize`` the word occurrences are checkpointed once to the
    shared checkpoint folder: several branches of the plan read them, and
    re-running the normalisation UDF for each would cost more than one write.
    """
    keys = [key, *carry]
    dictionary = tagging_dictionary(lexicon, user_dictionary)
    max_len = _max_len(dictionary)
    sizes: tuple[int, ...] = ()
    phrases = None
    if user_dictionary is not None:
        phrases = user_terms(user_dictionary).where(F.col("n_words") > 1)
        sizes = tuple(sorted(r["n_words"] for r in phrases.select("n_words").distinct().collect()))
    occ = word_occurrences(pages.select(*keys, text_col), text_col, keys, sizes)
    if materialize:
        ensure_checkpoint_dir(pages.sparkSession)
        occ = occ.checkpoint(eager=True)
    phrase_tokens = None
    if sizes:
        spans = _phrase_spans(occ, phrases, keys, sizes)
        if materialize:
            # two branches read the accepted phrases: find them once
            spans = spans.checkpoint(eager=True)
        covered = spans.select(
            *keys, F.explode(F.sequence("wpos", F.col("wpos") + F.col("n") - 1)).alias("wpos")
        )
        occ = occ.join(shuffled_side(covered), [*keys, "wpos"], "left_anti")
        phrase_tokens = spans.select(
            *keys, "wpos", F.lit(0).alias("sub"), "morph", "pos", "begin", "end"
        )
    occ = occ.select(*keys, "wpos", "word", "begin", "end")
    tags = word_tags(occ.select("word").distinct(), dictionary, max_len)
    t = occ.join(shuffled_side(splittable(tags)), "word")
    cut = F.col("begin") + F.col("head_len")
    head = F.struct(
        F.lit(0).alias("sub"),
        F.expr("substring(word, 1, head_len)").alias("morph"),
        F.col("head_pos").alias("pos"),
        F.col("begin").alias("begin"),
        cut.alias("end"),
    )
    rest = F.struct(
        F.lit(1).alias("sub"),
        F.col("rest").alias("morph"),
        F.col("rest_pos").alias("pos"),
        cut.alias("begin"),
        F.col("end").alias("end"),
    )
    toks = F.when(F.col("rest").isNull(), F.array(head)).otherwise(F.array(head, rest))
    word_tokens = t.select(*keys, "wpos", F.inline(toks))
    if phrase_tokens is not None:
        word_tokens = word_tokens.unionByName(phrase_tokens)
    return word_tokens


def with_token_index(tokens: DataFrame, key: str = "crawl_no") -> DataFrame:
    """Add ``idx``, the 0-based token position within its page."""
    w = F.row_number().over(Window.partitionBy(key).orderBy("wpos", "sub"))
    return tokens.withColumn("idx", (w - 1).cast("int"))


def page_token_arrays(
    page_keys: DataFrame, tokens: DataFrame, value: Column, keys: tuple[str, ...] = ("crawl_no",)
) -> DataFrame:
    """``(*keys, values)``: per page, ``value`` of its tokens in text order.

    Every row of ``page_keys`` gets a row; pages without tokens get ``[]``.
    One shuffle by page key; no join.
    """
    entries = tokens.select(*keys, F.struct("wpos", "sub", value.alias("v")).alias("e"))
    etype = entries.schema["e"].dataType.simpleString()
    empty = page_keys.select(*keys, F.lit(None).cast(etype).alias("e"))
    grouped = entries.unionByName(empty).groupBy(*keys).agg(F.collect_list("e").alias("es"))
    return grouped.select(*keys, F.transform(F.array_sort("es"), lambda e: e["v"]).alias("values"))


def noun_tokens(tokens: DataFrame, tags: tuple[str, ...] = NOUN_TAGS) -> DataFrame:
    return tokens.where(F.col("pos").isin(*tags))
