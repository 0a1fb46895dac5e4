"""Finding benchmark items in training documents.

Test items form a small inverted index with BM25 impacts, sent to every
task.  Every passage of every document is a query against it, and all items
above a share of their own best score are retrieved, by block-max WAND in
batches: items lie in blocks, a posting holds a term's highest impact in a
block, and only the heaviest terms of each block are looked up at first.
Where these, with all the light terms granted, cannot reach the block's
threshold, no item of the block can, and it is skipped; the few blocks left
are scored exactly.

A retrieved item counts as leaked once the words of both its parts, question
and answer, are found in the passage in their order, as shingles.  Short items
say too little for that: they count only where question and answer follow
each other word for word, and are looked up as whole sequences.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.llm.common import documents
from wordmill.sources.tables import read_table

#: Text of test items in one index; larger benchmarks are searched in several indexes, one after the other.
INDEX_BYTES = 16 << 20
#: Shorter items must be found as one exact sequence of words.
LEAST_WORDS = 8
#: Share of its own best score from which an item is retrieved.
SCORE_SHARE = 0.6
#: Words per shingle, and the share of a part's shingles that must be found.
SHINGLE, OVERLAP = 5, 0.8
#: Share of an item's threshold that its lightest terms may make up; these are not looked up at first.
LIGHT_SHARE = 0.7
#: Items per block of the index.
BLOCK_ITEMS = 2
#: BM25 saturation and length normalisation.
K1, B = 1.2, 0.75
#: Words looked up at once in a task.
BATCH_WORDS = 1 << 17

_PLAIN = bytes(ord(" ") if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128 else c + 32 * (65 <= c <= 90) for c in range(256))

MATCH = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("question_overlap", T.DoubleType()),
        T.StructField("answer_overlap", T.DoubleType()),
    ]
)


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's last sentence is its answer, what stands before it the question; of a single sentence, the last third."""
    cuts = [m.end() for m in re.finditer(r"[.?!:]\s+|\n", text.rstrip())]
    for cut in reversed(cuts):
        question, answer = plain_words(text[:cut]), plain_words(text[cut:])
        if question and len(answer) >= 3:
            return question, answer
    words = plain_words(text)
    cut = max(1, len(words) * 2 // 3)
    return words[:cut], words[cut:]


def shingle_overlap(part: list[bytes], passage: set[tuple], n: int) -> float:
    own = [tuple(part[i : i + n]) for i in range(len(part) - n + 1)]
    return sum(s in passage for s in own) / len(own) if own else 1.0


@dataclass
class _Index:
    """Items of similar length; ``stride`` is at least the length of the longest."""

    stride: int
    ids: list[int]
    parts: list[tuple[list[bytes], list[bytes]]]
    impacts: list[dict[bytes, float]]
    needs: list[float]
    heavy: dict[bytes, int]
    starts: np.ndarray
    blocks: np.ndarray
    highest: np.ndarray
    block_needs: np.ndarray


@dataclass
class _ShortItems:
    """Items of few words: (item_id, score) by word sequence, and the sorted sums of the words' codes by length."""

    items: dict[tuple[bytes, ...], list[tuple[int, float]]]
    codes: dict[bytes, int]
    sums: dict[int, np.ndarray]


#: Weight of a word's code by its place in a sequence, modulo 2**64.
_PLACES = [np.uint64(pow(0x9E3779B97F4A7C15, i, 1 << 64)) for i in range(LEAST_WORDS)]


def _sums(codes: np.ndarray, n: int) -> np.ndarray:
    """One number for every sequence of ``n`` words."""
    return sum(codes[i : len(codes) - n + 1 + i] * _PLACES[i] for i in range(n))


def _short_items(members: list, idf: dict[bytes, float], mean: float) -> _ShortItems:
    items, sums = defaultdict(list), defaultdict(list)
    codes = {x: i for i, x in enumerate(sorted({x for *_, w in members for x in w}), 1)}
    for i, _, words in members:
        items[tuple(words)].append((i, sum(_impacts(words, idf, mean).values())))
    for words in items:
        sums[len(words)].append(_sums(np.array([codes[x] for x in words], dtype=np.uint64), len(words))[0])
    return _ShortItems(dict(items), codes, {n: np.unique(np.array(x, dtype=np.uint64)) for n, x in sums.items()})


def _exact_items(short: _ShortItems, words: list[bytes]) -> Iterator[tuple[int, float]]:
    """(item_id, score) of every short item that stands in ``words``."""
    codes = np.fromiter(map(short.codes.get, words, repeat(0)), np.uint64, len(words))
    for n, wanted in short.sums.items():
        if n <= len(words):
            own = _sums(codes, n)
            near = np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)
            for at in np.flatnonzero(wanted[near] == own).tolist():
                yield from short.items.get(tuple(words[at : at + n]), ())


def _impacts(words: list[bytes], idf: dict[bytes, float], mean: float) -> dict[bytes, float]:
    norm = K1 * (1 - B + B * len(words) / mean)
    return {x: idf[x] * f * (K1 + 1) / (f + norm) for x, f in Counter(words).items()}


def build_index(items: list[tuple[int, str]], score_share: float = SCORE_SHARE) -> list[_Index | _ShortItems]:
    """Indexes of (item_id, text) rows, one per length class, and one of all items under ``LEAST_WORDS`` words.

    A single word is no question with an answer and is left out.
    """
    known = [(i, t, w) for i, t in items if i is not None and len(w := plain_words(t)) >= 2]
    n, mean = len(known), sum(len(w) for *_, w in known) / max(len(known), 1)
    frequency = Counter(x for *_, w in known for x in set(w))
    idf = {x: math.log(1 + (n - f + 0.5) / (f + 0.5)) for x, f in frequency.items()}
    classes = defaultdict(list)
    short = [item for item in known if len(item[2]) < LEAST_WORDS]
    for item in known:
        if len(item[2]) >= LEAST_WORDS:
            classes[max(6, math.ceil(math.log2(len(item[2]))))].append(item)
    indexes = [_index(members, 2**size, idf, mean, score_share) for size, members in sorted(classes.items())]
    return indexes + ([_short_items(short, idf, mean)] if short else [])


def _index(members: list, stride: int, idf: dict[bytes, float], mean: float, score_share: float) -> _Index:
    members = sorted(members, key=lambda m: (sorted(m[2], key=idf.get)[-1], m[0]))
    impacts = [_impacts(w, idf, mean) for *_, w in members]
    needs = [score_share * sum(x.values()) for x in impacts]
    postings, block_needs = defaultdict(dict), []
    for block, at in enumerate(range(0, len(members), BLOCK_ITEMS)):
        least = math.inf
        for own, need in zip(impacts[at : at + BLOCK_ITEMS], needs[at : at + BLOCK_ITEMS], strict=True):
            light = 0.0
            for word, impact in sorted(own.items(), key=lambda x: x[1]):
                if light + impact <= LIGHT_SHARE * need:  # never looked up at first: granted to every passage
                    light += impact
                else:
                    postings[word][block] = max(impact, postings[word].get(block, 0.0))
            least = min(least, need - light)
        block_needs.append(least)
    heavy = {word: i for i, word in enumerate(postings)}
    return _Index(
        stride, [i for i, *_ in members], [question_and_answer(t) for _, t, _ in members], impacts, needs, heavy,
        np.cumsum([0, *map(len, postings.values())]),
        np.array([b for p in postings.values() for b in p], dtype=np.int64),
        np.array([x for p in postings.values() for x in p.values()]),
        np.array(block_needs),
    )


def _candidates(index: _Index, docs: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
    """(document, stretch of ``stride`` words, block of items) that may reach the block's threshold with its neighbours."""
    stretches = np.cumsum([0, *(len(w) // index.stride + 3 for w in docs)])  # two empty ones keep documents apart
    at, terms = [], []
    for start, words in zip(stretches.tolist(), docs, strict=False):
        found = np.fromiter(map(index.heavy.get, words, repeat(-1)), np.int64, len(words))
        hit = np.flatnonzero(found >= 0)
        at.append(hit // index.stride + start)
        terms.append(found[hit])
    at, terms = np.concatenate(at), np.concatenate(terms)
    sizes = index.starts[terms + 1] - index.starts[terms]
    posting = np.arange(sizes.sum()) + np.repeat(index.starts[terms] - np.cumsum(sizes) + sizes, sizes)
    n = len(index.block_needs)
    keys, where = np.unique(np.repeat(at, sizes) * n + index.blocks[posting], return_inverse=True)
    sums = np.bincount(where, weights=index.highest[posting], minlength=len(keys))
    bound = sums.copy()
    for side in (-n, n):
        near = np.searchsorted(keys, keys + side)
        near[near == len(keys)] = 0
        bound += np.where(keys[near] == keys + side, sums[near], 0) if len(keys) else 0
    for key in keys[bound >= index.block_needs[keys % n] - 1e-9].tolist():
        doc = int(np.searchsorted(stretches, key // n, side="right")) - 1
        yield doc, key // n - int(stretches[doc]), key % n


def find_items(indexes: list[_Index | _ShortItems], texts: list[str | None], overlap: float = OVERLAP) -> list[list[tuple]]:
    """For each text the leaked items as (item_id, score, question_overlap, answer_overlap), by item_id."""
    docs = [plain_words(t) for t in texts]
    best: list[dict] = [{} for _ in docs]
    for index in indexes:
        if isinstance(index, _ShortItems):
            for own, words in zip(best, docs, strict=True):
                for i, score in _exact_items(index, words):
                    own[i] = max((i, score, 1.0, 1.0), own.get(i, (i, score, 1.0, 1.0)))
            continue
        for doc, stretch, block in _candidates(index, docs):
            passage = docs[doc][max(0, stretch - 1) * index.stride : (stretch + 2) * index.stride]
            words, shingles = set(passage), {}
            for i in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(index.ids))):
                score = sum(x for word, x in index.impacts[i].items() if word in words)
                if score < index.needs[i]:
                    continue
                shares = []
                for part in index.parts[i]:
                    k = min(SHINGLE, len(part))
                    if k not in shingles:
                        shingles[k] = set(zip(*(passage[j:] for j in range(k)), strict=False))
                    shares.append(shingle_overlap(part, shingles[k], k))
                if min(shares) >= overlap:
                    found = (index.ids[i], score, *shares)
                    best[doc][found[0]] = max(found, best[doc].get(found[0], found))
    return [[x[i] for i in sorted(x)] for x in best]


def leaked_items(text: Column, indexes: list[_Index | _ShortItems], spark: SparkSession) -> Column:
    """The items leaked into each whole text, an array of ``MATCH``; empty for null and empty texts."""
    shared = spark.sparkContext.broadcast(indexes)

    @F.pandas_udf(T.ArrayType(MATCH))
    def found(texts: pd.Series) -> pd.Series:
        rows, part, size = [], [], 0
        for text in texts:
            part.append(text)
            size += len(text or "") // 6
            if size >= BATCH_WORDS:
                rows += find_items(shared.value, part)
                part, size = [], 0
        rows += find_items(shared.value, part) if part else []
        return pd.Series([[dict(zip(MATCH.names, x, strict=True)) for x in r] for r in rows], dtype=object)

    return found.asNondeterministic()(text)


def benchmark_indexes(benchmark: DataFrame, index_bytes: int = INDEX_BYTES) -> Iterator[list[_Index | _ShortItems]]:
    """Indexes over (item_id, text), each holding about ``index_bytes`` of text at most."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / index_bytes)
    for k in range(parts):
        mine = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == k)
        yield build_index([(r.item_id, r.text) for r in mine.select(F.col("item_id").cast("long"), "text").distinct().collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, item_id, score, question_overlap, answer_overlap), one per document row and leaked item.

    Items that share an id are told apart by text, and the best one is
    returned.  Items without id and items of less than two words are not searched; an
    empty table on either side gives an empty result.
    """
    out = docs.sparkSession.createDataFrame([], T.StructType([docs.schema[doc_id], *MATCH.fields]))
    for indexes in benchmark_indexes(benchmark):
        found = docs.select(doc_id, F.explode(leaked_items(F.col(text), indexes, docs.sparkSession)).alias("_m"))
        out = out.union(found.select(doc_id, "_m.*"))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a test item, whether it has an id or not."""
    columns = docs.columns
    for indexes in benchmark_indexes(benchmark.select(F.lit(0).alias("item_id"), "text")):
        docs = docs.withColumn("_leaks", F.size(leaked_items(F.col(text), indexes, docs.sparkSession))).filter("_leaks = 0").select(*columns)
    return docs


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and how much of it was found."""
    return find_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
