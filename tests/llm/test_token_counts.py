import os

import tiktoken
from pyspark.sql import functions as F

from wordmill.llm import token_counts as t

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_sums_equal_truncating_every_document(spark):
    lengths = [0, 0, 3, 3, 7, 5000, 9000, 9000, 12345, None]
    table = spark.createDataFrame([(n,) for n in lengths], "n_tokens long")
    rows = {r.n_tokens: r for r in t.context_table(t.length_histogram(table)).collect()}
    known = [n or 0 for n in lengths]
    assert set(rows) == set(known)
    for limit, r in rows.items():
        assert r.n_docs == known.count(limit) and r.docs_over == sum(n > limit for n in known)
        assert r.tokens_within == sum(n for n in known if n <= limit)
        assert r.tokens_kept == sum(min(n, limit) for n in known) == sum(known) - r.tokens_cut
        assert abs(r.share_within - sum(n <= limit for n in known) / len(known)) < 1e-12
    assert t.context_table(t.length_histogram(table.limit(0))).count() == 0


def test_lengths_decode_to_the_text(spark, docs):
    texts = ["Hello, world 123\n\n", None, "", "ñandú 한국어", "x" * 20000, "<|endoftext|>"]
    coded = docs(list(enumerate(texts))).select("doc_id", t.encoded_length(F.col("text"), spark, RANKS).alias("n")).collect()
    with open(RANKS, "rb") as file:
        ranks = {t.base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    coder = tiktoken.Encoding("test", pat_str=t.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in coded:
        tokens = coder.encode_ordinary(texts[r.doc_id] or "")
        assert coder.decode(tokens) == (texts[r.doc_id] or "") and len(tokens) == r.n


def test_long_runs_of_blanks():
    with open(RANKS, "rb") as file:
        ranks = {t.base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    coder = tiktoken.Encoding("test", pat_str=t.SPLIT, mergeable_ranks=ranks, special_tokens={})
    n = 2_000_000
    assert t.count_tokens(coder, " " * n) == len(coder._encode_single_piece(" " * n))
    assert t.count_tokens(coder, "a" + " " * n + "b") == len(coder._encode_single_piece(" " * (n - 1))) + 2
    # cut or not, the pieces are the same
    for blanks in (" " * 12_000, "\n" * 11_999 + " ", "\u3000 \t" * 4_000, "\r\n" * 6_000):
        for text in (blanks, "a" + blanks, blanks + "b", f"x {blanks}é{blanks}1{blanks}"):
            assert t.count_tokens(coder, text) == len(coder.encode_ordinary(text))


def test_registered_table(spark, data_folder):
    with open(RANKS, "rb") as file:
        ranks = {t.base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    coder = tiktoken.Encoding("test", pat_str=t.SPLIT, mergeable_ranks=ranks, special_tokens={})
    known = [len(coder.encode_ordinary(r.text or "")) for r in spark.read.parquet(f"{data_folder}/documents.parquet").collect()]
    rows = t.context_budget(spark, data_folder).collect()
    assert {r.n_tokens for r in rows} == set(known)
    for r in rows[::7]:
        assert r.n_docs == known.count(r.n_tokens) and r.tokens_kept == sum(min(n, r.n_tokens) for n in known)
