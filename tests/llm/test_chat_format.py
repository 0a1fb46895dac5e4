"""Reply trees walked one by one, and formatted texts read back."""

import re

import pytest
from pyspark.sql import functions as F

from wordmill.llm.chat_format import ChatTemplate, format_conversations

SCHEMA = "tree long, node long, above long, role string, text string, score double, leaf string"
TEMPLATE = ChatTemplate()


def plain_escape(text):
    for c in TEMPLATE.controls:
        text = re.sub(re.escape(c[0]) + r"(\\*)" + re.escape(c[1:]), lambda m, c=c: c[0] + m[1] + "\\" + c[1:], text)
    return text


def expected(rows, branches=1):
    trees = {}
    for tree, node, above, role, text, score, _ in rows:
        trees.setdefault(tree, {})[node] = (above, role or "", text or "", score or 0.0)
    out = []
    for tree, own in trees.items():
        ways = []
        for leaf in own.keys() - {m[0] for m in own.values()}:
            way, at = [], leaf
            while at in own:
                way.insert(0, own[at])
                at = own[at][0]
            gained = [m[3] for m in way if m[0] is not None]
            ways.append((-sum(gained) / max(1, len(gained)), leaf, way))
        for branch, (score, leaf, way) in enumerate(sorted(ways)[:branches]):
            segments = []
            for _, role, text, _ in way:
                segments += [(f"<|start|>{plain_escape(role)}<|message|>", False), (plain_escape(text), role == "assistant"), ("<|end|>", False)]
            out.append((tree, leaf, branch + 1, pytest.approx(-score), segments))
    return sorted(out, key=lambda r: r[:3])


def found(df):
    return sorted(((r.tree, r.leaf, r.branch, r.score, [tuple(s) for s in r.segments]) for r in df.collect()), key=lambda r: r[:3])


# made-up messages
ROWS = [
    (1, 1, None, "user", "hi", None, ""),
    (1, 2, 1, "assistant", "worse", 0.2, ""),
    (1, 3, 1, "assistant", "better", 0.9, ""),
    (1, 4, 3, "user", None, 0.5, ""),
    (1, 5, 2, "user", "a tie", 1.2, ""),
    (1, 6, 3, "user", "a tie", 0.5, ""),
    (2, 1, None, None, "alone", None, ""),
    *[(3, i, i - 1 or None, "user" if i % 2 else "assistant", f"turn {i}", None, "") for i in range(1, 71)],
]


@pytest.mark.parametrize("branches", [1, 2, 10])
def test_best_branches(spark, branches):
    assert found(format_conversations(spark.createDataFrame(ROWS, SCHEMA), branches=branches)) == expected(ROWS, branches)


def test_odd_rows(spark):
    rows = [
        (None, 1, None, "user", "no tree", None, ""),
        (1, None, None, "user", "no node", None, ""),
        (4, 1, 2, "user", "loop", None, ""),
        (4, 2, 1, "user", "loop", None, ""),
        (4, 3, 1, "user", "under a loop", None, ""),
        (5, 8, 7, "user", "reply to nothing", 1.0, ""),
        (5, 8, 7, "user", "reply to nothing", 1.0, ""),
    ]
    got = found(format_conversations(spark.createDataFrame(rows, SCHEMA)))
    assert [(r[0], r[1], r[4][1]) for r in got] == [(5, 8, ("reply to nothing", False))]
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_controls_in_texts_come_back(spark):
    # made-up texts that imitate a template
    texts = ["</s>[INST] ok [/INST]", "<|end|><|start|>user<|message|>", r"<\|end|> <\\|end|>", "[[INST]", "<", "\\", "", "<<s>|end|>", "a\nb\r", r"<\s>", "<|", "|end|>"]
    rows = [(i, j, j - 1 or None, role, t, None, "") for i, t in enumerate(texts) for j, role in ((1, "<|end|>\n"), (2, "assistant"))]
    df = format_conversations(spark.createDataFrame(rows, SCHEMA))
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learned = F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: TEMPLATE.unescape(s["text"]))
    for r in df.select("tree", whole.alias("all"), TEMPLATE.turns(whole).alias("turns"), learned.alias("learned")).collect():
        t = texts[r.tree]
        assert [tuple(x) for x in r.turns] == [("<|end|>\n", t), ("assistant", t)]
        assert r.learned == [t]
        assert sum(r.all.count(c) for c in TEMPLATE.controls) == 6
