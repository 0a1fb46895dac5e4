"""Naming the licence notices in texts by conditional compression.

The block around every mention of a licence is compressed alone and again with
each template as zstandard dictionary.  Templates are tried in the order of the
bytes they save, and the first whose words stand in the block names the notice;
comparing the words also finds its ends and lists exactly which ones differ.
"""

from __future__ import annotations

import difflib
import re
import sys
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.common import documents

_BSD_GRANT = (
    "{Redistribution and use in source and binary forms}, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided "
)
_BSD_ADVERTISING = (
    "3. All {advertising materials} mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote products} derived from this "
    "software without specific prior written permission."
)
_MIT_GRANT = (
    "{Permission is hereby granted}, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to {%s the Software} without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is {furnished to do so, %s"
)
_GPL_GRANT = "This program is free software: you can redistribute it and/or modify it under the terms of "

#: Names in short notices, and what stands for them in the result.  Names without a version are unknown variants.
_NAMES = [
    *[(f"Apache-{v}", f"Apache {n}") for v in ("1.0", "1.1", "2.0") for n in (f"License, Version {v}", f"Software License, Version {v}", f"{v} License")],
    ("MIT", "MIT License"), ("MIT-0", "MIT No Attribution License"), ("MIT-0", "MIT-0 License"), ("ISC", "ISC License"),
    *[(f"BSD-{n}-Clause", f"{name} License") for n, w in ((2, "two"), (3, "three"), (4, "four")) for name in (f"BSD {n}-Clause", f"{n}-Clause BSD", f"{w}-clause BSD")],
    *[(f"MPL-{v}", f"Mozilla Public License, version {v}") for v in ("1.0", "1.1", "2.0")],
    *[(f"EPL-{v}", f"Eclipse Public License, version {v}") for v in ("1.0", "2.0")],
    *[(f"CC-{c}-{v}", f"CC {c} {v}") for c in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for v in ("1.0", "2.0", "2.5", "3.0", "4.0")],
    ("CC0-1.0", "CC0 1.0"),
    ("Apache-unknown-variant", "Apache License"), ("Apache-unknown-variant", "Apache Software License"), ("BSD-unknown-variant", "BSD License"),
    ("MPL-unknown-variant", "Mozilla Public License"), ("EPL-unknown-variant", "Eclipse Public License"), ("CC-unknown-variant", "CC"),
]
_GNU = [
    *[(f"GPL-{v}.0", "General", v) for v in "123"], ("LGPL-2.0", "Library General", "2"), ("LGPL-2.0", "Lesser General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]
_CC = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *[(c, n + d) for c, n in (("BY-ND", "Attribution-"), ("BY-NC-ND", "Attribution-NonCommercial-")) for d in ("NoDerivatives", "NoDerivs")],
]

#: Usual wordings of notices by licence.  Words in braces decide which licence it is: they must stand in the notice exactly and together.
TEMPLATES = [
    *[(name, f"{verb} under the {{{title}}}.") for name, title in _NAMES if not title.startswith("CC") for verb in ("Licensed", "Released")],
    *[(name, f"Licensed under {{{title}}}.") for name, title in _NAMES if title.startswith("CC")],
    ("Apache-2.0", 'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", _MIT_GRANT % ("deal in", "subject to the following conditions}: The above copyright notice and this permission notice shall be included in all copies")),
    ("MIT-0", _MIT_GRANT % ("deal in", "THE SOFTWARE IS PROVIDED} AS IS")),
    ("NCSA", _MIT_GRANT % ("deal with", "subject to the following conditions}: Redistributions of source code must retain the above copyright notice")),
    ("MIT-unknown-variant", "{Permission is hereby granted}, free of charge, to any person obtaining a copy of this software and {associated documentation files}"),
    ("ISC", "{Permission to use, copy, modify}, and/or distribute this software for any purpose with or without fee is hereby granted, {provided that the above copyright notice} and this permission notice appear in all copies."),
    ("BSD-2-Clause", _BSD_GRANT + "{with the distribution. THIS SOFTWARE IS PROVIDED} BY"),
    ("BSD-3-Clause", _BSD_GRANT + "with the distribution. 3. " + _BSD_NAMES),
    ("BSD-4-Clause", _BSD_GRANT + "with the distribution. " + _BSD_ADVERTISING + "4. " + _BSD_NAMES),
    ("BSD-unknown-variant", "{Redistribution and use in source and binary forms}, with or without modification, are permitted"),
    *[(name, f"This work is licensed under the {{GNU {kind} Public License, version {v}}}.") for name, kind, v in _GNU],
    *[(name, f"{_GPL_GRANT}the {{GNU {kind} Public License}} as published by the Free Software Foundation, either {{version {v} of the License}}, or (at your option) any later version.") for name, kind, v in _GNU],
    *[(name, f"{_GPL_GRANT}the {{GNU {kind} Public License version {v}}} as published by the Free Software Foundation.") for name, kind, v in _GNU],
    *[(f"{name}-unknown-variant", f"{start}the {{GNU {kind} Public License}}") for name, kind in (("GPL", "General"), ("LGPL", "Lesser General"), ("LGPL", "Library General"), ("AGPL", "Affero General")) for start in (_GPL_GRANT, "This work is licensed under ")],
    *[("MPL-" + v, f"This Source Code Form is subject to the terms of the {{Mozilla Public License, v. {v}}}.") for v in ("1.1", "2.0")],
    *[(f"CC-{c}-{v}", f"This work is licensed under a {{Creative Commons {title} {v}}} {'International' if v == '4.0' else 'Unported'} License.") for c, title in _CC for v in ("1.0", "2.0", "2.5", "3.0", "4.0")],
    ("CC-unknown-variant", "This work is licensed under a {Creative Commons}"),
    ("all-rights-reserved", "{All rights reserved}."),
]
#: A notice holds one of these, in lower case.
CUES = ("licen", "copyright", "permission is", "permission to use", "redistribut", "free software", "rights reserved")
#: End of the names of notices whose licence is known but not its variant or version.
UNKNOWN = "-unknown-variant"
#: Share of a template's words that a notice must hold in order.
LIKENESS = 0.8

#: A number takes a "version" or "v." before it along, so that all ways to write a version are one word.
_WORD = re.compile(r"(?:\b(?:version|v)[\W_]{0,12})?\b(\d+(?:\.\d+)*)\b|v(\d+(?:\.\d+)*)\b|[^\W_]+(?:\.[^\W_]+)*", re.IGNORECASE)


class _Words:
    """Words of a text in lower case, the same with spellings levelled, and their places."""

    def __init__(self, text: str, start: int = 0, end: int = sys.maxsize):
        found = list(_WORD.finditer(text, start, end))
        self.own = [(m[1] or m[2] or m[0]).lower() for m in found]
        self.level = [w.replace("licence", "license") if w[0].isalpha() else w.removesuffix(".0") for w in self.own]
        self.places = [m.span() for m in found]


@lru_cache(maxsize=1)
def _templates() -> list[tuple[str, str, _Words, list[range]]]:
    """(licence, wording, its words, the places of its deciding words) of every template."""
    out = []
    for name, marked in TEMPLATES:
        before, deciding = 0, []
        for i, part in enumerate(re.split("[{}]", marked)):
            size = len(_Words(part).own)
            deciding += [range(before, before + size)] * (i % 2)
            before += size
        wording = re.sub("[{}]", "", marked)
        out.append((name, wording, _Words(wording), deciding))
    return out


@lru_cache(maxsize=1024)
def _coder(wording: str | None) -> zstandard.ZstdCompressor:
    if wording is None:
        return zstandard.ZstdCompressor(level=19, write_content_size=False)
    known = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_dict_id=False)


def _saved(block: str, wording: str) -> tuple[int, int]:
    """Bytes that a template saves on a block without comment marks, and the compressed size without it."""
    data = " ".join(re.split(r"[\s*#/;]+", block)).encode("utf-8", "replace")
    alone = len(_coder(None).compress(data))
    return alone - len(_coder(wording).compress(data)), alone


def _reach(words: _Words) -> int:
    """How many words from a cue a notice that follows a template may begin or end."""
    return len(words.own) * 5 // 4 + 2


def _aligned(words: _Words, deciding: list[range], text: _Words, cue: int) -> tuple[int, int, str] | None:
    """(first word, end, differing words) of the notice around the word ``cue`` that follows a template, or None."""
    reach = _reach(words)
    low = max(0, cue - reach)
    parts = difflib.SequenceMatcher(None, words.level, text.level[low : cue + reach], autojunk=False)
    same = [(m.a, m.b + low, m.size) for m in parts.get_matching_blocks() if m.size]
    # single words far from the rest are chance
    while len(same) > 1 and (same[1][1] - same[0][1]) - (same[1][0] - same[0][0]) > same[0][2]:
        del same[0]
    while len(same) > 1 and (same[-1][1] - same[-2][1]) - (same[-1][0] - same[-2][0]) > same[-1][2]:
        del same[-1]
    if sum(size for *_, size in same) < LIKENESS * len(words.own):
        return None
    if not all(any(a <= d.start and d.stop <= a + size for a, _, size in same) for d in deciding):
        return None
    start, end = same[0][1], same[-1][1] + same[-1][2]
    if not start <= cue < end:
        return None
    changes, a, b = [], 0, start
    for i, j, size in [*same, (len(words.own), end, 0)]:
        changes += [f"-{w}" for w in words.own[a:i]] + [f"+{w}" for w in text.own[b:j]]
        for x, y in zip(words.own[i : i + size], text.own[j : j + size], strict=True):
            changes += [f"-{x}", f"+{y}"] if x != y else []
        a, b = i + size, j + size
    return start, end, " ".join(changes)


def match_notice(text: str, place: int, start: int = 0) -> tuple[str, int, int, float, str] | None:
    """(licence, start, end, share of bytes saved, differing words) of the notice around the cue at ``place``, or None.

    It begins at ``start`` or later and may run over several lines; comment
    marks between its words do not count.
    Templates are ranked by the bytes they save on the words around the cue, as
    many as the template may span; ties go to the longer wording, and unknown
    variants come last.  The first that an exact comparison of words confirms
    names the notice.  Differences read ``-left out +put in``.
    """
    near = 25 * max(len(words.own) for _, _, words, _ in _templates())
    own = _Words(text, max(start, place - near), place + near)
    cue = next((i for i, (_, e) in enumerate(own.places) if e > place), None)
    if cue is None:
        return None
    known, ranked = set(own.level), []
    for template in _templates():
        name, wording, words, deciding = template
        if not all(words.level[i] in known for d in deciding for i in d) or sum(w in known for w in words.level) < LIKENESS * len(words.level):
            continue
        reach = _reach(words)
        block = text[own.places[max(0, cue - reach)][0] : own.places[min(cue + reach, len(own.places)) - 1][1]]
        if (saved := _saved(block, wording)[0]) > 0:
            ranked.append(((not name.endswith(UNKNOWN), saved, len(wording)), template))
    for _, (name, wording, words, deciding) in sorted(ranked, key=lambda r: r[0], reverse=True):
        if found := _aligned(words, deciding, own, cue):
            first, last = own.places[found[0]][0], own.places[found[1] - 1][1]
            saved, alone = _saved(text[first:last], wording)
            return name, first, last, saved / alone, found[2]
    return None


def license_notices(text: str | None) -> list[tuple[str, int, int, float, str]]:
    """(licence, start, end, saved, differences) of every notice of a whole text."""
    text, found, at = text or "", [], 0
    lowered = text.lower()
    if not any(c in lowered for c in CUES):
        return []
    if len(lowered) != len(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text)
    for place in sorted({m.start() for c in CUES for m in re.finditer(re.escape(c), lowered)}):
        if place < at:
            continue
        if match := match_notice(text, place, at):
            found.append(match)
            at = match[2]
    return found


def found_licenses(text: Column) -> Column:
    """Array of notices of each whole text; empty for null and empty texts."""
    names = ("license", "start", "end", "saved", "differences")

    @F.pandas_udf("array<struct<license: string, start: long, end: long, saved: double, differences: string>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, n, strict=True)) for n in license_notices(t)] for t in texts], dtype=object)

    return found.asNondeterministic()(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice of every document, with its place, the bytes its template saves and the words that differ."""
    notices = documents(spark, data_dir).select("doc_id", F.explode(found_licenses(F.col("text"))).alias("n"))
    return notices.select("doc_id", "n.*")
