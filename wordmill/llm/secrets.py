"""Finding secrets in texts by known forms and by how little a compressor can foresee them.

Known forms are assignments to a name like ``password``, access keys and long
hexadecimal numbers.  Other secrets are strings near a word such as
``credential`` that nothing around them explains: each candidate's cost is the
number of bytes it adds to a zstandard frame whose dictionary holds common
identifiers and the text around it, or the size of its letters coded one after
the other, if that is less.  Words, paths, numbers and repeated names cost
little in one of the two; random strings cost nearly their full entropy.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.common import documents

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: Words that announce a secret, in lower case.
CONTEXT_WORDS = [
    "apikey", "api_key", "api key", "auth", "bearer", "credential", "passphrase", "passwd", "password", "private key", "pwd", "secret", "signature", "token",
]
_CONTEXT = re.compile("|".join(map(re.escape, CONTEXT_WORDS)))
#: How far after such a word a secret may start, and the characters of text on each side that may explain it.
REACH, SURROUNDING = 80, 400
SHORTEST = 12
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~.!@#$%^&*?-]" + f"{{{SHORTEST},}}")
#: Bytes per character that a candidate must add.  Random letters and digits need 0.75, words and names under 0.5.
NOVELTY = 0.62
#: Common names and words of source code and configuration, as compressor dictionary.
IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 access account address admin algorithm application array "
    "authorization bearer boolean bucket buffer callback certificate class client cluster config configuration connection "
    "constant container content context controller count create credential customer database default delete description "
    "development directory document domain element email endpoint environment error example exception execute expires export "
    "false field file filename filter format function generate global group handler hash header hostname https://www. identifier "
    "implementation import index initialize instance integer interface internal key language length library list local location "
    "manager message metadata method model module name namespace network null number object option organization output package "
    "parameter parent password path permission placeholder port prefix private process production profile project property "
    "protocol provider public query reference region register release remote repository request resource response return role "
    "root schema secret security select sequence server service session setting signature source staging standard static status "
    "storage string subscription system table template temporary test-token timestamp token transaction true type undefined "
    "update url user username utility value variable version password_reset your_api_key_here xxxxxxxxxxxxxxxx .json .yaml .py .com"
)

#: Words of several languages, from which the pairs of letters in words and names are counted.
WORDS = (
    "about above across action active actually after again against almost already although always among another answer anything around "
    "available because become before behind being believe below better between beyond black board bring brought building business called "
    "cannot carefully center certain change character children choose clear close common community company complete computer condition "
    "consider continue country course current daily data decision department describe different difficult discussion during early easily "
    "education effect either emergency employee encryption engineering enough entirely especially every everything evidence exactly expected "
    "experience explain family father feature figure final finish follow foreign forward friend further general getting government great "
    "ground growing happen having health history holding household however human hundred immediately important including increase independent "
    "individual industry information inside instead interesting international internationalization investment itself judge keeping kitchen "
    "knowledge known language large later leave letter level light likely little living machine making management market material matter "
    "maybe meaning measure medical meeting member might million minute moment money month morning mother movement music myself national "
    "nature necessary network never night nothing notice often opening operation opportunity order other outside particularly passing patient "
    "pattern people perhaps person physical picture place plan play point policy political popular position possible power practice prepare "
    "present pressure pretty prevent private probably problem produce professional program project protect provide public purpose quality "
    "question quickly quiet quite rather reach ready really reason receive recently recognize record reduce relationship remain remember "
    "report representative require research responsibility result return right running science season second section security seem sense "
    "series serious several should simple simply since situation small social society someone something sometimes soon source south special "
    "specific standard start statement station still story straight street strong structure student study subject success such suddenly "
    "suggest summer support sure surface system taking teacher technology telephone themselves there therefore these thing think though "
    "thought thousand through throughout together tomorrow toward traditional training travel treatment trouble truth trying turning "
    "understand unfortunately university until usually various view visit voice waiting walking wanted watch water weather website week "
    "weight welcome western whatever whether which while white whole why window winter wish within without woman wonder word working world "
    "worth would writing wrong yellow yesterday young yourself zero auch aber nicht werden wurde haben einen zwischen geschichte gesellschaft "
    "sicherheit schluessel benutzer kennwort verwaltung entwicklung deutschland wirtschaft schiff fahrt donau moeglich verschiedene jahrhundert "
    "cuando donde tambien entre desde hasta porque siempre informacion desarrollo contrasena usuario nuestro trabajo gobierno ciudad durante "
    "avec dans pour mais leurs toujours aujourd quelques developpement utilisateur connaissance gouvernement plusieurs entreprise premier "
    "della nella sono anche questo perche informazione sviluppo citta niet voor maar deze worden ontwikkeling gebruiker przez ktory "
    "jest bardzo wszystko uzytkownik haslo szczegolnie rzeczpospolita http https www example.com example.org mail github.com index.html "
    "2020-01-01 2021-12-31 2024-06-15 10:20:30 1000 100 200 2000 user_name file_name src/main/java test_case get_value set_value"
)
#: Bits for a capital within a word, for telling a digit or a separator from others of its kind, and pairs that each character is granted beforehand.
CAPITAL, DIGIT, SEPARATOR, GRANTED = 3.0, math.log2(10), 1.5, 4.0
_LEVEL = str.maketrans("123456789_-./=\n\t:,;()\"'", "0" * 9 + " " * 14)

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) of the known forms in code points, ends exclusive."""
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def added_bytes(candidate: str, surrounding: str) -> int:
    """Bytes that the candidate adds to a frame primed with identifiers and the surrounding text."""
    known = zstandard.ZstdCompressionDict((IDENTIFIERS + "\n" + surrounding).encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    coder = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)
    return len(coder.compress(candidate.encode("utf-8", "replace"))) - len(coder.compress(b""))


def _without_copies(surrounding: str, candidate: str) -> str:
    """The surrounding text without the candidate's own copies, which explain nothing, also where a name or full stop adjoins them."""
    for part in sorted({candidate, *re.split(r"[=.!?]+", candidate)}, key=len, reverse=True):
        if len(part) >= 8:
            surrounding = surrounding.replace(part, " ")
    return surrounding


@lru_cache(maxsize=1)
def _usual_pairs() -> Counter:
    return Counter(pairwise(f" {IDENTIFIERS[IDENTIFIERS.index('access') :]} {WORDS} ".lower().translate(_LEVEL)))


def letter_bytes(candidate: str, surrounding: str) -> float:
    """Bytes of the candidate when each character is coded by how often it follows the one before, in known words and in the surrounding text.

    A byte-wise compressor cannot foresee a word it has not seen; its letters
    still follow each other as in other words, and those of a random string do not.
    """
    pairs = _usual_pairs() + Counter(pairwise(surrounding.lower().translate(_LEVEL)))
    before, single = Counter(), Counter()
    for (a, b), n in pairs.items():
        before[a] += n
        single[b] += n
    total, bits = sum(single.values()), 0.0
    for a, b in pairwise(" " + candidate.lower().translate(_LEVEL)):
        alone = (single[b] + 1) / (total + 95)
        bits -= math.log2((pairs[a, b] + GRANTED * alone) / (before[a] + GRANTED))
        bits += DIGIT if b == "0" else SEPARATOR if b == " " else 0
    return (bits + CAPITAL * len(re.findall("[a-z0-9][A-Z]", candidate))) / 8


def _is_novel(candidate: str, surrounding: str, novelty: float) -> bool:
    """Whether neither way to compress the candidate foresees it."""
    around, least = _without_copies(surrounding, candidate), novelty * len(candidate)
    return added_bytes(candidate, around) >= least and letter_bytes(candidate, around) >= least


def _touching(known: list[Span]):
    """A function that yields the ``known`` spans overlapping start..end, looking at few others."""
    starts = [s for s, _, _ in known]
    furthest = list(accumulate((e for _, e, _ in known), max))

    def touching(start: int, end: int) -> Iterator[Span]:
        i = bisect_left(starts, end)
        while i and furthest[i - 1] > start:
            i -= 1
            if known[i][1] > start:
                yield known[i]

    return touching


def novel_spans(text: str, known: list[Span], novelty: float = NOVELTY) -> list[Span]:
    """Incompressible strings shortly after a context word, outside the ``known`` spans, which are in order."""
    found, done, touching = [], 0, _touching(known)
    for m in _CONTEXT.finditer(text.lower() if text.isascii() else re.sub("[A-Z]+", lambda u: u[0].lower(), text)):
        at = max(m.end(), done)
        # a candidate shows in its first characters where it starts; its end is sought from there
        while start := _CANDIDATE.search(text, at, m.end() + REACH + SHORTEST):
            c = _CANDIDATE.match(text, start.start())
            at = done = c.end()
            # a value that goes on with a password sign after its known part is measured as a whole
            if any(not (kind == "assign" and e < c.end() and text[e] in "!@#$%^&*?") for _, e, kind in touching(c.start(), c.end())):
                continue
            around = text[max(0, c.start() - SURROUNDING) : c.start()] + " " + text[c.end() : c.end() + SURROUNDING]
            if _is_novel(c[0], around, novelty):
                found.append((c.start(), c.end(), "novel"))
    return found


def secret_spans(text: str | None) -> list[Span]:
    """All secrets of a whole text in order; none in null and empty texts."""
    text = text or ""
    known = base_spans(text)
    lowered = text.lower()
    if any(w in lowered for w in CONTEXT_WORDS):
        known = sorted(known + novel_spans(text, known), key=lambda s: (s[0], KINDS.index(s[2])))
    return known


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret replaced; overlapping ones are replaced as one."""
    if not text or not (spans := secret_spans(text)):
        return text
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def found_secrets(text: Column) -> Column:
    """Struct of spans (listed as text) and base_spans of each whole text."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for spans in map(secret_spans, texts):
            base = [s for s in spans if s[2] != "novel"]
            digest = hashlib.sha256(listed(base).encode()).hexdigest()
            rows.append((*(sum(s[2] == k for s in base) for k in KINDS[:3]), digest, listed(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return found.asNondeterministic()(text)


def redact_secrets(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """``docs`` with secrets replaced in ``text``; a column ``n_chars`` follows the new length.

    All rows and columns stay, null and empty texts as they are.
    """

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    changed = docs.withColumn(text, redacted.asNondeterministic()(F.col(text)))
    if n_chars not in docs.columns:
        return changed
    kind = docs.schema[n_chars].dataType
    return changed.withColumn(n_chars, F.when(F.col(n_chars).isNotNull(), F.char_length(text)).cast(kind))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known forms, and all spans."""
    return documents(spark, data_dir).select("doc_id", found_secrets(F.col("text")).alias("found")).select("doc_id", "found.*")
