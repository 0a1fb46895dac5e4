"""Plain-Python restatements of the tagging and weighting rules, used only to
check the Spark jobs on small tables."""

import collections
import math
import unicodedata

import regex

WORD = regex.compile(r"[\p{L}\p{N}]+")
NOUNS = ("NNG", "NNP")


def _strip(s):
    return regex.sub(r"^\s+|\s+$", "", s)


def dictionaries(lex_rows, user_rows=None):
    agg = collections.Counter()
    for m, p, f in lex_rows:
        m = _strip(m)
        if m:
            agg[(m, p)] += f
    best = {}
    for (m, p), f in agg.items():
        if m not in best or (-f, p) < best[m]:
            best[m] = (-f, p)
    lex = {m: v[1] for m, v in best.items()}
    user, phrases = {}, {}
    for t, p in user_rows or []:
        t = regex.sub(r"\s+", " ", _strip(t))
        if t:
            target = phrases if " " in t else user
            if t not in target or p < target[t]:
                target[t] = p
    return lex, user, phrases


def tag(text, lex, user, phrases):
    """Tokens ``(morph, pos, begin, end)`` of one text."""
    if not text:
        return []
    s = unicodedata.normalize("NFKC", text)
    words = [(m.group(), m.start(), m.end()) for m in WORD.finditer(s)]
    both = dict(lex)
    both.update(user)
    longest = max([len(p.split(" ")) for p in phrases] or [0])
    out, i = [], 0
    while i < len(words):
        hit = None
        for n in range(longest, 1, -1):
            if i + n <= len(words):
                g = " ".join(w for w, _, _ in words[i : i + n])
                if g in phrases:
                    hit = (g, phrases[g], words[i][1], words[i + n - 1][2], n)
                    break
        if hit:
            out.append(hit[:4])
            i += hit[4]
            continue
        w, b, e = words[i]
        head = next(((k, user[w[:k]]) for k in range(len(w), 0, -1) if w[:k] in user), None)
        if head is None:
            head = next(((k, lex[w[:k]]) for k in range(len(w), 0, -1) if w[:k] in lex), None)
        if head is None:
            out.append((w, "NA", b, e))
        else:
            k, p = head
            out.append((w[:k], p, b, b + k))
            if k < len(w):
                out.append((w[k:], both.get(w[k:], "NA"), b + k, e))
        i += 1
    return out


def nouns(text, lex, user=None, phrases=None):
    return [m for m, p, _, _ in tag(text, lex, user or {}, phrases or {}) if p in NOUNS]


def java_split(text, sep_chars):
    """Java ``String.split`` on single separator characters."""
    if text is None:
        return []
    parts, cur = [], []
    for ch in text:
        if ch in sep_chars:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def idf(n, df):
    return math.log((n + 1) / (df + 1))


def term_bucket(term: str, num_features: int) -> int:
    """Bucket of one term under MurmurHash3 (x86, 32 bits, seed 42) of its UTF-8 bytes."""
    data, mask = term.encode("utf-8"), 0xFFFFFFFF
    turn = lambda x, r: ((x << r) | (x >> (32 - r))) & mask
    mix = lambda k: turn(k * 0xCC9E2D51 & mask, 15) * 0x1B873593 & mask
    h, full = 42, len(data) - len(data) % 4
    for i in range(0, full, 4):
        h = (turn(h ^ mix(int.from_bytes(data[i : i + 4], "little")), 13) * 5 + 0xE6546B64) & mask
    h ^= mix(int.from_bytes(data[full:], "little")) ^ len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & mask
    h = (h ^ h >> 13) * 0xC2B2AE35 & mask
    h ^= h >> 16
    return (h - (1 << 32) if h >> 31 else h) % num_features
