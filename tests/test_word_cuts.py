"""Cutting run-together words into morphs."""

import collections
import itertools
import unicodedata

import brute
from wordmill.operators.word_cuts import best_cut


def _morphs(word, dictionary):
    n = len(word)
    return [(i, k, dictionary[word[i : i + k]]) for i in range(n) for k in range(1, n - i + 1) if word[i : i + k] in dictionary]


def _every_cut(word, dictionary):
    """The best of all 2 ** (n - 1) ways to cut a short word."""
    ways = []
    for ends in itertools.product([False, True], repeat=len(word) - 1):
        pieces, start = [], 0
        for i, end in enumerate([*ends, True], 1):
            if end:
                pieces.append(word[start:i])
                start = i
        unknown = sum(len(p) for p in pieces if p not in dictionary)
        ways.append((unknown, len(pieces), [-len(p) for p in pieces], pieces))
    return min(ways)[3]


def test_cut_is_the_best_of_all():
    for morphs in (["ab", "abc", "cd", "d"], ["a", "aab", "ba"], ["bca", "ab", "c"], []):
        dictionary = {m: m.upper() for m in morphs}
        for n in range(1, 8):
            for word in map("".join, itertools.product("abcd" if n < 6 else "ab", repeat=n)):
                pieces, tags = best_cut(word, _morphs(word, dictionary))
                assert pieces == _every_cut(word, dictionary)
                assert tags == [dictionary.get(p, "NA") for p in pieces]
