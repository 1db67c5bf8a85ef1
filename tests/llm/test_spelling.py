"""Spelling variants against brute force."""

import random
from collections import Counter

import pytest

from railpulse.llm.spelling import group_spellings, near_words


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _plain(counts):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        if form and counts[form] < 5 * n:
            form = None
        found[word] = form, n, len(near), counts.get(form)

    def root(word):
        return root(found[word][0]) if found[word][0] else word

    return {w: (form, root(w), *rest) for w, (form, *rest) in found.items()}


def test_variants_match_brute_force(texts):
    rng = random.Random(2)
    counts = Counter({"déjàvues": 5, "déjavues": 25, "dejavues": 125, "aaaaaa": 5, "aaaaaaa": 5,
                      "aaaaab": 24, "short": 500, "shorts": 90, "seldomx": 4, "ÿÿÿÿÿÿ": 7})
    for _ in range(150):
        counts["".join(rng.choices("abéö", k=rng.randrange(6, 9)))] += rng.choice([5, 6, 30, 160])
    tokens = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(tokens)
    # Digits, marks and letters beyond Latin-1 part words; only A-Z are put in lower case.
    values = [rng.choice([" ", "\n", "1", ", ", "œ"]).join(tokens[k:k + 60])
              for k in range(0, len(tokens), 60)]
    values = [v.replace("aaa", "AaA") for v in values] + [None, "", "?? 12"]
    found = {r.word: tuple(r)[1:] for r in group_spellings(texts(values)).collect()}
    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    assert found == _plain(kept)
    assert found["déjàvues"][:2] == ("déjavues", "dejavues")


@pytest.mark.parametrize("symbols", [1, 3, 16])
def test_any_alphabet_finds_all_pairs(spark, symbols):
    rng = random.Random(symbols)
    words = {"".join(rng.choices("abcàz", k=rng.randrange(1, 5))) for _ in range(80)}
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    found = [(r.word, r.near) for r in near_words(table, symbols).collect()]
    assert sorted(found) == sorted((a, b) for a in words for b in words if _near(a, b))


def test_no_words(texts):
    assert group_spellings(texts([None, "", "one two"])).count() == 0
