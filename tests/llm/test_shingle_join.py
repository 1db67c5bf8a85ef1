"""Similar documents against brute force."""

import random

import numpy as np
import pytest

from railpulse.llm import shingle_join
from railpulse.llm.shingle_join import PrefixTree, similar_documents


def _plain_sets(values, size=4):
    sets = []
    for text in values:
        words = (text or "").encode().lower().split()
        grams = [tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))]
        sets.append(set(grams) if words else set())
    return sets


def _plain_groups(sets, percent=85):
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def _variants(rng, vocabulary, lengths, copies, most):
    for length in lengths:
        base = rng.choices(vocabulary, k=length)
        yield " ".join(base)
        for _ in range(copies):
            changed = list(base)
            for _ in range(rng.randrange(most)):
                changed[rng.randrange(length)] = rng.choice(vocabulary)
            yield " ".join(changed)


@pytest.mark.parametrize("group_size", [500_000, 900])
def test_groups_match_brute_force(texts, monkeypatch, group_size):
    monkeypatch.setattr(shingle_join, "GROUP_SIZE", group_size)
    rng = random.Random(group_size)
    words = [f"w{k}" for k in range(300)]
    values = [None, "", " \n", "One two", "one TWO", "two one", "a b c d", "A B c d", "a a a a a a a"]
    values += _variants(rng, words, [30, 60, 120, 200], 25, 6)
    passage = " ".join(rng.choices(words, k=60))
    values += [f"{passage} {' '.join(rng.choices(words, k=rng.randrange(30)))}" for _ in range(40)]
    values += values[10:30]
    found = {r.doc_id: r for r in similar_documents(texts(values)).collect()}
    sets = _plain_sets(values)
    assert [found[k].n_shingles for k in range(len(values))] == [len(s) for s in sets]
    assert [found[k].component_id for k in range(len(values))] == _plain_groups(sets)


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_tree_finds_every_link(percent):
    rng = random.Random(percent)
    sets = [frozenset(rng.sample(range(12), rng.randrange(1, 12))) for _ in range(150)]
    sets += [frozenset(range(0, 400, 2)) ^ frozenset(rng.sample(range(400), rng.randrange(40)))
             for _ in range(40)]
    tree = PrefixTree(percent, list(range(len(sets))))
    group = list(range(len(sets)))
    for k, one in enumerate(sets):
        for other in tree.links(k, np.array(sorted(one), np.int64)):
            assert 100 * len(one & sets[other]) >= percent * len(one | sets[other])
            old, new = max(group[k], group[other]), min(group[k], group[other])
            group = [new if g == old else g for g in group]
    assert group == _plain_groups(sets, percent)


def test_no_documents(texts):
    assert similar_documents(texts([]).where("false")).count() == 0
    assert [tuple(r) for r in similar_documents(texts([None])).collect()] == [(0, 0, 0)]
