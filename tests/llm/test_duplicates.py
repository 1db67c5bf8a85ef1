"""Near duplicates, recurring lines and benchmark passages against brute force."""

import random
import re

import xxhash

from railpulse.llm import contamination, line_templates, simhash
from railpulse.llm.components import connected_components


def _plain_print(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints):
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_match_brute_force(texts):
    rng = random.Random(5)
    words = [f"word{k}" for k in range(500)]
    values = [None, "", "  ", "One two", "one TWO", "a b c"]
    for _ in range(6):
        base = rng.choices(words, k=300)
        values.append(" ".join(base))
        for _ in range(4):
            base = list(base)
            base[rng.randrange(300)] = rng.choice(words)
            values.append(" ".join(base))
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(texts(values)).collect()}
    prints = {k: _plain_print(text) for k, text in enumerate(values)}
    assert {k: r.simhash % (1 << 64) for k, r in found.items()} == prints
    assert {k: r.component_id for k, r in found.items()} == _plain_groups(prints)
    kept = simhash.keep_one_per_group(texts(values))
    assert kept.columns == ["doc_id", "text", "row", "n"]
    assert {r.doc_id for r in kept.collect()} == set(_plain_groups(prints).values())


def test_crowds_are_linked_like_pairs(spark):
    rng = random.Random(3)
    values = {0, -1}
    for centre in (rng.getrandbits(63), -rng.getrandbits(63)):
        for _ in range(60):
            flips = sum(1 << b for b in rng.sample(range(20), rng.randrange(5)))
            values.add(centre ^ flips)
    prints = spark.createDataFrame([(v,) for v in values], "simhash long")
    results = []
    for crowd in (10_000, 5):
        edges = simhash.link_fingerprints(prints, crowd=crowd)
        results.append(dict(connected_components(edges, "a", "b").collect()))
    assert results[0] and results[0] == results[1]


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7), (3, 2)],
                                  "a long, b long")
    found = dict(connected_components(edges, "a", "b").collect())
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_no_documents(texts, spark):
    none = texts([]).where("false")
    assert simhash.near_duplicate_groups(none).count() == 0
    assert line_templates.drop_recurring_lines(none).count() == 0
    items = spark.createDataFrame([(1, None)], "item_id long, text string")
    assert contamination.find_contamination(none, items).count() == 0


def test_recurring_lines_stay_in_the_first_document_only(texts):
    footer = "Printed on 2024-03-0{} by the press office"
    long = "every page of this site may be copied for use at home but user {} owns the work in full"
    names = ("ann", "bob", "cy", "di")
    docs = texts([f"Own text of number {name}\n{footer.format(k)}\n{long.format(name)}"
                  for k, name in enumerate(names)] + [None, "", "short\nshort", "short", "short"])
    found = {r.doc_id: r for r in
             line_templates.drop_recurring_lines(docs, dropped="gone").collect()}
    assert found[0].text.count("\n") == 2
    assert [found[k].text for k in (1, 2, 3)] == [f"Own text of number {n}" for n in names[1:]]
    assert [found[k].text for k in range(4, 9)] == [None, "", "short\nshort", "short", "short"]
    assert [found[k].gone for k in range(9)] == [0, 2, 2, 2, 0, 0, 0, 0, 0]


def test_a_passage_in_two_documents_stays_in_the_first_only(texts):
    passage, shorter = (" ".join(f"word{chr(97 + k % 26)}{'x' * (k // 26)}" for k in range(n))
                        for n in (50, 49))
    docs = texts([f"Own text one\n{passage}\n{shorter}", f"{passage}\n{shorter}\nOwn text two"])
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found == {0: f"Own text one\n{passage}\n{shorter}", 1: f"{shorter}\nOwn text two"}


def _plain_hits(text, items):
    def words(value):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    own, hit, found = words(text), set(), set()
    for item, value in items:
        of_item = words(value)
        size = min(10, len(of_item))
        windows = {tuple(of_item[k:k + size]) for k in range(len(of_item) - size + 1)} if size else ()
        for k in range(len(own) - size + 1):
            if tuple(own[k:k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_hits_match_brute_force(texts, spark):
    rng = random.Random(11)
    vocabulary = ["ab", "cd", "Éf", "g1", "hi"]

    def some(n):
        return rng.choices(vocabulary, k=n)

    items = [(k, " ".join(some(n))) for k, n in enumerate([30, 12, 10, 9, 4, 1, 0])]
    items += [(7, None), (8, "ab " * 25), (9, items[0][1])]
    values = [None, "", "!!", "ab " * 40]
    for k in range(40):
        inside = items[k % 3][1].split()
        cut = rng.randrange(len(inside) - 8)
        values.append(", ".join(some(rng.randrange(20)) + inside[cut:cut + rng.randrange(8, 16)]
                                + some(rng.randrange(20))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for chosen in (benchmark, benchmark.where("item_id < 4")):
        kept = [tuple(r) for r in chosen.collect()]
        found = contamination.find_contamination(texts(values), chosen).collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == {
            k: _plain_hits(text, kept) for k, text in enumerate(values)}
