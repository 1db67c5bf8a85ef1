"""Quality rules, language identification and language-model scores on small texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from railpulse.llm import compression_model as cm
from railpulse.llm import language, quality

PROSE = "the ship left port at dawn and the crew sang as the coast sank behind them"


def _rows(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_base_counts(texts):
    docs = texts(["a b c\na b c\n\n \n# é$", None, "", " \t\n", "x" * 70_000 + " y"])
    found = _rows(quality.measure_quality(docs, np.zeros(100)))
    first = found[0]
    assert (first.n_words, first.word_chars, first.n_symbols) == (8, 9, 2)
    assert (first.n_dup_lines, first.n_repeat_words) == (1, 6)
    for k in (1, 2, 3):
        assert tuple(found[k])[1:] == (0, 0, 0, 0, 0, 0.0)
    assert (found[4].n_words, found[4].word_chars) == (2, 70_001)


def test_repeats_match_a_plain_count(texts):
    values = ["a b a b a b a", "a a a", "a a a a", "p q r s p q r", "p q\np q\nr p q"]
    for k, row in _rows(quality.measure_quality(texts(values), np.zeros(10))).items():
        words = values[k].split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        hit = {i + j for i, w in enumerate(windows) if w in often for j in range(3)}
        lines = values[k].split("\n")
        assert (row.n_repeat_words, row.n_dup_lines) == (len(hit), len(lines) - len(set(lines)))


def test_junk_is_dropped_and_prose_kept(texts):
    prose = [" ".join(f"{w}q{n}w{k}" for k, w in enumerate(PROSE.split() * 40)) for n in range(40)]
    junk = [" ".join(f"{w}q{n}w{k}###" for k, w in enumerate(PROSE.split() * 40)) for n in range(9)]
    docs = texts(prose + junk)
    found = _rows(quality.judge_quality(docs, docs.where("doc_id < 30")))
    assert all(found[k].kept for k in range(30, 40))
    assert not any(found[k].kept for k in range(40, 49))


def test_empty_tables(texts):
    none = texts([]).where("false")
    assert quality.judge_quality(none, none).count() == 0
    assert cm.score_documents(none, none).count() == 0
    model = language.fit_language_model(none.withColumn("lang", F.lit("en")))
    assert language.identify_language(none, model).count() == 0


def test_language_of_held_out_texts(texts):
    # Invented sentences, split by line into fitted and held-out texts.
    words = {"en": "the of and that with from this which have their would there about".split(),
             "de": "der und nicht mit sich auf eine dem werden auch nach über schön".split()}
    values, names = [], []
    for k in range(120):
        name = ("en", "de")[k % 2]
        values.append(" ".join(words[name][(k * j + j) % 13] for j in range(1, 12)))
        names.append(name)
    docs = texts([*values, None, "", "123 !?", "THE HAVE THAT"])
    named = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en").otherwise("de"))
    model = language.fit_language_model(named.where("doc_id < 60"))
    found = _rows(language.identify_language(docs, model))
    assert all(found[k].lang_pred == names[k] for k in range(60, 120))
    assert [found[k].lang_pred for k in (120, 121, 122, 123)] == ["und", "und", "und", "en"]
    assert all(0 <= row.score <= 1 for row in found.values())


def test_sample_keeps_small_languages(texts):
    docs = texts(["a"] * 400).withColumn("lang", F.when(F.col("doc_id") < 5, "xx").otherwise("en"))
    kept = dict(language.training_sample(docs, per_language=100).groupBy("lang").count().collect())
    assert kept["xx"] == 5 and 60 < kept["en"] < 140


def test_word_scores_match_a_plain_count(texts):
    values = [PROSE, PROSE.upper() + " gull", None, "", "unseen words only", "a  b\ta"]
    docs = texts(values)
    found = _rows(cm.score_documents(docs, docs.where("doc_id != 4")))
    split = [re.findall(r"[^\x20\x09-\x0d]+", (v or "").lower()) + [None] for v in values]
    counts = Counter(w for k, words in enumerate(split) if k != 4 for w in words)
    total, different = sum(counts.values()), len(counts)
    for k, words in enumerate(split):
        row = found[k]
        assert (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words)
        base = sum(math.log10((counts[w] + 1) / (total + different + 1)) for w in words)
        assert abs(row.base_score - base) < 1e-9


def test_rare_words_and_strings_are_joined(texts, monkeypatch):
    docs = texts([PROSE, PROSE + " gull", "gull port"])
    expected = {k: tuple(row) for k, row in _rows(cm.score_documents(docs, docs)).items()}
    monkeypatch.setattr(cm, "LEAST_WORD_SHARE", 0.08)
    monkeypatch.setattr(cm, "LEAST_SHARE", 0.02)
    for k, row in _rows(cm.score_documents(docs, docs)).items():
        assert all(math.isclose(a, b, rel_tol=1e-6) for a, b in zip(row, expected[k], strict=True))


def test_rare_strings_count_in_long_texts(texts):
    docs = texts(["the " * 700_000, "gull", "llug"])
    found = _rows(cm.score_documents(docs, docs.where("doc_id < 2")))
    assert found[1].score > found[2].score + 1


def test_parts_end_where_a_context_ends(monkeypatch):
    monkeypatch.setattr(cm, "PART_STRINGS", 8)
    values = np.repeat(np.arange(12), 3) << 8
    batches = [pa.RecordBatch.from_pydict({"value": values[k:k + 5], "n": values[k:k + 5]})
               for k in range(0, len(values), 5)]
    parts = [part[0] for part in cm._parts(iter(batches), np.uint64(0xFFFFFF00))]
    assert np.array_equal(np.concatenate(parts), values) and len(parts) > 2
    assert all(len(part) % 3 == 0 for part in parts)


def test_next_bytes_sum_to_one(texts, spark):
    counts = cm.count_strings(texts([PROSE] * 3 + ["a port", "zebra"]), order=3).where("kind = 0")
    starts = [int.from_bytes(c, "big") << 8 for c in (b"\0\0\0", b"the", b"por", b"zzz", b"qxe")]
    asked = spark.createDataFrame([(s + k,) for s in starts for k in range(256)], "value long")
    found = {r.value: r.log for r in cm.string_probabilities(counts, asked, order=3).collect()}
    for start in starts:
        assert math.isclose(sum(10 ** found[start + k] for k in range(256)), 1, rel_tol=1e-5)


def test_likelier_texts_score_higher(texts):
    docs = texts([PROSE] * 5 + ["the crew sang", "gnas werc eht"])
    found = _rows(cm.score_documents(docs, docs.where("doc_id < 5")))
    assert found[5].score > found[6].score
