"""The steps from documents to training sequences, on small tables with odd rows."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "score double, component_id long, node string")
FOOTER = "all rights to this page and its pictures belong to the press office"


def _sentence(rng, endings, n):
    return " ".join(rng.choice("bcdfglmnprst") + rng.choice(endings) for _ in range(n))


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    """Tables of two made-up languages, with one document for each thing a step removes."""
    rng = random.Random(1)
    speech = {"aa": ["anda", "ello", "ino"], "bb": ["eck", "ung", "oss"]}
    own = {k: _sentence(rng, speech[lang], 80)
           for k, lang in enumerate(["aa", "bb"] * 10)}
    rows = [(k, text, ["aa", "bb"][k % 2]) for k, text in own.items()]
    passage = _sentence(rng, speech["aa"], 30)
    rows += [(20, own[0], "aa"), (21, own[2] + " dino", "aa"),
             (22, f"{_sentence(rng, speech['aa'], 40)} {passage}", None),
             (23, None, "aa"), (24, "", None), (25, "12 ?!", "bb"),
             (26, "Съешь же ещё этих мягких французских булок, да выпей чаю", None),
             (27, _sentence(rng, speech["bb"], 30_000), "bb"), (1, own[1], "bb")]
    rows += [(k, f"{_sentence(rng, speech['aa'], 60)}\n{FOOTER}", "aa") for k in (30, 31, 32, 33)]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(k, t, lang, None, len(t or ""), 0.5, 7, "x")
                                  for k, t, lang in rows], COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    items = spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, own


def test_each_step_removes_its_own(spark, case):
    folder, docs, own = case
    stages = dict(STAGES)
    ids = {r.doc_id for r in docs.collect()}

    def after(name):
        kept = stages[name](spark, docs, folder)
        assert kept.schema == docs.schema
        rows = kept.collect()
        assert sum(r.doc_id == 1 for r in rows) == 2
        return {r.doc_id: r for r in rows}

    assert ids - set(after("language")) == {23, 24, 25, 26}
    assert ids - set(after("near duplicates")) >= {20, 24}
    assert set(own) <= set(after("near duplicates"))
    assert ids - set(after("benchmark")) == {22}
    lines = after("boilerplate")
    assert set(lines) == ids
    assert [FOOTER in lines[k].text for k in (30, 31, 32, 33)] == [True, False, False, False]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in lines.values())
    assert all(lines[k].text == own[k] for k in own)


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_no_documents(spark, case, name):
    folder, docs, _ = case
    assert dict(STAGES)[name](spark, docs.where("false"), folder).count() == 0


def test_many_rejected_documents_go_as_well(spark, case, monkeypatch):
    folder, docs, _ = case
    few = {r.doc_id for r in dict(STAGES)["language"](spark, docs, folder).collect()}
    monkeypatch.setattr(corpus_pipeline, "MAX_BROADCAST_ROWS", 1)
    assert {r.doc_id for r in dict(STAGES)["language"](spark, docs, folder).collect()} == few


def test_whole_run(spark, case):
    folder, _, own = case
    pieces = corpus_pipeline.run(spark, folder).collect()
    found = {r.doc_id for r in pieces}
    assert set(own) | {27, 30, 31, 32, 33} <= found
    assert not found & {22, 23, 24, 25, 26}
    # Line removal empties the copy of document 0.
    assert [r.doc_tokens for r in pieces if r.doc_id == 20] == [1]
    assert sum(r.length for r in pieces if r.doc_id == 27) == next(
        r.doc_tokens for r in pieces if r.doc_id == 27)
