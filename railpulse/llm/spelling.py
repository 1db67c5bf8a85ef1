"""Groups spelling variants of the words of a corpus.

Rare words one edit away from a much more frequent one are taken as its variants.  To find
words one edit apart, each letter is reduced to one of a few symbols.  Words one edit apart have
reduced forms at most one edit apart, so every reduced word is joined with its whole one-edit
neighbourhood over the small alphabet.  The distance is then verified on the words themselves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm import textbytes as tb
from railpulse.session import work_root

# Different words a task counts before it hands their counts on.
MOST_WORDS_HELD = 200_000

# In Latin-1 the letters A-Z, a-z and U+00C0 to U+00FF are single bytes; all else parts words.
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(192, 256))
_FOLD = bytes(b + 32 if 65 <= b < 91 else b if b in _LETTERS else 32 for b in range(256))


def latin_words(text: str) -> list[bytes]:
    """Runs of Latin letters of a text in Latin-1, with A-Z in lower case."""
    # Other characters become question marks, which part words as well.
    return text.encode("latin-1", "replace").translate(_FOLD).split(b" ")


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts; null texts have none."""

    def counts(found: Counter[bytes]) -> dict:
        del found[b""]
        return {"word": [w.decode("latin-1") for w in found], "n": list(found.values())}

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        found: Counter[bytes] = Counter()
        for value in batch.column(0):
            if value.is_valid:
                found.update(latin_words(value.as_py()))
            if len(found) > MOST_WORDS_HELD:
                yield counts(found)
                found.clear()
        yield counts(found)

    counted = tb.map_batches(documents.select(text), "word string, n long", count)
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _reduced(word: Column, symbols: int) -> Column:
    """The word with every letter replaced by one of ``symbols`` digits and letters from 0 up."""
    letters = sorted({chr(b) for b in _FOLD} - {" "})
    hashed = "".join(f"{k * 7 % symbols:x}" for k in range(len(letters)))
    return F.translate(word, "".join(letters), hashed)


def _neighbourhood(code: str, alphabet: str) -> set[str]:
    """A reduced word and all those one inserted, deleted or replaced symbol away."""
    parts = [(code[:k], code[k:]) for k in range(len(code) + 1)]
    return ({head + tail[1:] for head, tail in parts}
            | {head + s + tail[1:] for head, tail in parts[:-1] for s in alphabet}
            | {head + s + tail for head, tail in parts for s in alphabet})


def near_words(words: DataFrame, symbols: int = 8) -> DataFrame:
    """``(word, near, near_n)``: all pairs of distinct words one edit apart, in both directions.

    ``words`` holds ``(word, n)``, each word once, of lower-case Latin letters only.
    """
    coded = words.withColumn("code", _reduced(F.col("word"), symbols))
    codes = coded.select("code").distinct()

    def surround(batch: pa.RecordBatch) -> Iterator[dict]:
        alphabet = "".join(f"{k:x}" for k in range(symbols))
        for part in (batch.slice(k, 1000) for k in range(0, len(batch), 1000)):
            around = [_neighbourhood(code, alphabet) for code in part.column(0).to_pylist()]
            yield {"from_code": part.column(0).take(np.repeat(np.arange(len(part)),
                                                              [len(a) for a in around])),
                   "code": [code for a in around for code in a]}

    # The codes are few but make much work, so their partitions are not to be merged.
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    around = tb.map_batches(codes.repartition(parts), "from_code string, code string", surround)
    # Neighbourhoods are over a hundred times as many as words: hash the words, never broadcast
    # or sort the neighbourhoods.
    known = coded.select("code", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = around.join(known.hint("shuffle_hash"), "code").drop("code")
    edits = F.levenshtein(F.col("word"), F.col("near"), 1)
    return (coded.hint("shuffle_hash").join(met, (F.col("code") == F.col("from_code")) & (edits == 1))
            .select("word", "near", "near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of the chain of forms that starts at each word with a form.

    Each round doubles the steps taken.  Chains are short, as every form is several times as
    frequent as the word before it.
    """
    ends = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ends = (ends.join(ahead, "root", "left")
                .select("word", F.coalesce("further", "root").alias("root"),
                        F.col("further").isNotNull().alias("moved"))).checkpoint()
        if not ends.where("moved").limit(1).count():
            return ends.select("word", "root")
        ends = ends.select("word", "root")


def group_spellings(documents: DataFrame, least_length: int = 6, least_count: int = 5,
                    ratio: int = 5, symbols: int = 8, text: str = "text") -> DataFrame:
    """The words of a corpus with the more frequent spelling that each is a variant of.

    Columns: ``word``; ``form``, its near word of largest count (of several, the first in
    code-point order) if that is at least ``ratio`` times as frequent, else null; ``root``, the last
    word on the way from form to form, or the word itself; ``n``, its count; ``n_near``, its
    number of near words; ``form_n``, the form's count.  Words have at least ``least_length``
    letters and occur ``least_count`` times in all documents.

    Null and empty texts have no words, and repeated documents count each time.  Without
    words the result is empty.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants: ratio must be 2 or more")
    work_root(documents.sparkSession)
    words = (count_words(documents, text)
             .where((F.col("n") >= least_count) & (F.length("word") >= least_length)).checkpoint())
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left")
    likely = -F.col("best.less") >= ratio * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(likely, F.col("best.near")).alias("form"),
                         F.when(likely, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
