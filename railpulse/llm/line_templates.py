"""Removal of lines whose template recurs across documents.

A line is parsed like a log message by a tree of fixed depth: its number of
tokens (parted by spaces), then its leading tokens.  Tokens with a digit are variable fields, and in
longer lines so is any one quarter of the line.  A template that occurs in
several documents is boilerplate: the first document keeps its lines, all others
lose them.  Short lines may agree by chance, so they need more documents than passages.  Everything is DataFrame work, without Python code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.session import work_root

LEADING = 2
PARTS = 4
LONG_LINE = 12
PASSAGE = 50

_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def _templates(line: Column, least_tokens: int) -> Column:
    """Hashes of the templates that a line fits; none for a line of too few tokens.

    A hash is odd if the line has at least ``PASSAGE`` tokens.
    """
    fields = F.when(line.rlike("[0-9]"), F.regexp_replace(line, _WITH_DIGIT, "<*>")).otherwise(line)

    def hashes(tokens: Column) -> Column:
        size = F.size(tokens)
        path = F.xxhash64(size, F.slice(tokens, 1, LEADING))
        bound = [F.floor(size * k / PARTS).cast("int") for k in range(PARTS + 1)]
        parts = [F.xxhash64(F.slice(tokens, bound[k] + 1, bound[k + 1] - bound[k]))
                 for k in range(PARTS)]
        open_part = [F.xxhash64(path, F.lit(k), *[p for j, p in enumerate(parts) if j != k])
                     for k in range(PARTS)]
        is_passage = (size >= PASSAGE).cast("long")
        open_part = [F.shiftleft(h, 1).bitwiseOR(is_passage) for h in open_part]
        return (F.when(size < least_tokens, F.array().cast("array<bigint>"))
                .when(size < LONG_LINE, F.array(F.shiftleft(F.xxhash64(path, tokens), 1)))
                .otherwise(F.array(*open_part)))

    # A one-element transform gives the token array a name, so it is built once.
    return F.flatten(F.transform(F.array(F.split(fields, " ")), hashes))


def recurring_templates(documents: DataFrame, least_documents: int = 3, least_tokens: int = 3,
                        id_col: str = "doc_id", text: str = "text",
                        passage_documents: int = 2) -> DataFrame:
    """``(id, templates)``: for each document the recurring templates that an earlier id has."""
    found = F.array_distinct(F.flatten(F.transform(
        F.array_distinct(F.split(F.col(text), "\n")), lambda line: _templates(line, least_tokens))))
    work_root(documents.sparkSession)
    # Checkpointed, since parsing all lines costs more than storing their hashes.
    seen = documents.select(F.col(id_col).alias("id"), F.explode(found).alias("template")).checkpoint()
    spread = (seen.groupBy("template").agg(F.count("*").alias("n"), F.min("id").alias("first"))
              .where(F.col("n") >= F.when(F.col("template").bitwiseAND(F.lit(1)) == 1,
                                          passage_documents).otherwise(least_documents)))
    return (seen.join(spread, "template").where("id > first")
            .groupBy("id").agg(F.collect_set("template").alias("templates"))
            .withColumnRenamed("id", id_col))


def drop_recurring_lines(documents: DataFrame, least_documents: int = 3, least_tokens: int = 3,
                         id_col: str = "doc_id", text: str = "text",
                         dropped: str | None = None, passage_documents: int = 2) -> DataFrame:
    """The documents, all columns kept, without lines of recurring templates.

    A template recurs if at least ``least_documents`` documents have it, or
    ``passage_documents`` for lines of at least ``PASSAGE`` tokens; the one with the
    smallest id keeps its lines, also if they repeat within it.  Lines of
    fewer than ``least_tokens`` tokens stay.  A null text stays null, and a text
    may become empty.  With ``dropped``, a column of that name counts the lines
    taken out.
    """
    drops = recurring_templates(documents, least_documents, least_tokens, id_col, text,
                                passage_documents)
    # The joined columns get names that the documents do not have.
    free = [name for name in (f"_{k}" for k in range(len(documents.columns) + 2))
            if name not in documents.columns]
    mark, kept = free[:2]
    joined = documents.join(drops.withColumnRenamed("templates", mark), id_col, "left")
    recurs = F.when(F.col(mark).isNotNull(), F.filter(
        F.split(F.col(text), "\n"),
        lambda line: ~F.arrays_overlap(_templates(line, least_tokens), F.col(mark))))
    columns = [F.when(F.col(kept).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
               .alias(name) if name == text else F.col(name) for name in documents.columns]
    if dropped:
        before = F.size(F.split(F.col(text), "\n"))
        columns.append(F.coalesce(before - F.size(kept), F.lit(0)).alias(dropped))
    return joined.withColumn(kept, recurs).select(*columns)
