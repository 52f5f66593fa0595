"""Drop lines that many documents repeat, such as menus, notices and other boilerplate.

Everything runs as built-in column expressions.  Only 128-bit hashes of long
lines are shuffled to find the repeated ones; texts move once, to meet the
positions of the lines that they lose.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.stored import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case; other letters stay as they are."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # Plain lower-casing is faster, and the same where all characters are ASCII.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """docs without the lines that least_docs documents or more have in common.

    Lines end at a line feed and are compared after ``normalised``; only those
    of least_chars characters or more count.  The document with the largest
    doc_id of those that hold a repeated line keeps it, as often as it has it.  All other
    lines stay in order.  n_lines and n_dropped count a text's lines before
    and those it loses; columns of these names are replaced, all others stay.

    A null or empty text is one empty line and comes back empty.  Every row
    counts as a document; rows that share the largest doc_id all keep the
    line.  Rows without doc_id lose repeated lines if another row has one.
    """
    docs = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row"))
    split = docs.select("id", "text_hash", _lines(F.col("row.text")).alias("lines"))
    keys = F.transform(F.filter(F.transform("lines", normalised), lambda line: F.length(line) >= least_chars), _key)
    held = split.select("id", F.explode(F.array_distinct(keys)).alias("key")).select("id", "key.*")
    repeated = held.groupBy("a", "b").agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
    # Read back as a table of its own, so that Spark can split the partitions of very frequent lines in the join.
    repeated = stored(repeated.where(F.col("docs") >= least_docs).select("a", "b", "keeper"), "repeated-lines")

    placed = split.select("id", "text_hash", F.posexplode("lines").alias("at", "line")).withColumn("line", normalised(F.col("line")))
    placed = placed.where(F.length("line") >= least_chars).select("id", "text_hash", "at", _key(F.col("line")).alias("key"))
    lost = placed.select("id", "text_hash", "at", "key.*").join(repeated, ["a", "b"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    lost = stored(lost.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("at")).alias("dropped")), "lost-lines")

    same = docs["id"].eqNullSafe(lost["id"]) & (docs["text_hash"] == lost["text_hash"])
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    met = docs.join(lost, same, "left").select("row", _lines(F.col("row.text")).alias("lines"), dropped.alias("dropped"))
    # The stretches between the lines that go.
    before, after = F.concat(F.array(F.lit(-1)), "dropped"), F.concat("dropped", F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(before, after, lambda i, j: F.slice("lines", i + 2, j - i - 1)))
    new = {"text": F.array_join(kept, "\n"), "n_lines": F.size("lines").cast("long"), "n_dropped": F.size("dropped").cast("long")}
    old = [name for name in docs.schema["row"].dataType.names if name not in new or name == "text"]
    return met.select(*[new["text"].alias("text") if name == "text" else F.col("row")[name].alias(name) for name in old],
                      *[new[name].alias(name) for name in ("n_lines", "n_dropped")])
