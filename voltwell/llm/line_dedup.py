"""Removal of lines that many documents share, such as menus and notices, in DataFrame operations only.

Every line becomes a short digest of its normalised form.  Documents are counted per digest, and the places of frequent
lines go back to their documents, where the other lines are put together again in order.  Texts move once, to meet
those places; all other steps handle digests.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltwell.llm.shared import stored

#: Blank, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case; other letters stay as they are."""
    bare = F.btrim(line, F.lit(BLANKS))
    only_ascii = F.octet_length(bare) == F.length(bare)
    return F.when(only_ascii, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def _lines(docs: DataFrame, min_length: int) -> DataFrame:
    """``id``, ``text_key``, ``position`` and ``digest`` of every line whose key has ``min_length`` characters or more."""
    lines = docs.select("id", "text_key", F.posexplode("lines").alias("position", "line"))
    long_enough = F.length(F.btrim("line", F.lit(BLANKS))) >= min_length
    digest = F.unhex(F.md5(line_key(F.col("line")).cast("binary")))
    return lines.where(long_enough).select("id", "text_key", "position", digest.alias("digest"))


def without_frequent_lines(docs: DataFrame, min_docs: int = 10, min_length: int = 1, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text`` (the lines that stay), ``n_lines`` (before) and ``n_dropped``.

    A line goes from every document if its key has at least ``min_length`` characters and stands in at least
    ``min_docs`` documents, however often in each.  Rows with the same id count as one document, those without an id
    too; each row still gets its own result.  A null text is an empty one, and an empty text is one empty line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"),
                       F.split(text, "\n", -1).alias("lines"))
    lines = _lines(docs, min_length)
    frequent = lines.select("digest", "id").distinct().groupBy("digest").count().where(F.col("count") >= min_docs)
    # A stored table has no partitioning of its own, so that Spark can split a line that most documents hold.
    frequent = stored(frequent.select("digest"), "frequent-lines")
    dropped = (lines.join(frequent, "digest").groupBy("id", "text_key").agg(F.collect_set("position").alias("dropped"))
               .select(F.col("id").alias("from_id"), F.col("text_key").alias("from_key"), "dropped"))
    same = docs["id"].eqNullSafe(dropped["from_id"]) & (docs["text_key"] == dropped["from_key"])
    n_lines, n_dropped = F.size("lines"), F.coalesce(F.size("dropped"), F.lit(0))
    staying = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    kept = F.array_join(F.transform(staying, lambda i: F.get("lines", i)), "\n")
    return docs.join(dropped, same, "left").select(
        F.col("id").alias("doc_id"), kept.alias("text"), n_lines.cast("long").alias("n_lines"),
        F.greatest(n_dropped, F.lit(0)).cast("long").alias("n_dropped"))
