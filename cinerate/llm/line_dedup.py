"""Drop lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerate.session import materialize

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What makes two lines the same: no ASCII white space at the ends, A-Z as a-z.

    ``lower`` does the same as ``translate`` to ASCII text, and far faster.
    """
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, LETTERS, LETTERS.lower()))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove from every text the lines found in at least ``min_docs`` documents.

    Lines are compared by ``line_key``; keys shorter than ``min_chars`` code points
    always stay, and so do all other lines, in order, joined by a line feed. A null
    or empty text is one empty line. Rows that repeat a doc_id count as one document,
    and each of them loses its own lines. Returns the columns of ``docs`` with the
    new ``text``, and n_lines (before dropping) and n_dropped, which replace columns
    of these names.

    Only line positions and 128-bit hashes are shuffled to find the shared lines; a
    text moves once, to meet the positions that it loses.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # hashed before the lines are listed: beside posexplode, every line would hash the whole text again
    hashed = docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("content"))
    lines = materialize(
        hashed.select("doc_id", "content", F.posexplode(F.split("text", "\n")))
        .withColumn("key", line_key(F.col("col")))
        .where(F.length("key") >= max(1, min_chars))
        .select("doc_id", "content", "pos", F.unhex(F.md5("key")).alias("key")), "line-keys")
    # stored, so that Spark can split the join where one line has very many positions
    shared = materialize(lines.groupBy("key").agg(F.count_distinct(F.struct("doc_id")).alias("docs"))
                         .where(F.col("docs") >= min_docs).select("key"), "shared-lines")
    lost = (lines.join(shared, "key", "left_semi")
            .groupBy(F.col("doc_id").alias("lost_id"), F.col("content").alias("lost_content"))
            .agg(F.collect_set("pos").alias("lost_lines")))

    def without(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("lost_lines"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # the one-element array binds the split lines once for all positions that stay
    kept = F.when(F.col("lost_lines").isNull(), text).otherwise(
        F.get(F.transform(F.array(F.split(text, "\n")), without), F.lit(0)))
    others = [F.col(f"docs.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return (docs.alias("docs")
            .join(lost, F.col("docs.doc_id").eqNullSafe(F.col("lost_id"))
                  & (F.unhex(F.md5(F.coalesce(F.col("docs.text"), F.lit("")))) == F.col("lost_content")), "left")
            .select(*others,
                    kept.alias("text"),
                    (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1)
                    .cast("bigint").alias("n_lines"),
                    F.coalesce(F.size("lost_lines"), F.lit(0)).cast("bigint").alias("n_dropped")))
