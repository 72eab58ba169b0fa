"""Parsing of '::'-delimited rating and catalogue text.

Rating lines read ``user_id::item_id::rating::epoch_s``; catalogue lines read
``item_id::title::genres``. Landed drop files arrive as rows of
``(file_name, line_no, line, landed_at)``; a file may land twice, so every file
position is counted once, with its earliest landing.

All parsing is column expressions (regex tests and ``try_cast``), so a bad line
never fails a task: it is routed to quarantine with the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.columns import is_valid
from cinerate.sources.tables import RATINGS_SCHEMA

# Characters trimmed from both ends of a landed line: space, tab and carriage return.
TRIM_CHARS = " \t\r"
BYTE_ORDER_MARK = "\ufeff"

UNSIGNED_INT_RE = r"^[0-9]+$"
DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Quarantine reasons, in the order they are checked.
REASONS = ("blank", "field_count", "bad_number", "invalid_value")


def first_landing(feed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no) with its earliest landed_at and that landing's line.

    A file that lands again later is a copy; keeping the earliest landing makes
    reloading a file a no-op. Partial aggregation collapses copies map-side.
    """
    first = F.min(F.struct(F.col("landed_at"), F.col("line"))).alias("first")
    return (feed.groupBy("file_name", "line_no").agg(first)
            .select("file_name", "line_no",
                    F.col("first.landed_at").alias("landed_at"),
                    F.col("first.line").alias("line")))


def clean_line(line: Column, drop_bom: bool = True) -> Column:
    """Drop one leading byte-order mark, then trim spaces, tabs and CR at both ends."""
    text = F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "") if drop_bom else line
    return F.btrim(text, F.lit(TRIM_CHARS))


def _unsigned_bigint(text: Column) -> Column:
    """The text as BIGINT when it is an unsigned decimal integer within range, else NULL."""
    return F.when(text.rlike(UNSIGNED_INT_RE), text.try_cast("bigint"))


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_RE), text.try_cast("double"))


def classify_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse rating lines and attach the first rule each breaks.

    Adds ``user_id, item_id, rating, epoch_s`` (the parsed fields; only
    meaningful when ``reason`` is NULL or 'invalid_value') and ``reason``: NULL for a loadable line, otherwise one of ``REASONS``.
    Lines that parse but fail the validity rule keep their parsed values and
    get ``'invalid_value'``.
    """
    # Each stage is its own projection so the trimmed text and the split are
    # computed once per line rather than once per use.
    staged = (lines.withColumn("_text", clean_line(F.col(line_col)))
              .withColumn("_fields", F.split(F.col("_text"), "::", -1)))
    fields = F.col("_fields")
    parsed = staged.withColumns({
        "_n_fields": F.size(fields),
        "_u": _unsigned_bigint(F.get(fields, 0)),
        "_i": _unsigned_bigint(F.get(fields, 1)),
        "_r": _decimal(F.get(fields, 2)),
        "_e": _unsigned_bigint(F.get(fields, 3)),
    })
    four = F.col("_n_fields") == 4
    numbers_ok = (F.col("_u").isNotNull() & F.col("_i").isNotNull()
                  & F.col("_r").isNotNull() & F.col("_e").isNotNull())
    reason = (F.when(F.col("_text") == "", F.lit("blank"))
              .when(~four, F.lit("field_count"))
              .when(~numbers_ok, F.lit("bad_number"))
              .when(~is_valid("_r", "_e"), F.lit("invalid_value")))
    # The one-row ``inline`` is a generator: filters on ``reason`` downstream
    # stay above it instead of being inlined, copy by copy, into the scan.
    result = F.struct(F.col("_u").alias("user_id"), F.col("_i").alias("item_id"),
                      F.col("_r").alias("rating"), F.col("_e").alias("epoch_s"),
                      reason.alias("reason"))
    return parsed.select(*lines.columns, F.inline(F.array(result)))


def read_rating_lines(feed: DataFrame) -> DataFrame:
    """Typed rating rows from landed lines, one per file position, earliest landing.

    Lines that parse are kept even when their values fail the validity rule;
    callers filter with ``is_valid`` where they need valid rows.
    """
    classified = classify_rating_lines(first_landing(feed))
    return (classified
            .where(F.col("reason").isNull() | (F.col("reason") == "invalid_value"))
            .select("file_name", "line_no", "landed_at", "user_id", "item_id", "rating", "epoch_s"))


def accepted_rating_lines(feed: DataFrame) -> DataFrame:
    """Parsed landed lines that also meet the validity rule: the new ratings."""
    return read_rating_lines(feed).where(is_valid("rating", "epoch_s"))


def quarantine_rating_lines(feed: DataFrame) -> DataFrame:
    """Landed lines that cannot be loaded, one per file position, with the first rule broken."""
    classified = classify_rating_lines(first_landing(feed))
    return (classified.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "landed_at", "line", "reason"))


def _split_movie_lines(feed: DataFrame) -> DataFrame:
    lines = first_landing(feed)
    text = clean_line(F.col("line"), drop_bom=False)
    parts = F.split(text, "::", 3)
    return lines.withColumns({
        "_text": text,
        "item_id": _unsigned_bigint(F.get(parts, 0)),
        "title": F.coalesce(F.get(parts, 1), F.lit("")),
        "genres": F.coalesce(F.get(parts, 2), F.lit("")),
    })


def read_movie_lines(feed: DataFrame) -> DataFrame:
    """Catalogue rows from landed lines: item id, title and genres.

    The line is trimmed and split at its first two '::'; further delimiters stay
    in genres and missing fields are the empty string. Blank lines and lines
    whose id is not an unsigned integer are left out.
    """
    return (_split_movie_lines(feed).where((F.col("_text") != "") & F.col("item_id").isNotNull())
            .select("file_name", "line_no", "landed_at", "item_id", "title", "genres"))


def quarantine_movie_lines(feed: DataFrame) -> DataFrame:
    """Landed catalogue lines that cannot be loaded, one per file position, with the first rule broken."""
    reason = F.when(F.col("_text") == "", F.lit("blank")).when(F.col("item_id").isNull(), F.lit("bad_number"))
    return (_split_movie_lines(feed).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "landed_at", "line", "reason"))


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Typed ratings from headerless ``user::item::rating::epoch`` text; empty fields are NULL.

    Every line is a row, whether or not its values are valid.
    """
    return spark.read.csv(path, schema=RATINGS_SCHEMA, sep="::", quote="", mode="PERMISSIVE")


def read_movie_text(spark: SparkSession, path: str) -> DataFrame:
    """The film catalogue from headerless ``item::title::genres`` text.

    A line splits at its first two '::', so later ones stay in genres; missing fields are
    the empty string. All spaces are kept.
    """
    parts = F.split("value", "::", 3)
    return spark.read.text(path).select(
        F.get(parts, 0).try_cast("bigint").alias("item_id"), F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"))
