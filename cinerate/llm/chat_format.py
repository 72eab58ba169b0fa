"""Render conversations as training text that a parser can read back exactly.

A turn is ``<s>`` role, line feed, text, ``</s>``. A backslash codes what a text
may not hold: ``\\l`` is ``<``, ``\\n`` a line feed in a role, ``\\s`` a backslash.
Each turn is first rendered as it is and parsed again; only if the parser does not
give back the same role and text are they escaped. A turn that survives alone also
survives beside others, as the parser ends it at its first ``</s>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"


def _replace(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column) -> Column:
    """Code every character that a control string could start with."""
    return _replace(text, ("\\", "\\s"), ("<", "\\l"))


def unescape(text: Column) -> Column:
    """Undo ``escape``, for roles too."""
    return _replace(text, ("\\n", "\n"), ("\\l", "<"), ("\\s", "\\"))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(BEGIN), role, F.lit("\n"), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation, in order."""
    def turn(part: Column) -> Column:
        line = F.position(F.lit("\n"), part)
        return F.struct(unescape(part.substr(F.lit(len(BEGIN) + 1), line - len(BEGIN) - 1)).alias("role"),
                        unescape(part.substr(line + 1, F.length(part))).alias("text"))

    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render each conversation of ``turns`` (conv_id, turn, role, text) as one text.

    Returns conv_id, ``formatted``, and ``loss_spans`` (start and end in code points,
    end exclusive): the assistant's texts, on which a model is trained. Turns go by
    number, those without one last, ties by role and text; repeated rows are repeated
    turns. A null role or text is empty. Other columns are left out.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    as_is = _render(F.col("role"), F.col("text"))
    same = parse_turns(as_is).eqNullSafe(F.array(F.struct("role", "text")))
    written = source.select(
        "conv_id", "turn", "role", "text",
        F.when(same, F.struct("role", "text")).otherwise(F.struct(
            _replace(escape(F.col("role")), ("\n", "\\n")).alias("role"),
            escape(F.col("text")).alias("text"))).alias("out"))
    rendered = written.withColumn("piece", _render(F.col("out.role"), F.col("out.text")))
    earlier = (Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
               .rowsBetween(Window.unboundedPreceding, -1))
    begin = F.col("start") + len(BEGIN) + F.length("out.role") + 1
    placed = rendered.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)))
    return (placed
            .select("conv_id", F.struct("start", "piece", F.when(F.col("role") == "assistant", F.struct(
                begin.alias("start"), (begin + F.length("out.text")).alias("end"))).alias("span")).alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.array_join("turns.piece", "").alias("formatted"),
                    F.filter("turns.span", lambda span: span.isNotNull()).alias("loss_spans")))


def read_back(formatted: DataFrame) -> DataFrame:
    """What rendered conversations say: conv_id, formatted, ``turns`` (role, text) and ``loss_text``.

    The loss text is everything under the loss spans, unescaped, with nothing between.
    """
    def under(span: Column) -> Column:
        return unescape(F.col("formatted").substr(span.start.cast("int") + 1, (span.end - span.start).cast("int")))

    return formatted.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
                            F.array_join(F.transform("loss_spans", under), "").alias("loss_text"))
