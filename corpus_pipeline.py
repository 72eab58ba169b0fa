"""From raw documents to packed training sequences.

Stages run in order; each works on what the one before it kept, written as Parquet
below the shared checkpoint folder. All but the last return the columns of the
``documents`` table (doc_id, text, lang, source, n_chars, and any others it has).
Null and empty texts pass every stage and end up as a lone end token; empty tables
give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.llm.jaccard_join import similar_groups
from cinerate.llm.jobs import fold, read, tokenizer_path
from cinerate.llm.line_dedup import drop_shared_lines
from cinerate.llm.packing import pack_documents
from cinerate.llm.personal_data import mask_personal_data
from cinerate.llm.toxicity import drop_toxic, fit_toxicity
from cinerate.session import materialize


def _with_text_of(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars counted again."""
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects; without labels of both kinds it rejects none."""
    return drop_toxic(docs, fit_toxicity(docs, read(spark, sf_dir, "labels").where(fold(5) != 0)))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share; a document may end up empty."""
    return _with_text_of(drop_shared_lines(docs), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near duplicates.

    Documents without words are in no group, so all of them stay.
    """
    return docs.join(similar_groups(docs).where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_text_of(mask_personal_data(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack everything that is left; one row per piece, with its ids."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_identifiers),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
