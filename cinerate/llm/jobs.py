"""Jobs that apply each operator of this package to its whole table below a folder.

Each takes ``(spark, base_dir)`` and reads ``<base_dir>/<table>.parquet``. Results are
digests (counts, hashes, scores) that can be compared between runs; the operators
themselves return texts, spans, ids and groups. Tokenizer files come from the folder
in the environment variable TOKENIZER_DIR unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.llm.byte_bpe import encode_and_decode
from cinerate.llm.jaccard_join import similar_groups
from cinerate.llm.line_dedup import drop_shared_lines
from cinerate.llm.near_vectors import link_vectors
from cinerate.llm.packing import pack_documents
from cinerate.llm.personal_data import KINDS, find_personal_data
from cinerate.llm.quality import fit_quality, score_quality
from cinerate.llm.toxicity import fit_toxicity, score_toxicity
from cinerate.llm.vector_search import nearest_vectors
from cinerate.llm.warc import read_archives, write_archives
from cinerate.store import new_version, publish

GOOD_SCORE = 0.7
TOXIC_SCORE = 0.5


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder`` or else in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """Which of ``parts`` parts a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate vectors: links at a cosine of 0.95 or more, groups, and the one row kept of each."""
    return (link_vectors(read(spark, base_dir, "embeddings"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def token_digests(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = rank_file or tokenizer_path("byte_bpe_multi_50k.tiktoken")
    return encode_and_decode(read(spark, base_dir, "documents"), path).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is divisible by 100."""
    vectors = read(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return similar_groups(read(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out of the fit."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    scored = score_quality(docs, fit_quality(docs, labels.where(fold(4) != 2)))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out of the fit."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(fold(5) != 0)))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of those written plainly."""
    found = find_personal_data(read(spark, base_dir, "documents"))
    plain = found.withColumn("plain", F.filter("spans", lambda s: ~s.disguised))
    counts = [F.size(F.array_remove(F.transform("plain", lambda s: s.kind != kind), True)).cast("bigint")
              .alias(f"n_{kind}") for kind in KINDS]
    return plain.select("doc_id", *counts, F.sha2(_joined(F.col("plain")), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def shared_line_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of every document, how many of them ten or more documents share, and a digest of the rest."""
    return drop_shared_lines(read(spark, base_dir, "documents"), min_docs=10, min_chars=1).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    path = tokenizer_file or tokenizer_path("word_bpe_49k.json")
    return pack_documents(read(spark, base_dir, "documents"), path, capacity=4096, end_id=1, keep_ids=False)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all pages as WARC archives and list the records read back from them.

    The archives stay in the store (job ``page_archive``). Pages with the payload of a
    later page refer to that one.
    """
    folder = new_version(spark, base_dir, "page_archive")
    pages = read(spark, base_dir, "pages")
    write_archives(pages, os.path.join(folder, "warc"))
    publish(spark, folder)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, "([0-9-]+)>$", 1).try_cast(pages.schema["page_id"].dataType)

    return (read_archives(spark, os.path.join(folder, "warc")).where(F.col("problem").isNull())
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to")))
