"""The corpus pipeline as a whole."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_pipeline_of_empty_tables(spark, tmp_path):
    for table, columns in (("documents", COLUMNS), ("labels", "doc_id bigint, toxic int, quality int")):
        spark.createDataFrame([], columns).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(5)

    def plain():
        """A made-up text of 40 short words."""
        return " ".join("".join(rng.choice(part) for part in ("bdfklm", "aeiou", "nprst", "aeiou")) for _ in range(40))

    texts = {i: plain() for i in range(90)}
    toxic = {i for i in texts if i % 3 == 0}
    for i in toxic:
        texts[i] += " zorgle"  # a made-up insult
    shared = "Subscribe to our letter"
    clean = sorted(set(texts) - toxic)
    wanted = {i: texts[i] for i in clean}
    for i in clean[:12]:
        texts[i] = f"{shared}\n{texts[i]}"
    texts[clean[20]] += "\nwrite to ann@example.org"  # made-up address
    wanted[clean[20]] += "\nwrite to <email>"
    texts |= {200: wanted[clean[30]], 201: wanted[clean[31]] + " more", 202: None, 203: "", 204: shared}
    wanted |= {202: "", 203: "", 204: ""}

    rows = [(i, text, "en", "made up", len(text or ""), "extra") for i, text in texts.items()]
    spark.createDataFrame(rows, f"{COLUMNS}, component_id string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i in toxic)) for i in range(90)], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for i, text in wanted.items()}
