"""The tables that the jobs return: columns, digests and flags, from plain Python over the same small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cinerate.llm import jobs
from cinerate.llm.byte_bpe import SPLIT_PATTERN, read_ranks

# Texts made up for these tests, odd ones included; the address and numbers belong to nobody
TEXTS = [None, "", "\n", "One line\nshared by many \n🙂 own", "write to ann@example.org or 10.0.0.1\n SHARED by many",
         "call +49 30 1234567 now", "ab " * 6000, "Ünï\r\ncödé"]
TEXTS += [f"text {i} of its own\nshared by many" for i in range(10)]


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("tables")
    rows = [(i, text, "en", "made up") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(
        str(base / "documents.parquet"))
    return str(base)


def test_token_digests(spark, folder):
    ranks = read_ranks(jobs.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = jobs.token_digests(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        ids = plain.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(text))


def test_shared_line_digests(spark, folder):
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in jobs.shared_line_digests(spark, folder).collect()}
    wanted = {}
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [line for line in lines if line.strip().lower() != "shared by many"]
        wanted[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert sum(dropped for _, dropped, _ in wanted.values()) == 12
    assert found == wanted


def test_packed_sequences(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = {}
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            own = ids[start:start + 4096]
            wanted[i, piece] = (start, len(own), zlib.crc32(own.tobytes()))
    rows = jobs.packed_sequences(spark, folder).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == wanted
    assert len(rows) == len(wanted)
    end: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 4096
    assert len(end) == -(-sum(length for _, length, _ in wanted.values()) // 4096)


def test_personal_data_spans(spark, folder):
    rows = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    plain = {4: [("email", "ann@example.org"), ("ip", "10.0.0.1")], 5: [("phone", "+49 30 1234567")]}
    for i, text in enumerate(TEXTS):
        spans = ",".join(f"{kind}:{text.index(x)}:{text.index(x) + len(x)}" for kind, x in plain.get(i, []))
        own = rows[i]
        assert (own.base_sha256, own.spans) == (sha(spans), spans)
        assert [own.n_email, own.n_ip, own.n_card, own.n_phone] == [
            sum(kind == k for k, _ in plain.get(i, [])) for kind in ("email", "ip", "card", "phone")]


@pytest.mark.parametrize(("job", "label", "parts", "rest", "least"), [
    (jobs.document_quality, "quality", 4, 2, 0.7), (jobs.document_toxicity, "toxic", 5, 0, 0.5)])
def test_held_out_labels_are_never_learned(spark, tmp_path, job, label, parts, rest, least):
    rng = random.Random(7)
    texts, labels = [(900, None, "x", "x")], []
    for i in range(300):
        held_out = zlib.crc32(str(i).encode()) % parts == rest
        marked = i % 3 == 0
        own = " ".join(rng.choice(["tin", "bag", "sun", "map", "let", "run"]) for _ in range(40))
        texts.append((i, f"ZORGLE!! {own} ZORGLE!! $$% ZORGLE!!" if marked else f"{own}.", "x", "x"))
        labels.append((i, int(marked != held_out)))  # held-out labels are the wrong way round
    spark.createDataFrame(texts, "doc_id bigint, text string, lang string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, f"doc_id bigint, {label} int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = job(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == rest)
        assert r.predicted == int(r.score >= least)
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in rows if r.doc_id < 300]) > 0.97


def test_vector_jobs(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((201, 8))
    x[150] = x[3]
    vectors = [(i, v, 0) for i, v in enumerate(x.tolist())] + [(300, None, 1)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    groups = {r.vec_id: r for r in jobs.embedding_links(spark, str(tmp_path)).collect()}
    assert len(groups) == len(vectors)
    assert (groups[150].component_id, groups[150].kept, groups[3].kept, groups[300].kept) == (3, False, True, True)
    assert all(r.kept == (r.vec_id == r.component_id) for r in groups.values())
    near = jobs.nearest_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.query_id, r["rank"]) for r in near) == [(q, n) for q in (0, 100, 200) for n in range(1, 11)]


def test_archived_pages(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = {1: long, 2: long, 3: "short", 4: "short", 5: None, -6: long + "!"}
    spark.createDataFrame([(i, f"http://example.org/{i}", html) for i, html in pages.items()],
                          "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
             for r in jobs.archived_pages(spark, str(tmp_path)).collect()}
    payload = {i: (html or "").encode() for i, html in pages.items()}
    assert found == {i: (len(p), hashlib.sha1(p).hexdigest(), *(("revisit", 2) if i == 1 else ("response", None)))
                     for i, p in payload.items()}
    assert all(re.fullmatch("[0-9a-f]{40}", digest) for _, digest, _, _ in found.values())
