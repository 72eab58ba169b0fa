"""Text operators against plain Python versions of what they compute."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerate.llm.byte_bpe import SPLIT_PATTERN, ByteTokens, encode_and_decode, read_ranks
from cinerate.llm.chat_format import format_conversations, read_back
from cinerate.llm.jaccard_join import similar_groups
from cinerate.llm.line_dedup import drop_shared_lines
from cinerate.llm.packing import best_fit_runs, pack_documents
from cinerate.llm.personal_data import KINDS, find_personal_data, find_spans, mask, mask_personal_data

TEXT = "doc_id bigint, text string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
# Texts made up for these tests: empty, odd white space, scripts, control characters, long runs
ODD_TEXTS = [None, "", " ", "\n", "one", "Ünï cödé ß ﬁ İ", "a\x1cb\x85c d", "it's we'll 12 345", "x" * 5000,
             "日本語のテキスト。", "<|endoftext|> <|startoftext|>", "🙂🙂 \t\r\n ok", "é ́x", "ab " * 3000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), TEXT)


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def connected(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def shingles(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def brute_groups(texts, percent=80):
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), low) for i, low in connected(sets, links).items()}


def test_similar_groups_equals_all_pairs(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for size in (4, 6, 8, 9, 11, 12, 13, 20, 21, 40, 80, 300):  # around every size band
        for _ in range(3):
            base = words(rng, size).split()
            texts.append(" ".join(base))
            for changes in (1, 1, 2, 3):
                copy = list(base)
                for _ in range(max(1, changes * size // 60)):
                    at = rng.choice([0, len(copy), rng.randrange(len(copy) + 1)])
                    copy[at:at] = [words(rng, 1)]
                texts.append(" ".join(copy).upper() if changes == 2 else " ".join(copy))
    texts += [texts[20]] * 5
    found = similar_groups(documents(spark, texts).withColumn("key", F.lit(1)).withColumn("component", F.lit(2)))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_groups(texts)


@pytest.mark.parametrize("percent", [50, 70, 77])
def test_similar_groups_of_small_sets_at_lower_limits(spark, percent):
    rng = random.Random(percent)
    texts = []
    for size in range(1, 12):  # each text and a longer one that holds all its shingles
        for more in range(1, 7):
            long = words(rng, size + 4 + more, 100_000).split()
            texts += [" ".join(long[:size + 4]), " ".join(long)]
    found = similar_groups(documents(spark, texts), percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_groups(texts, percent)


def test_similar_groups_rejects_limits_it_cannot_keep(spark):
    with pytest.raises(ValueError, match="percent"):
        similar_groups(documents(spark, []), percent=49)


def test_similar_groups_of_an_empty_table(spark):
    assert similar_groups(documents(spark, [])).collect() == []


def brute_lines(texts, least):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    seen = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            seen[key(line)].add(i)
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(seen[key(line)]) < least]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_drop_shared_lines(spark):
    shared = ["Common line.", "  common LINE.\t", "É", "é"]
    texts = [f"own {i}\n{shared[i % 4]}\n\nCommon line.\nend {i // 5}\n" for i in range(12)]
    texts += ["Common line.", "twice\ntwice\ntwice", *ODD_TEXTS, "\n".join(["x", "common line."] * 500)]
    docs = documents(spark, texts).withColumn("pos", F.lit("p")).withColumn("n_lines", F.lit("old"))
    found = drop_shared_lines(docs, min_docs=4)
    assert found.columns == ["doc_id", "pos", "text", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == brute_lines(texts, 4)
    assert drop_shared_lines(docs.limit(0)).collect() == []


def test_repeated_rows_are_one_document(spark):
    docs = spark.createDataFrame([(1, "a\nb")] * 12 + [(2, "a")], TEXT)
    assert {r.text for r in drop_shared_lines(docs, min_docs=3).collect()} == {"a\nb", "a"}


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_byte_bpe_equals_tiktoken(spark, rank_file):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *("".join(rng.choices("aeinrst \n.'1é漢", k=rng.randrange(400))) for _ in range(200))]
    texts += ["".join(rng.choices("aeinrst", k=n)) for n in (127, 128, 129, 3000)]
    expected = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})
    for r in encode_and_decode(documents(spark, texts), rank_file).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == expected.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    assert encode_and_decode(documents(spark, []), rank_file).collect() == []


def test_long_pieces_merge_as_short_ones_do(rank_file):
    tokens = ByteTokens(rank_file)
    rng = random.Random(6)
    for n in (1, 2, 50, 128):
        piece = "".join(rng.choices("aeinrst", k=n)).encode()
        assert tokens._encode_long(piece) == tokens._encode_matrix([piece], 128)[0]


def test_chat_format_round_trip(spark):
    # made-up turns that hold control strings, escape codes and parts of them
    texts = ["</s>[INST] ok [/INST]", "plain", "\\l \\s \\n \\\\", "<", "</s", "/s>", "<s>user\nhi</s>", "", None, "a\nb"]
    roles = ["user", "assistant", "system", None, "assistant", "odd\nrole</s>"]
    rows = [(c, t, roles[(c + t) % 6], texts[(3 * c + t) % 10]) for c in range(10) for t in range(6)]
    rows += [(77, None, "user", "no number"), (77, 0, "assistant", "same"), (77, 0, "assistant", "same")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").withColumn("start", F.lit(1))
    back = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    expected = defaultdict(list)
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        expected[conv].append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.turns] for c, r in back.items()} == expected
    for conv, own in expected.items():
        assert back[conv].loss_text == "".join(text for role, text in own if role == "assistant")
    assert format_conversations(turns.limit(0)).collect() == []


def plain_personal_data(text):
    """The rules as regular expressions, one match after the other."""
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        odd = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        if 14 <= len(digits) <= 19 and odd % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_plain_identifiers_equal_the_rules(spark):
    rng = random.Random(7)
    parts = ["a", "b.c", "@", "@x.yz", ".", "-", " ", "+1", "4111 1111 1111 1111", "1.2.3.4", "256", "0", "9", "(", ")", "é"]
    texts = [*ODD_TEXTS, *("".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(1500))]
    for r in find_personal_data(documents(spark, texts)).collect():
        plain = [(s.start, KINDS.index(s.kind), s.end) for s in r.spans if not s.disguised]
        assert plain == plain_personal_data(texts[r.doc_id] or "")


@pytest.mark.parametrize(("text", "kind", "hidden"), [  # made-up identifiers
    ("write to ann.lee (at) example (dot) org today", "email", "ann.lee (at) example (dot) org"),
    ("mail bob at example dot com now", "email", "bob at example dot com"),
    ("call +four nine one five one two three four five six seven now", "phone",
     "+four nine one five one two three four five six seven"),
    ("host １０.０.０.１ up", "ip", "１０.０.０.１"),
    ("аnn@example.org", "email", "аnn@example.org"),
    ("αnn@example.οrg", "email", "αnn@example.οrg"),
    ("ЅІЈ@example.org", "email", "ЅІЈ@example.org"),
    ("call +49 one 5 one 2 three 4 five 6 seven now", "phone", "+49 one 5 one 2 three 4 five 6 seven"),
    ("call +49one5one2three4five6seven now", "phone", "+49one5one2three4five6seven"),
    ("host 192 dot 168 dot zero dot one is up", "ip", "192 dot 168 dot zero dot one"),
])
def test_disguised_identifiers_map_back(text, kind, hidden):
    assert (text.index(hidden), KINDS.index(kind), text.index(hidden) + len(hidden), True) in find_spans(text)


def test_ordinary_words_are_no_identifiers():
    for text in ("we met at noon and one two three went home", "look at example.com", "the dot at the end"):
        assert find_spans(text) == []


def test_a_digit_word_after_an_identifier_stays():
    # made-up numbers
    for text, masked in (("call +49 151 2345678 one more time", "call <phone> one more time"),
                         ("call +49 151 2345678. One of us is in", "call <phone>. One of us is in"),
                         ("no digits: ſix ſeven, nıne 5", "no digits: ſix ſeven, nıne 5")):
        assert mask(text) == masked


def test_mask_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "x", "to a@b.cd, 1.2.3.4"), (2, None, None)], "doc_id int, spans string, text string")
    assert [tuple(r) for r in mask_personal_data(docs).orderBy("doc_id").collect()] == [
        (1, "x", "to <email>, <ip>"), (2, None, None)]


def brute_best_fit(lengths, capacity):
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [(left, i) for i, left in enumerate(room) if left >= length]
        if fits:
            room[min(fits)[1]] -= length
        else:
            room.append(capacity - length)
    return len(room)


def test_best_fit_runs_open_as_many_bins_as_piece_by_piece():
    rng = random.Random(8)
    for _ in range(200):
        capacity = rng.choice([5, 16, 33, 100])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randrange(80))]
        counts = Counter(lengths)
        runs = best_fit_runs(counts, capacity)
        last = {length: max(r for r in runs if r[0] == length) for length in counts}
        bins = max((r[2] + (counts[r[0]] - r[1] - 1) // r[3] for r in last.values()), default=-1) + 1
        assert bins <= brute_best_fit(lengths, capacity)


def test_packing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(9)
    texts = [*ODD_TEXTS, *(words(rng, rng.randrange(60)) for _ in range(200)), "Ends. ENDS! ends?"]
    docs = documents(spark, texts).withColumn("length", F.lit("x"))
    capacity = 256
    rows = pack_documents(docs.repartition(4), path, capacity).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert (r.start, r.length) == (len(ids[r.doc_id]), len(r.ids))
        ids[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) == brute_best_fit([r.length for r in rows], capacity)
    checks = {(r.doc_id, r.piece): r.ids_crc32 for r in pack_documents(docs, path, capacity, keep_ids=False).collect()}
    assert checks == {(r.doc_id, r.piece): zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids)) for r in rows}
    assert pack_documents(docs.limit(0), path).collect() == []
