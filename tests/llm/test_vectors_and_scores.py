"""Vector operators against brute force, classifiers against held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerate.llm import near_vectors
from cinerate.llm.near_vectors import link_vectors, table_masks
from cinerate.llm.quality import fit_discriminant, fit_quality, score_quality
from cinerate.llm.toxicity import drop_toxic, fit_toxicity, fit_weights, score_toxicity
from cinerate.llm.vector_search import nearest_vectors

VECTOR = "vec_id bigint, embedding array<float>"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((400, 24))
    x = np.vstack([x, x[:60] + 0.05 * rng.standard_normal((60, 24)), np.tile(x[5], (9, 1)), 3 * x[6:8]])
    x = np.vstack([x, x[9] + 0.05 * rng.standard_normal((300, 24))]).astype(np.float32)
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [None] + [1.0] * 23, [1.0, 2.0], []]
    return [(i, v) for i, v in enumerate([*x.tolist(), *odd])], x.astype(np.float64)


def test_links_equal_all_pairs(spark, rows):
    rows, x = rows
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    low = np.arange(len(x))
    while (new := np.minimum(low, np.where(near, low, len(x)).min(axis=1))).tolist() != low.tolist():
        low = new
    found = {r.vec_id: r for r in link_vectors(
        spark.createDataFrame(rows, VECTOR).withColumn("component", F.lit("x"))).collect()}
    assert len(found) == len(rows)
    links = np.array([found[i].n_links for i in range(len(x))])
    assert (links <= near.sum(axis=1)).all()
    assert links.sum() >= 0.95 * near.sum()
    assert np.mean([found[i].component_id == low[i] for i in range(len(x))]) > 0.98
    for i in range(len(x), len(rows)):
        assert (found[i].n_links, found[i].component_id) == (0, i)
    assert link_vectors(spark.createDataFrame([], VECTOR)).collect() == []


def test_links_of_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(11)
    x = rng.standard_normal((1500, 64)) / 8
    x[:, 0] += 1.5  # vectors without a link have a cosine of about 0.7
    x = np.vstack([x, x + 0.535 * rng.standard_normal(x.shape) / 8])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    cosine = unit @ unit.T
    assert 0.65 < np.median(cosine) < 0.75
    near = np.triu(cosine >= 0.95, 1).sum() * 2
    found = link_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id bigint, embedding array<double>"))
    links = found.agg(F.sum("n_links")).first()[0]
    assert near > 1000
    assert 0.95 * near <= links <= near


def test_vectors_of_every_length_take_part(spark):
    vectors = spark.createDataFrame([
        (1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [0.0, 0.0, 2.0]),
        (5, [1.0, 0.0]), (6, [2.0, 0.1]), (7, [-1.0, 0.0]), (8, [3.0])], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(vectors).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4), 5: (1, 5), 6: (1, 5), 7: (0, 7), 8: (0, 8)}
    near = {(r.query_id, r["rank"]): r.vec_id for r in nearest_vectors(vectors, vectors.where("vec_id in (1, 5, 8)")).collect()}
    assert near == {(1, 1): 2, (1, 2): 3, (1, 3): 4, (5, 1): 6, (5, 2): 7}


def test_the_smallest_vector_of_an_id_is_searched(spark):
    vectors = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 3.0]), (2, [0.0, 2.0]), (2, None)], VECTOR)
    assert [(r.vec_id, r.score) for r in nearest_vectors(vectors, vectors.where("vec_id = 1")).collect()] == [(2, 1.0)]


@pytest.mark.parametrize("left_out", [1, 2, 4, 8])
@pytest.mark.parametrize("bits", [1, 8, 13, 24, 31, 64])
def test_substrings_that_differ_in_one_bit_share_a_table(bits, left_out):
    masks = table_masks(bits, left_out)
    for bit in range(bits):
        part, flip = bit // 16, 1 << 15 - bit % 16
        assert sum(own == part and not mask & flip for own, mask in masks) == 1


def test_nearest_vectors_find_almost_all(spark, rows):
    rows, x = rows
    vectors = spark.createDataFrame(rows, VECTOR)
    found = nearest_vectors(vectors, vectors.where("vec_id % 10 = 0"), k=5).collect()
    hits = total = 0
    for q in range(0, len(x), 10):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], [distance[r.vec_id] for r in own], rtol=1e-12)
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        best = [i for i in np.lexsort((np.arange(len(x)), distance)) if i != q][:5]
        hits, total = hits + len({r.vec_id for r in own} & set(best)), total + 5
    assert hits >= 0.9 * total
    few = vectors.where("vec_id < 3")
    assert nearest_vectors(few, few).count() == 6
    assert nearest_vectors(few.limit(0), few.limit(0)).collect() == []


def texts(rng, n, insult):
    """Made-up sentences; every third one holds a made-up insult, some name a group."""
    out = []
    for i in range(n):
        words = [f"{rng.choice('bdfklmnprst')}{rng.choice('aeiou')}{rng.choice('bdfklmnprst')}" for _ in range(40)]
        words[3] = rng.choice(["women", "men", "muslim", "christian", "people", "people"])
        if i % 3 == 0:
            words[rng.randrange(40)] = insult + rng.choice(["", "er", "ing", "s."])
            words[3] = "women"
        out.append((i, " ".join(words) + ".", int(i % 3 == 0)))
    return out


def test_toxicity_does_not_hinge_on_groups(spark):
    rng = random.Random(1)
    rows = texts(rng, 600, "zorgle")
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, "women met"), (901, None), (902, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5] + [(901, None)], "doc_id bigint, toxic int")
    model = fit_toxicity(docs, labels)
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(score) == len(rows) + 3
    held_out = [r for r in rows if r[0] % 5 == 0]
    assert np.mean([(score[i] >= 0.5) == bool(toxic) for i, _, toxic in held_out]) > 0.95
    assert max(score[900], score[901], score[902]) < 0.5
    kept = drop_toxic(docs.withColumn("score", F.lit("x")), model)
    assert kept.columns == ["doc_id", "text", "score"]
    assert {r.doc_id for r in kept.collect()} == {i for i, s in score.items() if s < 0.5}


def test_swap_penalty_moves_weight_from_groups_to_insults():
    # features 0 and 1 name groups that are swapped with each other, 2 is an insult found in most toxic texts
    rows = [{0, 2}] * 40 + [{0}] * 10 + [{1}] * 45 + [{1, 2}] * 5
    label = np.array([1] * 50 + [0] * 45 + [1] * 5)
    swapped = [{1 - f if f < 2 else f for f in row} for row in rows]
    plain, _ = fit_weights(rows, label, swapped, 3, swap_penalty=0.0)
    fair, bias = fit_weights(rows, label, swapped, 3)
    assert plain[0] - plain[1] > 2
    assert abs(fair[0] - fair[1]) < 0.25 * (plain[0] - plain[1])
    assert fair[2] + bias > 0 > bias


def test_discriminant_equals_normal_densities():
    rng = np.random.default_rng(3)
    x = np.vstack([rng.standard_normal((80, 3)) * [1, 2, 3], rng.standard_normal((50, 3)) + [1, 0, 2]])
    label = np.repeat([0, 1], [80, 50])
    model = fit_discriminant(x, label, shrinkage=0.2)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    density = []
    for k in (0, 1):
        own = z[label == k]
        spread = sum(np.outer(r, r) for r in own - own.mean(axis=0)) / len(own)
        spread = 0.8 * spread + 0.2 * np.trace(spread) / 3 * np.eye(3)
        density.append([-0.5 * (r @ np.linalg.inv(spread) @ r + np.log(np.linalg.det(spread))) for r in z - own.mean(axis=0)])
    ratio = np.subtract(density[1], density[0])
    assert np.allclose(model.log_ratio(x), ratio, atol=1e-3)
    assert (np.argsort(model.score(x)) == np.argsort(model.log_ratio(x))).mean() > 0.95


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([0, 0], 0.0), ([1, 1], 1.0)])
def test_scores_without_both_labels(spark, labels, score):
    docs = spark.createDataFrame([(0, "one text"), (1, "another"), (2, None)], "doc_id bigint, text string")
    marked = spark.createDataFrame([(i, x, x) for i, x in enumerate(labels)], "doc_id bigint, toxic int, quality int")
    toxicity, quality = fit_toxicity(docs, marked), fit_quality(docs, marked)
    for found in (score_toxicity(docs, toxicity), score_quality(docs, quality)):
        assert [r.score for r in found.collect()] == pytest.approx([score] * 3)
    assert drop_toxic(docs, toxicity).count() == 3
    none = docs.limit(0)
    assert score_toxicity(none, fit_toxicity(none, marked)).collect() == []
    assert score_quality(none, fit_quality(none, marked)).collect() == []


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i, text, _ in texts(rng, 600, "tin"):
        kind = i % 4  # made-up junk: shouting, symbols, repetition
        junk = [text, text.upper().replace(" ", "!! "), text.replace(" ", " $$% | "), " ".join([text[:3]] * 60)][kind]
        rows.append((i, junk, int(kind == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 7], "doc_id bigint, quality int")
    score = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all(0 <= s <= 1 for s in score.values()) and len(score) == len(rows) + 2
    assert np.mean([(score[i] >= 0.7) == bool(good) for i, _, good in rows if i % 7 == 0]) > 0.95


def test_links_do_not_depend_on_the_number_of_bits_left_out(spark, monkeypatch):
    # made-up vectors in pairs whose cosine lies about the limit, so that one rotation misses some links
    rng = np.random.default_rng(8)
    x = rng.standard_normal((1500, 48))
    x = np.vstack([x, x + 0.3 * rng.standard_normal(x.shape)])
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id bigint, embedding array<double>")
    found = []
    for left_out in (8, 2):
        monkeypatch.setattr(near_vectors, "bits_left_out", lambda rows, n=left_out: n)
        found.append(sorted(map(tuple, link_vectors(vectors, rotations=1).collect())))
    assert found[0] == found[1]
    assert any(links for _, links, _ in found[0])
