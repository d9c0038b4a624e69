import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelwise.llm import mixing, vector_codes, whitening

NAN, INF = float("nan"), float("inf")


def _vectors(spark, count, width=32, seed=1):
    """Made-up vectors with repeated rows and ids, ties, and unusable ones, beside a clashing column."""
    rng = random.Random(seed)
    rows = [(i, [rng.choice((-1.5, 0.0, 0.25, rng.gauss(0, 1))) for _ in range(width)], rng.choice((None, 1, 2))) for i in range(count)]
    rows += [rows[3], (rows[4][0], rows[5][1], 1), (None, rows[6][1], None)]
    odd = [(900, None, 1), (901, [], 1), (902, [NAN] * width, 1), (903, [INF] * width, 1), (904, [None] + [0.0] * (width - 1), 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("x", F.lit("clash"))
    return rows, table


def _plain_codes(rows, parts=16, rounds=2):
    """Full searches in every round, written out."""
    rows = [(i, [math.floor(256 * np.float32(c)) for c in v], label) for i, v, label in rows]
    start = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:64]
    w = len(rows[0][1]) // parts
    cut = lambda v: [tuple(v[k * w:(k + 1) * w]) for k in range(parts)]
    books = [[cut(v)[p] for _, v, _ in start] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda part, book: min((far(part, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        held = [defaultdict(list) for _ in range(parts)]
        for _, v, _ in rows:
            for p, part in enumerate(cut(v)):
                held[p][best(part, books[p])[1]].append(part)
        for p in range(parts):
            for k, members in held[p].items():
                books[p][k] = tuple(sum(c) // len(members) for c in zip(*members))
    found = [[best(part, books[p]) for p, part in enumerate(cut(v))] for _, v, _ in rows]
    return Counter((i, tuple(k for _, k in f), sum(e for e, _ in f)) for (i, _, _), f in zip(rows, found))


@pytest.mark.parametrize("count", [300, 20])
def test_codes_equal_full_searches(spark, count):
    rows, table = _vectors(spark, count)
    coded, books = vector_codes.compress(table)
    assert Counter((r.id, tuple(r.codes), sum(r.errors)) for r in coded.collect()) == _plain_codes(rows)
    assert books.entries.shape == (16, min(64, count + 3), 2)


def test_odd_vector_tables(spark):
    _, table = _vectors(spark, 20)
    for nothing in (table.where("vec_id >= 900"), table.where("false")):
        coded, books = vector_codes.compress(nothing)
        assert coded.count() == 0 and books is None
        assert whitening.whiten(nothing).count() == 0
    mixed = table.select("vec_id", "label", F.slice("embedding", 1, F.when(F.col("vec_id") == 3, 16).otherwise(32)).alias("embedding"))
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress(mixed)
    with pytest.raises(ValueError, match="one length"):
        whitening.whiten(mixed)


def test_whitened_vectors_equal_an_eigendecomposition(spark):
    rows, table = _vectors(spark, 300)
    found = whitening.whiten(table, components=8).collect()
    x = np.floor(64 * np.array([v for _, v, _ in rows], np.float32).astype(float)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    exact = ((len(x) * x.astype(int) - x.astype(int).sum(axis=0)) ** 2).sum(axis=1)
    row_of = {int(d): i for i, d in enumerate(exact)}
    got = np.array([r.whitened for r in found])
    want = want[[row_of[r.deviation] for r in found]]
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-8
    assert np.allclose(found[0].explained, values[::-1][:8] / values.sum())
    assert found[0].identity_error < 1e-9 and {r.n for r in found} == {len(rows)}


def test_directions_without_variance_are_null(spark):
    flat = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i]) for i in range(5)], "vec_id long, embedding array<double>")
    found = whitening.whiten(flat).collect()
    assert all(r.whitened[0] is not None and r.whitened[1:] == [None, None] for r in found)
    alike = whitening.whiten(flat.where("vec_id = 1").union(flat.where("vec_id = 1"))).collect()
    assert [(r.n, r.deviation, r.whitened) for r in alike] == [(2, 0, [None] * 3)] * 2


def _plain_targets(sizes, weights=(3, 1, 2)):
    """Reshare the excess of full sources until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest, shares = total - sum(full.values()), sum(w for s, w in weight.items() if s not in full)
        level = {s: rest * w / shares for s, w in weight.items() if s not in full}
        above = {s: 2.0 * sizes[s] for s, t in level.items() if t > 2 * sizes[s]}
        if not above:
            return full | level
        full |= above


def _documents(spark):
    """Made-up documents: a source with a third of the words, a tiny one, odd texts and a clashing column."""
    rng = random.Random(5)
    text = lambda n: " \n".join(rng.choices(["one", "two x", "#3", "é"], k=n)) + " "
    rows = [(i, text(rng.randint(0, 300)), rng.choice(["a", "a", "B", "é", None])) for i in range(400)]
    rows += [(1000, text(9000), "a"), (1001, "word", "tiny"), (1002, None, "empty"), (1003, " \t", None), (None, "x y", "a"), (None, "x y", "a")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))


def test_mix_reaches_its_targets_with_disjoint_blocks(spark):
    rows, docs = _documents(spark)
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = Counter()
    for _, t, s in rows:
        sizes[s] += size(t)
    mixed = mixing.mix(docs, block_words=50, shard_words=4000)
    found = {r.source: r for r in mixed.sources.collect()}
    want = _plain_targets(sizes)
    assert found.keys() == want.keys() and all(abs(found[s].target - want[s]) < 1e-6 for s in want)
    pieces = mixed.pieces.collect()
    taken, used, shard_of = Counter(), Counter(), {}
    for p in pieces:
        taken[p.s] += p.words
        used.update((p.row, p["pass"], w) for w in range(p.start, p.start + p.words))
        assert shard_of.setdefault((p.s, p.block), p.shard) == p.shard
    assert max(used.values()) == 1
    assert all(taken[r.s] == r.taken and abs(r.taken - r.target) <= 0.5 for r in found.values())
    blocks, shards = Counter(shard_of.values()), -(-sum(taken.values()) // 4000)
    assert len(blocks) == shards and max(blocks.values()) - min(blocks.values()) <= 1
    again = mixing.mix(docs.repartition(3), block_words=50, shard_words=4000).pieces.where("id is not null").collect()
    key = lambda p: (p.id, p["pass"], p.start, p.words, p.shard, p.order)
    assert sorted(map(key, again)) == sorted(key(p) for p in pieces if p.id is not None)


def test_mixed_texts_are_the_documents_words(spark):
    rows, docs = _documents(spark)
    texts = mixing.mixed_texts(docs, mixing.mix(docs, block_words=50)).orderBy("id", "pass", "start").collect()
    whole = defaultdict(str)
    for r in texts:
        whole[r.id, r["pass"]] += r.text
    originals = {i: t for i, t, _ in rows}
    assert all(originals[i].startswith(t) for (i, _), t in whole.items())
    assert sum(t == originals[i] for (i, _), t in whole.items()) > 400
    assert mixing.mix(docs.where("false")).pieces.count() == 0


def test_drawn_counts_follow_the_hypergeometric_distribution(spark):
    n, marked, draws = 60, 20, 25
    rows = spark.range(40_000).select(mixing.hypergeometric(
        F.lit(n), F.lit(marked), F.lit(draws), F.col("id") / 40_000).alias("k")).groupBy("k").count().collect()
    for r in rows:
        exact = math.comb(marked, r.k) * math.comb(n - marked, draws - r.k) / math.comb(n, draws)
        assert abs(r["count"] / 40_000 - exact) < 1e-4
    edge = spark.range(1).select(*(mixing.hypergeometric(F.lit(a), F.lit(b), F.lit(c), F.lit(0.999999)).alias(str(i))
                                   for i, (a, b, c) in enumerate([(0, 0, 0), (1, 1, 1), (5, 5, 2), (5, 0, 2), (5, 3, 5)]))).first()
    assert tuple(edge) == (0, 1, 2, 0, 3)


def test_permuted_places_are_one_to_one(spark):
    for n in (1, 2, 97, 1000):
        places = [r[0] for r in spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"))).collect()]
        assert sorted(places) == list(range(n))
