import random
from itertools import combinations

import pandas as pd
from pyspark.sql import functions as F

from labelwise.llm import near_duplicates, repeated_passages
from labelwise.llm.components import components

SCHEMA = "doc_id long, text string, component string"


def _corpus(seed=3):
    """Made-up documents: families of edited copies, exact copies, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    texts = []
    for _ in range(6):
        base = [word() for _ in range(120)]
        for edits in (0, 0, 1, 2, 3, 4, 6, 8):
            copy = list(base)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = word()
            texts.append(" ".join(copy))
    shared = [word() for _ in range(70)]
    for length in (49, 50, 51, 70):
        texts += [" ".join([word() for _ in range(30)] + shared[:length] + [word() for _ in range(9)]) for _ in range(2)]
    texts += ["two words", "Two  words", "", None, "\n", "x " * 2000]
    return list(enumerate(texts))


def _words(text):
    return (text or "").encode().lower().split()


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)


def test_groups_equal_brute_force(spark):
    rows = _corpus()
    sets = {}
    for i, text in rows:
        w = _words(text)
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i, _ in rows}
    for _ in rows:
        for a, b in combinations(group, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(_frame(spark, rows), shingle_words=4).collect()
    assert {r.doc: (r.n_shingles, r.component) for r in found} == {i: (len(sets[i]), group[i]) for i, _ in rows}


def test_links_survive_texts_without_words_in_the_same_partition(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(1, text), (2, None), (3, text.replace("w100 ", "changed ")), (4, ""), (5, "alone")]
    found = near_duplicates.near_duplicate_groups(_frame(spark, rows).coalesce(1)).collect()
    assert {r.doc: r.component for r in found} == {1: 1, 2: 2, 3: 1, 4: 4, 5: 5}


def test_one_row_of_each_group_stays(spark):
    rows = _corpus()
    docs = _frame(spark, rows + rows[:3] + [(None, rows[0][1])])
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == near_duplicates.near_duplicate_groups(_frame(spark, rows)).where("doc = component").count()
    assert near_duplicates.one_of_each_group(docs.where(F.lit(False))).count() == 0


def test_spans_equal_brute_force(spark):
    rows = _corpus()
    seen = {}
    for i, text in rows:
        w = _words(text)
        for k in range(len(w) - 49):
            seen.setdefault(tuple(w[k:k + 50]), set()).add(i)
    covered = {(i, k + j) for i, text in rows for w in [_words(text)] for k in range(len(w) - 49)
               if len(seen[tuple(w[k:k + 50])]) > 1 for j in range(50)}
    spans = repeated_passages.repeated_spans(_frame(spark, rows)).collect()
    assert {(s.doc, at) for s in spans for at in range(s.start, s.stop)} == covered
    assert all(s.first_doc <= s.doc and s.stop - s.start >= 50 for s in spans)


def test_neighbours_are_compared_across_batches():
    rows = pd.DataFrame({"suffix": [1, 2, 2, 2, 3, 3, 4, 5, 5, 6, 7], "doc": [1, 1, 1, 2, 4, 4, 1, 1, 2, 1, 1]})
    for size in range(1, 12):
        frames = [rows[i:i + size] for i in range(0, len(rows), size)]
        found = pd.concat(repeated_passages._with_equal_neighbour(iter(frames)))
        assert set(zip(found["suffix"], found["doc"])) == {(1, 1), (2, 1), (2, 2), (5, 1), (5, 2), (7, 1)}
    assert not list(repeated_passages._with_equal_neighbour(iter([rows[:0]])))


def test_later_copies_are_cut_and_one_stays(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = _frame(spark, [(1, f"one start {passage} one end"), (2, f"two start\t{passage} two end"), (3, passage),
                          (4, "clean text"), (5, None), (6, "")])
    kept = repeated_passages.without_later_copies(docs)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert sum(passage in (t or "") for t in texts.values()) == 1
    assert texts[4] == "clean text" and texts[5] is None and texts[6] == ""
    assert repeated_passages.without_later_copies(docs.where(F.lit(False))).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.label for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 140)}}
