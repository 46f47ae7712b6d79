"""Near-copy classes of texts and vectors against brute force on small tables."""

from __future__ import annotations

import random

import numpy as np

from revlens.llm.components import connected_components
from revlens.llm.embedding_dedup import cells_to_visit, embedding_classes, fit_grid, walk
from revlens.llm.ngram_join import ngram_classes, near_by_parity, parity_bits


def classes(ids, linked):
    name = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_ngram_classes_equal_brute_force(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(6):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(8, 120))]
        for edits in (0, 0, 1, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "one", "ONE", "two words", "Two\nwords", "É é x", "é É x", "shared line " * 50]
    rows = [(3 * k + 1, t, "clash", 0) for k, t in enumerate(texts)]
    found = ngram_classes(spark.createDataFrame(rows, "doc_id long, text string, leading string, set_id int"), words=3, percent=80).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for key, text, *_ in rows:
        words = (text or "").translate(lower).split()
        sets[key] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    name = classes(sets, linked)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), name[k]) for k in sets}
    assert len(set(name.values())) < len(name)


def test_ngram_classes_of_odd_tables(spark):
    kind = "doc_id long, text string"
    assert ngram_classes(spark.createDataFrame([], kind)).count() == 0
    rows = ngram_classes(spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (9, "a b c")], kind)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows if r.doc_id) == [(5, 5), (5, 5), (9, 5)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]


def test_parities_never_part_similar_sets():
    draw = np.random.default_rng(1)
    for size in (1, 9, 40, 700):
        base = draw.integers(0, 2**64, size, np.uint64)
        for changed in {0, size // 20, size // 10, size // 9}:
            other = np.concatenate([base[changed:], draw.integers(0, 2**64, changed // 2, np.uint64)])
            both = len(np.intersect1d(base, other))
            similar = 100 * both >= 80 * (len(base) + len(other) - both)
            able = near_by_parity(np.array([len(base), len(other)]), [np.frombuffer(parity_bits(x), np.uint8) for x in (base, other)], 80)
            assert able[0, 1] or not similar


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(3, 3), (None, 4), (-5, 300), (300, -5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 7 for k in [7, *range(200, 260)]} | {-5: -5, 300: -5}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_embedding_classes_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = []
    for _ in range(12):
        base = draw.normal(size=16)
        rows += [(base + draw.normal(size=16) * spread, label) for spread in (0, 0, 0.03, 0.05, 0.1, 0.2) for label in (1, 2)]
    rows = [(k, [float(x) for x in v], label, 1.5) for k, (v, label) in enumerate(rows)]
    rows += [(900, None, 1, 0.0), (901, [], 1, 0.0), (902, [0.0] * 16, 1, 0.0), (903, [float("nan")] * 16, 1, 0.0), (904, [None] * 16, 1, 0.0), (905, rows[0][1], None, 0.0), (906, [1.0, 2.0], 1, 0.0), (907, [2.0, 4.0], 1, 0.0)]
    found = embedding_classes(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, cell double"), cosine=0.98).collect()
    units = {k: (label, np.array(v) / np.linalg.norm(v)) for k, v, label, _ in rows if k < 900 or k > 905}
    linked = [(a, b) for a in units for b in units if a < b and units[a][0] == units[b][0] and len(units[a][1]) == len(units[b][1]) and units[a][1] @ units[b][1] >= 0.98]
    name = classes([r[0] for r in rows], linked)
    count = {k: sum(k in pair for pair in linked) for k in name}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {k: (count[k], name[k], name[k] == k) for k in name}
    assert any(count.values())
    assert embedding_classes(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_walk_takes_the_nearest_cells_in_order():
    draw = np.random.default_rng(4)
    first, second = np.sort(draw.random((30, 6)), axis=1), np.sort(draw.random((30, 5)), axis=1)
    steps = list(walk(first, second, 0.7))
    for row in range(30):
        costs = [first[row, a[rows == row][0]] + second[row, b[rows == row][0]] for rows, a, b in steps if row in rows]
        assert np.allclose(costs, sorted(c for c in np.add.outer(first[row], second[row]).ravel() if c <= 0.7))


def test_vectors_meet_their_partners_and_few_others():
    draw = np.random.default_rng(5)
    compared = []
    for size in (4_000, 20_000):
        base = draw.normal(size=(size // 2, 32))
        rows = np.concatenate([base, base + draw.normal(size=base.shape) * 0.15])
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        row, cell, lives = cells_to_visit(rows, fit_grid(rows, size, 0.98))
        home = np.zeros(size, np.int64)
        home[row[lives]] = cell[lives]
        asked = np.arange(0, size, 20)
        near = [np.flatnonzero(rows @ rows[k] >= 0.98) for k in asked]
        met = [np.isin(home[found], cell[row == k]).sum() for k, found in zip(asked, near)]
        assert sum(map(len, near)) > 1.5 * len(asked) and sum(met) >= 0.99 * sum(map(len, near))
        compared.append(np.bincount(home, minlength=cell.max() + 1)[cell].sum() / size**2)
    assert compared[1] < 0.7 * compared[0] < 0.05  # even without clusters, a vector meets a smaller share as more are added
