"""Spelling variants against all pairs, clusters against plain integers."""

import hashlib
import itertools
import math
import random

import numpy as np

from sluice.llm import clusters, spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def plain_forms(counts: dict[str, int]) -> set[tuple]:
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 5 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


def test_forms_match_all_pairs(spark):
    rnd = random.Random(4)
    words = {"".join(rnd.choices("abé", k=rnd.randint(6, 9))) for _ in range(250)} | {"a" * n for n in range(6, 12)}
    counts = {w: 5 ** rnd.randint(1, 6) for w in sorted(words)}
    got = spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)).collect()
    assert {tuple(r) for r in got} == plain_forms(counts) and len(got) == len(counts)


def test_only_latin_letters_make_words_and_only_ascii_capitals_change(spark):
    docs = spark.createDataFrame([(1, "Ärger_ÄRGER 3rd Straße"), (None, "ok"), (2, None), (3, ""), (4, "汉字")], "doc_id long, text string")
    got = sorted((r.word, r.doc_id) for r in spelling.letter_runs(docs).collect())
    assert got == [("ok", None), ("rd", 1), ("straße", 1), ("Ärger", 1), ("Ärger", 1)]


def test_no_words_give_no_forms(spark):
    words = spark.createDataFrame([("short",), (None,)] * 9 + [("rareword",)], "word string")
    assert spelling.spelling_forms(spelling.word_counts(words)).count() == 0


def plain_clusters(rows, k, rounds):
    points = [(i, [math.floor(x * 256) for x in v]) for i, v in rows]
    points.sort(key=lambda p: (hashlib.sha256(f"2:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1]))
    centres = [p for _, p in points[:k]]

    def assigned():
        for i, p in points:
            yield i, p, *min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        of = sorted(((n, p) for _, p, _, n in assigned()), key=lambda x: x[0])
        for n, own in itertools.groupby(of, key=lambda x: x[0]):
            own = [p for _, p in own]
            centres[n] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((str(i), n, d) for i, _, d, n in assigned()), centres


def test_clusters_match_plain_integers(spark):
    rnd = random.Random(6)
    rows = [(i, [rnd.choice([-1e4, 0.0, 0.5, rnd.gauss(i % 3, 0.2)]) for _ in range(3)]) for i in range(200)]
    rows += [(7, [0.1, 0.1, 0.1]), (None, [0.2, 0.2, 0.2]), (8, [0.1, 0.1, 0.1])]
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [1.0, math.nan, 2.0]), (905, [math.inf, 0.0, 0.0]), (906, [1e30, 0.0, 0.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "key long, vector array<double>, id string").repartition(6)
    points = clusters.whole_points(vectors, "key", "vector", dimensions=3)
    found, centroids = clusters.clustered(points, clusters=8, rounds=4)
    want, centres = plain_clusters(rows, 8, 4)
    assert sorted((str(r.id), r.cluster, r.distance) for r in found.collect()) == want and centroids.tolist() == centres


def test_few_and_no_points(spark):
    few = spark.createDataFrame([(1, [3]), (2, [3])], "id long, point array<int>")
    assert sorted(map(tuple, clusters.clustered(few)[0].collect())) == [(1, 0, 0), (2, 0, 0)]
    assert clusters.clustered(few.limit(0))[0].count() == 0


def test_slices_do_not_change_distances(monkeypatch):
    points, centres = np.arange(60).reshape(20, 3) % 11, np.arange(12).reshape(4, 3)
    whole = clusters.nearest(points, centres)
    monkeypatch.setattr(clusters, "SLICE_ROWS", 7)
    assert all((a == b).all() for a, b in zip(whole, clusters.nearest(points, centres)))
