"""Passage removal and suffix sorting against plain comparisons."""

import random

import numpy as np
import pytest

from sluice.llm.passages import LENGTH, without_repeated_passages
from sluice.llm.suffix_array import suffix_array


@pytest.mark.parametrize("kind", [np.uint8, np.uint16])
def test_suffixes_are_sorted(kind):
    rnd = random.Random(2)
    for _ in range(500):
        text = [*rnd.choices(range(1, rnd.choice([2, 3, 9])), k=rnd.randint(0, 50)), 0]
        assert suffix_array(np.array(text, kind)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffixes_are_sorted_as_far_as_wanted():
    rnd = random.Random(3)
    for _ in range(200):
        text = [*rnd.choices([1, 2], k=60) * 3, 0]
        starts = [text[i : i + 20] for i in suffix_array(np.array(text, np.uint8), 20)]
        assert starts == sorted(starts)


def plain_result(rows):
    last = 2**63 - 1
    least, out = {}, []
    texts = [(last if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for k in range(len(t) - LENGTH + 1):
            least[t[k : k + LENGTH]] = min(i, least.get(t[k : k + LENGTH], last))
    for (doc_id, _), (i, t) in zip(rows, texts):
        gone = {k + j for k in range(len(t) - LENGTH + 1) if least[t[k : k + LENGTH]] < i for j in range(LENGTH)}
        spans = sum(k not in gone or k - 1 not in gone for k in gone) if gone else 0
        out.append((doc_id, len(t), len(gone), spans, bytes(c for k, c in enumerate(t) if k not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("common", [3, 10_000])
def test_repeated_passages_go_to_the_byte(spark, common):
    rnd = random.Random(common)
    shared = ["".join(rnd.choices("abcé \n", k=n)) for n in (49, 50, 51, 80, 400, 3000)]
    rows = []
    for i in range(80):
        own = ["".join(rnd.choices("abcdefgh ", k=rnd.choice([0, 1, 30, 200]))) for _ in range(3)]
        rows.append((rnd.randrange(10**6), own[0] + rnd.choice(shared) + own[1] + rnd.choice(shared) + own[2]))
    rows += [(7, shared[4]), (7, shared[4]), (None, shared[4]), (None, "ü" * 500), (3, "ü" * 90), (1, None), (2, ""), (4, "a" * 200_000), (5, "a" * 60)]
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, kept string, block int, size int").repartition(7)
    assert sorted(map(tuple, without_repeated_passages(docs, common).collect()), key=repr) == plain_result(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    texts = spark.createDataFrame([(1, None), (2, "short")], "doc_id long, text string")
    assert [r.n_removed for r in without_repeated_passages(texts).collect()] == [0, 0]
