"""Vector codes against rounds that compare every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from autolot.llm import reports, vector_codes


def _nearest(part, entries) -> tuple[int, int]:
    distances = [sum((a - b) ** 2 for a, b in zip(part, e)) for e in entries]
    return distances.index(min(distances)), min(distances)


def _expected(rows: list[tuple]) -> tuple[dict, str]:
    """Code, error and label error by id, and the digest of the codebooks, by plain rounds."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    parts = {i: [v[p * width:(p + 1) * width] for p in range(8)] for i, v, _ in kept}
    books = [[parts[i][p] for i, *_ in kept[:16]] for p in range(8)]
    for _ in range(6):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for own in parts.values():
                members[_nearest(own[p], book)[0]].append(own[p])
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else e for e, m in zip(book, members)]
    found = {i: [_nearest(own[p], books[p]) for p in range(8)] for i, own in parts.items()}
    errors = {i: sum(d for _, d in f) for i, f in found.items()}
    labels = {i: label for i, _, label in kept}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{c:02x}" for c, _ in f), errors[i], sum(e for j, e in errors.items() if labels[j] == labels[i]))
            for i, f in found.items()}, digest


@pytest.mark.parametrize("n", [400, 9])
def test_codes_match_full_comparisons(spark, tmp_path, n):
    rnd = random.Random(n)
    # Few different components, so that ties, equal vectors and entries without parts occur.
    rows = [(i, [rnd.choice([-0.5, -0.0001, 0.0, 0.25, 0.3]) for _ in range(16)], rnd.choice([None, 1, 2]))
            for i in rnd.sample(range(-100, 1000), n)]
    rows += [(2000, None, 1), (-2001, [None] + [0.0] * 15, 1), (-2002, [math.nan] * 16, 2), (-2003, [math.inf] * 16, 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet")
    expected, digest = _expected([(i, v and [None if x is None else float(np.float32(x)) for x in v], c) for i, v, c in rows])
    found = reports.coded_vectors(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == expected and len(found) == n
    assert {r.codebooks_sha256 for r in found} == {digest}


def test_moved_entries_alone_give_the_same_assignment():
    rng = np.random.default_rng(1)
    vectors, before = rng.integers(-3, 4, (500, 4, 2)), rng.integers(-3, 4, (4, 16, 2))
    codes, distances = vector_codes.nearest_entries(vectors, before)
    moved = rng.random((4, 16)) < 0.3
    after = np.where(moved[..., None], rng.integers(-3, 4, before.shape), before)
    for whole, partial in zip(vector_codes.nearest_entries(vectors, after),
                              vector_codes.nearest_entries(vectors, after, codes, distances, moved)):
        assert (whole == partial).all()


def test_unusable_tables_of_vectors(spark):
    rows = spark.createDataFrame([(1, None, "x"), (2, [1.0] * 8, "y"), (None, [1.0] * 8, "z"), (2, [1.0] * 8, "y")],
                                 "vec_id long, v array<double>, code string")
    found = vector_codes.learn_codes(rows, "v", "vec_id").rows
    assert found.columns == ["vec_id", "code", "error"] and found.count() == 3
    assert vector_codes.learn_codes(rows.where("v is null"), "v", "vec_id").rows.isEmpty()
    with pytest.raises(ValueError):
        vector_codes.learn_codes(spark.createDataFrame([(1, [1.0] * 9)], "vec_id long, v array<double>"), "v", "vec_id")
