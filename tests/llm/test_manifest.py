"""The Merkle manifest against a plain tree built in memory."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from autolot.llm import merkle, reports


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and for every leaf the siblings before and after it on the way up."""
    paths, above = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for i, members in enumerate(above):
            start = i // 16 * 16
            for leaf in members:
                paths[leaf].append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 16])))
        above = [sum(above[i:i + 16], []) for i in runs]
        nodes = [_sha("".join(nodes[i:i + 16])) for i in runs]
    return nodes[0], paths


def _expected(rows: list[dict]) -> dict:
    groups: dict = {}
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        groups.setdefault(r["source"], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_leaf(*[r[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]) for r in groups[s]])
             for s in names}
    root, upper = _tree([trees[s][0] for s in names])
    return {r["doc_id"]: (trees[s][0], root, trees[s][1][i] + upper[names.index(s)])
            for s in names for i, r in enumerate(groups[s])}


def _documents(sizes: dict) -> list[dict]:
    rnd = random.Random(3)
    ids = rnd.sample(range(-50, 10_000), sum(sizes.values()))
    texts = ["Same Text", "no capitals", "ÄÖ big Ä", "", None]
    return [{"doc_id": ids.pop(), "source": s, "lang": rnd.choice([None, "de"]), "n_chars": rnd.choice([None, 3]),
             "text": rnd.choice(texts)} for s, n in sizes.items() for _ in range(n)]


@pytest.mark.parametrize("sizes", [
    {"hot": 300, None: 17, "": 16, "é": 1, "Z": 2, **{f"s{i}": 1 for i in range(14)}}, {"only": 1}, {"a": 257}, {None: 3, "b": 1}])
def test_manifest_matches_a_plain_tree(spark, tmp_path, sizes):
    rows = _documents(sizes)
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame([tuple(r.values()) for r in rows], schema).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet")
    expected = _expected(rows)
    found = {r.doc_id: r for r in reports.manifest_proofs(spark, str(tmp_path)).collect()}
    assert found.keys() == expected.keys()
    for r in rows:
        got = found[r["doc_id"]]
        subroot, root, path = expected[r["doc_id"]]
        leaf = _leaf(*[r[c] for c in ("doc_id", "source", "lang", "n_chars", "text")])
        assert (got.leaf, got.subroot, got.root) == (leaf, subroot, root)
        assert got.proof_sha256 == _sha("".join(a + b for a, b in path))
        changed = zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in r["text"] or "")
        assert got.verified == (not changed) and (got.folded_root == root) == got.verified


def test_rows_may_repeat_and_carry_other_columns(spark):
    rows = spark.createDataFrame([(1, "a", "x", "p"), (1, "a", "x", "p"), (None, None, "y", "q")],
                                 "doc_id long, source string, digest string, path string")
    manifest = merkle.build_manifest(rows.withColumn("lo", F.lit(5)), "source", "doc_id", "digest")
    found = manifest.proofs.withColumn("folded", merkle.folded_root(F.col("digest"), F.col("path"))).collect()
    assert len(found) == 3 and {r.folded for r in found} == {manifest.root} and {r.lo for r in found} == {5}
    empty = merkle.build_manifest(rows.limit(0), "source", "doc_id", "digest")
    assert empty.root is None and empty.proofs.isEmpty()
