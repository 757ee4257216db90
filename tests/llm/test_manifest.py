from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sensorfeed.llm.manifest import fold_proof, merkle_manifest, proof_digest, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def expected_tree(leaves):
    """(root, the digests beside each leaf's path) of a list of digests, one level after another."""
    paths = [([], i) for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [leaves[i:i + 8] for i in range(0, len(leaves), 8)]
        paths = [(seen + [d for k, d in enumerate(runs[i // 8]) if k != i % 8], i // 8) for seen, i in paths]
        leaves = [digest(*run) for run in runs]
    return leaves[0], ["".join(seen) for seen, _ in paths]


def expected_manifest(rows):
    """{leaf: (subroot, root, proof)} for (group, order, leaf) rows."""
    groups = {}
    for group, order, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append(leaf)
    trees = [expected_tree(leaves) for leaves in groups.values()]
    root, beside = expected_tree([subroot for subroot, _ in trees])
    return {(leaf, own + above): (subroot, root) for leaves, (subroot, paths), above in
            zip(groups.values(), trees, beside, strict=True) for leaf, own in zip(leaves, paths, strict=True)}


@pytest.mark.parametrize("sizes", [[1], [1, 1], [8, 9], [64, 65, 1, 7], [5000, 3, 4097, 4096, *[2] * 20]])
def test_roots_and_proofs_equal_trees_made_level_by_level(spark, sizes):
    rng = random.Random(len(sizes))
    names = [None, "", "Z", "a", "é", *[f"g{i}" for i in range(30)]]
    rows = [(name, rng.choice([None, i, i + 1]), digest(str(i), str(name))) for name, n in zip(names, sizes) for i in range(n)]
    made = spark.createDataFrame(rng.sample(rows, len(rows)), "lang string, n long, leaf string").withColumn("place", F.lit("x"))
    got = merkle_manifest(made, group="lang", order="n").withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).withColumn(
        "wrong", fold_proof(F.sha2("leaf", 256), F.col("proof"))).withColumn("proof_digest", proof_digest(F.col("proof"))).collect()
    expected = expected_manifest(rows)
    assert {(r["leaf"], "".join(s["others"] for s in r["proof"])): (r["subroot"], r["root"]) for r in got} == expected
    assert len(got) == len(rows)
    for r in got:
        assert r["folded"] == r["root"] != r["wrong"] and r["place"] == "x"
        assert r["proof_digest"] == digest(*[s["others"] for s in r["proof"]])


def test_row_digest_tells_nulls_and_borders_of_values_apart(spark):
    rows = [(None, "a"), ("", "a"), ("a", None), ("a", ""), ("é1:", "x"), ("é", "1:x")]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(row_digest("a", "b")).collect()]
    assert got == [digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in row]) for row in rows]
    assert len(set(got)) == len(rows)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "lang string, n long, leaf string, root int")
    assert merkle_manifest(empty, group="lang", order="n").columns == ["lang", "n", "leaf", "subroot", "root", "proof"]
    assert merkle_manifest(empty, group="lang", order="n").count() == 0
    copies = spark.createDataFrame([("a", 1, digest("x"))] * 3, "lang string, n long, leaf string")
    got = merkle_manifest(copies, group="lang", order="n").collect()
    assert {r["root"] for r in got} == {digest(*[digest("x")] * 3)} and sorted(r["proof"][0]["place"] for r in got) == [0, 1, 2]
