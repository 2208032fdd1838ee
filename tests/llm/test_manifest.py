"""Merkle manifests against a plain tree, on small made-up rows."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from streamtally.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("block_levels", [1, 4])
def test_roots_and_witnesses(spark, block_levels, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)  # one level: trees of many blocks
    sizes = {None: 1, "": 8, "de": 9, "en": 150, "é": 64, **{f"x{k}": 2 for k in range(6)}}
    rows = [(k if k else None, lang, f"text {k}" if k % 5 else None, "mine") for lang, n in sizes.items() for k in range(n)]
    rows += [(7, "en", "text 7", "mine"), (7, "en", "other text", "mine")]
    docs = spark.createDataFrame(rows, "id long, lang string, text string, root string").repartition(3)
    docs = docs.withColumn("leaf", manifest.leaf_digest("id", "lang", "text"))
    found = manifest.build_manifest(docs, "leaf", "lang", "id").select(
        "*", manifest.folded("witness", "leaf").alias("back"), manifest.folded("witness", F.sha2("leaf", 256)).alias("tampered")).collect()

    trees = defaultdict(list)
    for i, lang, text, _ in rows:
        trees[lang].append((i is not None, i or 0, leaf(i, lang, text)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    roots = {lang: plain_root([d for *_, d in sorted(trees[lang])]) for lang in order}
    top = plain_root([roots[lang] for lang in order])
    assert len(found) == len(rows) and sorted(r.leaf for r in found) == sorted(d for t in trees.values() for *_, d in t)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.back) == (leaf(r.id, r.lang, r.text), roots[r.lang], top, top) and r.tampered != top


def test_small_tables(spark):
    one = spark.createDataFrame([(1, None)], "id long, lang string").withColumn("leaf", manifest.leaf_digest("id"))
    row = manifest.build_manifest(one, "leaf", "lang", "id").withColumn("digest", manifest.witness_digest("witness")).first()
    assert row.leaf == row.subroot == row.root == leaf(1) and row.witness == [] and row.digest == digest()
    assert manifest.build_manifest(one.limit(0), "leaf", "lang", "id").count() == 0
