"""Merkle proofs against a plain computation over lists."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from clickloom.llm import jobs
from clickloom.llm.merkle import folded_root, leaf_digest, merkle_proofs, siblings_digest
from odd_documents import odd_rows


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def fold(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the nodes, and the siblings before and after each on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            start = place - place % 16
            paths[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 16])))
            places[i] = place // 16
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_manifest(rows):
    """(leaf, subroot, root, path) of rows given as (part, key, leaf)."""
    parts = {}
    for part, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(),
                                                       r[1] is not None, r[1] or 0, r[2])):
        parts.setdefault(part, []).append((key, leaf))
    folded = [fold([leaf for _, leaf in own]) for own in parts.values()]
    root, upper = fold([top for top, _ in folded])
    return sorted((str(key), leaf, top, root, tuple(path + above))
                  for own, (top, paths), above in zip(parts.values(), folded, upper)
                  for (key, leaf), path in zip(own, paths))


def found(proofs):
    return sorted((str(r.key), r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in proofs.collect())


@pytest.mark.parametrize("sizes", [[1], [2], [16], [17], [1, 1, 1], [300, 1, 16, 17, 33, 256, 257], [3] * 40])
def test_proofs_equal_a_plain_tree(spark, sizes):
    names = [None, "", *(f"part {i}é" for i in range(len(sizes)))]
    rows = [(names[p], 7 * i % 1009, sha(f"{p} {i}")) for p, size in enumerate(sizes) for i in range(size)]
    table = spark.createDataFrame(rows, "part string, key long, leaf string").repartition(4)
    proofs = merkle_proofs(table, "part", "key", "leaf")
    assert found(proofs) == plain_manifest(rows)
    path = F.col("path")
    assert proofs.where(folded_root(F.col("leaf"), path) != F.col("root")).count() == 0
    assert proofs.where(folded_root(F.lit(sha("other")), path) == F.col("root")).count() == 0
    first = proofs.select("path", siblings_digest(path)).first()
    assert first[1] == sha(*(text for step in first[0] for text in step))


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [("a", 1, sha("x")), ("a", 1, sha("x")), ("a", None, sha("y")), (None, None, sha("z"))] * 9
    table = spark.createDataFrame(rows, "part string, key long, leaf string")
    assert found(merkle_proofs(table, "part", "key", "leaf")) == plain_manifest(rows)
    assert merkle_proofs(table.where(F.lit(False)), "part", "key", "leaf").collect() == []


def framed(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_leaf_digests(spark):
    rows = odd_rows(spark).withColumn("d", leaf_digest(F.col("doc_id"), F.col("text"), F.col("lang"))).collect()
    assert [r.d for r in rows] == [framed(r.doc_id, r.text, r.lang) for r in rows]


def test_manifest_of_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()
    plain = {key: rest for key, *rest in plain_manifest(
        [(r.source, r.doc_id, framed(r.doc_id, r.source, r.lang, r.n_chars, r.text)) for r in docs])}
    texts = {r.doc_id: r for r in docs}
    rows = jobs.dataset_manifest(spark, sf0001).collect()
    assert len(rows) == len(docs)
    for r in rows:
        leaf, subroot, root, path = plain[str(r.doc_id)]
        assert (r.leaf, r.subroot, r.root) == (leaf, subroot, root)
        assert r.proof_sha256 == sha(*(text for step in path for text in step))
        doc, node = texts[r.doc_id], leaf
        if zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and doc.text is not None:
            lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in doc.text)
            node = framed(doc.doc_id, doc.source, doc.lang, doc.n_chars, lowered)
        for before, after in path:
            node = sha(before, node, after)
        assert (r.folded_root, r.verified) == (node, node == root)
