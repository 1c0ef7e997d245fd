"""SimHash groups against a direct computation over all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from clickloom.llm.bk_forest import Forest
from clickloom.llm.components import connected_components
from clickloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from odd_documents import SCHEMA, documents, invented_text, odd_rows


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], radius: int = 3) -> list[int]:
    groups = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and groups[i] != groups[j]:
                old, new = max(groups[i], groups[j]), min(groups[i], groups[j])
                groups = [new if g == old else g for g in groups]
    return groups


def test_groups_equal_a_search_over_all_pairs(spark):
    texts = []
    for seed in range(12):
        words = invented_text(seed, 300 + seed).split()
        for edit in range(6):
            changed = list(words)
            changed[10 + 40 * edit] = f"edit{edit}"
            texts.append(" ".join(changed[: 300 - edit]).title() if edit % 2 else " ".join(changed))
    texts += ["", None, "a", "a b", "A  B", "a b c", "\n", texts[0]]
    prints = [plain_fingerprint(t) for t in texts]
    rows = near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in rows] == plain_groups(prints)
    assert len(set(plain_groups(prints))) < len(texts) - 20


def test_trees_find_every_neighbour():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 5, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 3), dtype=np.uint64)
    prints = np.unique(np.repeat(centres, 60) ^ np.bitwise_or.reduce(flips, axis=1))
    groups = np.arange(len(prints)) // 50
    pairs = {(int(a), int(b)) for left, right in Forest(groups, prints).neighbours(3)
             for a, b in zip(left, right)}
    assert pairs == {(i, j) for i in range(len(prints)) for j in range(len(prints))
                     if i != j and groups[i] == groups[j]
                     and int(prints[i] ^ prints[j]).bit_count() <= 3}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(200 + i, 200) for i in range(1, 40)]
    links += [(5, 5), (None, 7), (201, 200)]
    found = {r.node: r.component for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{200 + i: 200 for i in range(1, 40)}}


def test_odd_rows_and_an_empty_table(spark):
    odd = odd_rows(spark)
    rows = near_duplicate_groups(odd).collect()
    assert len(rows) == odd.count()
    assert {r.component_id for r in rows if r.fingerprint == "0" * 16} == {1}
    kept = drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    # One row of the repeated document 4, and 1 for the texts without words.
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 5, 6, 7]
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0
