"""Order MinHash sketches against a plain reading of the method."""

from __future__ import annotations

import re
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from clickloom.llm.order_minhash import fingerprint_text, likeness, order_minhash
from odd_documents import SCHEMA, documents, invented_text, odd_rows


def signed_hash(value: bytes, seed: int = 42) -> int:
    return xxhash.xxh64_intdigest(value, seed % 2**64)


def long_hash(values: list[int], widths: list[int]) -> int:
    """Several numbers hashed in a row, each seeded with the hash before it."""
    seed = 42
    for value, width in zip(values, widths):
        seed = signed_hash((value % 2**(8 * width)).to_bytes(width, "little"), seed)
    return seed


def plain_sketch(text: str | None) -> list[int]:
    spaced = re.sub("([฀-໿ក-៿぀-ヿ㐀-鿿])", r" \1 ", text or "")
    words = [signed_hash(w.encode()) for w in re.findall(r"[^\x20\x09-\x0D]+", spaced)]
    kmers = [long_hash(words[i:i + 2], [8, 8]) for i in range(len(words))]
    seen: dict[int, int] = defaultdict(int)
    slots: dict[int, list] = defaultdict(list)
    for place, kmer in enumerate(kmers):
        high = (kmer >> 32) - (kmer >> 63 << 32)
        rank = long_hash([high, seen[high]], [8, 4]) >> 32
        seen[high] += 1
        slots[rank >> 26].append((rank, place))
    return [slot << 32 | long_hash([kmers[p] for p in sorted(p for _, p in sorted(own)[:2])], [8, 8]) % 2**32
            for slot, own in sorted(slots.items())]


def test_sketches_equal_a_plain_reading(spark):
    texts = ["", None, "one", "one two", "one two one two one two", " lead  and\ttrail ", "北京 abc 東京都",
             *(invented_text(i, 40 * i) for i in range(8)), "again and " * 300]
    rows = order_minhash(documents(spark, texts), "text", "sketch").orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        assert sorted(row.sketch) == plain_sketch(text), text


def test_likeness_follows_edits_and_order(spark):
    words = invented_text(3, 900).split()
    versions = [words, words[:850] + invented_text(4, 50).split(), words[:600] + invented_text(5, 300).split(),
                words[450:] + words[:450], sorted(words), invented_text(6, 900).split()]
    rows = [(" ".join(words), " ".join(v), i) for i, v in enumerate(versions)]
    pairs = order_minhash(order_minhash(spark.createDataFrame(rows, "a string, b string, i int"), "a", "x"), "b", "y")
    near = [r[0] for r in pairs.orderBy("i").select(likeness("x", "y")).collect()]
    assert near[0] == 1 and near[1] > 0.75 and 0.2 < near[2] < near[1] and near[3] < 0.8
    assert near[4] == near[5] == 0


def test_odd_rows_and_an_empty_table(spark):
    odd = odd_rows(spark).withColumn("sketch_words", F.lit(1))
    rows = order_minhash(odd, "text", "sketch").withColumn("print", fingerprint_text("sketch")).collect()
    assert len(rows) == odd.count()
    assert {r.print for r in rows if r.doc_id in (1, 2, 3)} == {""}
    assert len({r.print for r in rows if r.doc_id == 4}) == 1
    assert order_minhash(spark.createDataFrame([], SCHEMA), "text", "sketch").count() == 0
