"""Greedy string tiling against a direct search for the longest matches."""

from __future__ import annotations

import random

from clickloom.llm.decontamination import benchmark_overlaps, drop_contaminated, greedy_tiles
from odd_documents import SCHEMA, documents, invented_text, odd_rows


def plain_tiles(left: list[str], right: list[str], size: int) -> int:
    """Words covered by repeatedly marking a longest match of unmarked words."""
    left, right, covered = list(left), list(right), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(left)):
            for j in range(len(right)):
                n = 0
                while i + n < len(left) and j + n < len(right) and left[i + n] == right[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < size:
            return covered
        left[i:i + n], right[j:j + n] = [f"<{covered}" + str(k) for k in range(n)], [None] * n
        covered += n


def test_tiles_equal_a_direct_search():
    draw = random.Random(4)
    for _ in range(200):
        left = [draw.choice("abc") for _ in range(draw.randint(0, 25))]
        right = [draw.choice("abc") for _ in range(draw.randint(0, 12))]
        seeds = [(i, j) for i in range(len(left) - 2) for j in range(len(right) - 2)
                 if left[i:i + 3] == right[j:j + 3]]
        tiles = greedy_tiles(seeds, 3)
        assert sum(n for _, _, n in tiles) == plain_tiles(left, right, 3)
        assert all(left[i:i + n] == right[j:j + n] for i, j, n in tiles)


def test_planted_items_are_found_and_clean_documents_stay(spark):
    items = [invented_text(500 + i, 30) for i in range(20)]
    benchmark = spark.createDataFrame(
        [*enumerate(items), (90, None), (91, ""), (92, "too short")], "item_id long, text string")
    texts, planted = [], set()
    for doc in range(60):
        words = invented_text(doc, 200).split()
        item = items[doc % 20].split()
        if doc % 3 == 0:
            # Reordered, in capitals and with other punctuation.
            words[50:50] = (", ".join(item[15:]) + "; " + " ".join(item[:15])).upper().split()
            planted.add((doc, doc % 20))
        elif doc % 3 == 1:
            words[50:50] = item[:12]
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    rows = benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == planted
    assert {r.n_tiles for r in rows} == {2}
    kept = {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    assert kept == set(range(60)) - {doc for doc, _ in planted}


def test_short_items_and_scripts_without_spaces(spark):
    items = ["What is love?", "love", "is what", "北京是中国的首都吗", "今日は", "ประเทศไทย", "who  am I"]
    benchmark = spark.createDataFrame(enumerate(items), "item_id long, text string")
    texts = ["so WHAT is, love and what is love", "what is a glove", "他问北京是中国的首都吗。不知道", "北京是日本的城市", "今日はいい天気",
             "ในประเทศไทยมี", None, "", "who", "am I who am"]
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id, r.coverage) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(0, 0, 1.0), (0, 1, 1.0), (2, 3, 1.0), (4, 4, 1.0), (5, 5, 1.0)}
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {1, 3, 6, 7, 8, 9}


def test_odd_rows_and_empty_tables(spark):
    odd = odd_rows(spark)
    benchmark = spark.createDataFrame([(1, invented_text(1, 40)), (2, None)], "item_id long, text string")
    nothing = benchmark.limit(0)
    assert [r.doc_id for r in benchmark_overlaps(odd, benchmark).collect()] == [4, 4]
    kept = drop_contaminated(odd, benchmark)
    assert kept.columns == odd.columns and kept.count() == odd.count() - 2
    assert benchmark_overlaps(odd, nothing).count() == 0
    assert drop_contaminated(odd, nothing).count() == odd.count()
    assert benchmark_overlaps(spark.createDataFrame([], SCHEMA), benchmark).count() == 0
