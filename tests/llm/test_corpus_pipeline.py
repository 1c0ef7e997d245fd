"""The corpus pipeline on documents with planted faults."""

from __future__ import annotations

import corpus_pipeline
from odd_documents import documents, invented_text, odd_rows


def test_planted_faults_go_and_clean_documents_stay(spark, tmp_path):
    passage = invented_text(901, 80)
    item = invented_text(902, 30)
    texts = [invented_text(i, 120) for i in range(200)]
    bad = {i for i in range(0, 200, 4)}
    # A made-up insult marks toxic documents.
    texts = [f"{t} grobnik grobnik {t[:50]} grobnik" if i in bad else t for i, t in enumerate(texts)]
    texts[1] = texts[3]
    texts[5] += " " + passage
    texts[7] = passage + " " + texts[7]
    texts[9] = f"{texts[9]} {item}"
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i in bad)) for i in range(200)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(range(200)) - bad - {3, 9}
    cut = corpus_pipeline.cut_repeated_passages(spark, docs.where("doc_id in (5, 7)"), "").orderBy("doc_id").collect()
    assert cut[0].text == texts[5] and cut[1].text == texts[7][len(passage) + 1:]
    assert cut[1].n_chars == len(cut[1].text)


def test_each_stage_takes_odd_and_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    odd = odd_rows(spark)
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, str(tmp_path))
            assert kept.columns == docs.columns and kept.count() <= docs.count()
