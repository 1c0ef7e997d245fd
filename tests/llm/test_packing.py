"""Packed pieces put together again give every document's token ids."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickloom.llm.packing import cut_lengths, pack_documents, token_ids
from odd_documents import SCHEMA, documents, invented_text, odd_rows

MIXED = ["", " ", "a", "  two  spaces ", "tab\t end\n\n new", "it's they'll 's ' s", "1 234 5,6 !? ...",
         "nbsp  x  y   z", "thin   a 　 b", "déjà  vu 北京 🙂 🙂🙂", "x\x1c y \x7f z",
         "a <|endoftext|> b<|endoftext|>", "“quoted” — dash", "\x0b\x0c ok", "ends with space ", None]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizer(tokenizer):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    texts = MIXED + [invented_text(i, 50).title() + " " * (i % 3) for i in range(40)]
    ids, places = token_ids(pa.array(texts), ranks)
    for text, low, high in zip(texts, places, places[1:]):
        assert ids[low:high].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_very_long_runs(tokenizer):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    blank = " " * 1_200_000
    texts = [blank + "a", "b c" + blank, f"a {blank}b\n{blank}\nc d", "\n" * 1_100_000 + "x", "\t " * 600_000 + "é",
             "a" * 1_200_000, "." * 1_100_000 + " b", " " * 100_000 + "a", "x" + " " * 99_999 + "a", "7" * 1_100_000]
    ids, places = token_ids(pa.array(texts), ranks)
    for i, (text, low, high) in enumerate(zip(texts, places, places[1:])):
        assert ids[low:high].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, i


def check(rows, tokenizer, texts, capacity):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for doc, text in texts.items():
        ids = [i for _, own in sorted(pieces[doc]) for i in own]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= capacity
    return sum(r.length for r in rows), len(sequences)


def test_pieces_give_back_every_document_with_little_padding(spark, tokenizer):
    texts = MIXED + [invented_text(i, (i * 37) % 900) for i in range(300)]
    docs = documents(spark, texts).repartition(3)
    tokens, sequences = check(pack_documents(docs).collect(), tokenizer, dict(enumerate(texts)), 1024)
    assert sequences * 1024 < 1.03 * tokens


def test_cuts():
    assert cut_lengths(3000) == [1024, 1024, 512, 256, 128, 56]
    assert cut_lengths(1024) == [1024]
    assert cut_lengths(1) == [1]
    assert all(sum(cut_lengths(n)) == n for n in range(1, 3000))


def test_odd_rows_and_an_empty_table(spark, tokenizer):
    odd = odd_rows(spark)
    rows = pack_documents(odd).collect()
    assert {r.doc_id for r in rows} == {None, 1, 2, 3, 4, 5, 6, 7}
    assert [(r.length, r.doc_tokens) for r in rows if r.doc_id in (1, 2)] == [(1, 1), (1, 1)]
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
