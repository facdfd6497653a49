"""Token files against the tokenizers library, and their grammar against the ids it was made from."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from autolot.llm import reports, token_files


@pytest.mark.parametrize("n,kinds", [(0, 1), (1, 1), (2, 1), (5_000, 1), (20_000, 4), (20_000, 3_000)])
def test_grammar_expands_to_its_ids_from_any_place(n, kinds):
    rng = np.random.default_rng(n + kinds)
    ids = (rng.zipf(1.3, n) % kinds).astype(np.uint32)
    grammar = token_files.compress(ids)
    assert (token_files.expand(grammar) == ids).all()
    if kinds < 5 and n > 2:
        assert len(grammar.symbols) < n / 2 and len(grammar.rules) == len(grammar.lengths) > 0
    for _ in range(20 if n else 0):
        a, b = sorted(rng.integers(0, n + 1, 2).tolist())
        assert (token_files.expand(grammar, a, b) == ids[a:b]).all()


def test_documents_read_back_as_the_library_encodes_them(spark, tmp_path, monkeypatch):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["", None, " ", "It's HE'S don't 'Später' 'S x'", "a\tb\r\nc d e\x1cf\x00g\x85h", "½²³ ª١٢ №5 1234", "é Été ÀÉ İı ŉ ſ",
           "漢字かな交じり文。한국어", "ΣΑΣ ẞ ǅ", "x<|endoftext|>y <|startoftext|> <|end", "👩‍👩‍👧 #2 ##", "a" * 3_000, "mot « déjà »,«vu» l'été…"]
    rnd = random.Random(4)
    alphabet = "aAzZ09 \n'.,ßÉñŸ ́Жשॐ中-_\x1f"
    texts = odd + ["".join(rnd.choices(alphabet, k=rnd.randrange(60))) for _ in range(300)]
    texts.append(" ".join(f"word{rnd.randrange(50)}" for _ in range(200_000)))  # longer than a shard
    ids = rnd.sample(range(-1_000, 100_000), len(texts))
    spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, part string").repartition(7) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in reports.stored_tokens(spark, str(tmp_path)).collect()}
    start = 0
    for doc_id, text in sorted(zip(ids, texts)):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert found.pop(doc_id) == (start, len(expected), zlib.crc32(np.array(expected, "<u4").tobytes())), repr(text)[:80]
        start += len(expected)
    assert not found


def test_repeated_and_missing_ids_and_an_empty_table(spark, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(5, "b"), (5, "a a"), (5, "b"), (None, "c")], "doc_id long, text string")
    for name, rows in (("some", docs), ("none", docs.limit(0))):
        token_files.write_token_files(rows, tokenizer, f"{tmp_path}/{name}", end_id=2)
    found = sorted((r.start, r.doc_id, len(r.ids) // 4) for r in token_files.read_token_files(spark, f"{tmp_path}/some").collect())
    assert found == [(0, None, 2), (2, 5, 3), (5, 5, 2), (7, 5, 2)]
    assert token_files.read_token_files(spark, f"{tmp_path}/none").isEmpty()


def test_repeated_words_are_looked_up_once_for_many_texts(monkeypatch):
    definition = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    looked_up = []

    class Counted(token_files.PieceIds):
        def __getitem__(self, piece):
            looked_up.append(piece)
            return super().__getitem__(piece)

    texts = ["red car, old\ncar", None, "", "İstanbul 漢字 car", "<|endoftext|>"] * 100
    monkeypatch.setattr(token_files, "TEXT_BYTES", 2_000)
    runs = list(token_files._runs(pa.RecordBatch.from_pydict({"text": texts})))
    assert len(runs) > 1
    pieces, found = Counted(definition.to_str()), []
    for run in runs:
        ids, counts = pieces.of(run["text"])
        found += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [definition.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert looked_up.count("car") <= 2 * len(runs) + 1
