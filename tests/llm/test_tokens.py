"""Token counts, the BPE codec and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from wxlake.llm import bpe_codec, token_counts, token_files

TEXTS = ["Don't stop, we're 12३4 ½ Ⅷ!", "a <|endoftext|>b  <|endoftext|>\n", "", None, "  a\x1c b\x85c \xa0 d \n\n x",
         "日本語 テスト🙂 é ΟΔΟΣ İ", "x" * 3000 + " " * 300, "Don't stop, we're 12३4 ½ Ⅷ!"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, 7) for k, t in enumerate(TEXTS)] + [(None, "no id", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")


def expected(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path(name)).encode(text or "", add_special_tokens=False).ids


def test_counts_match_the_library(docs):
    rows = token_counts.count_tokens(docs, path("byte_bpe_50k.json"), limit=20).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        if r.doc_id is not None:
            n = len(expected("byte_bpe_50k.json", TEXTS[r.doc_id]))
            assert (r.n_tokens, r.over_limit, r.n_bytes) == (n, n > 20, len((TEXTS[r.doc_id] or "").encode()))


def test_vocabulary_strings_that_no_merge_reaches_are_no_shortcut(spark, tmp_path):
    vocabulary = {c: k for k, c in enumerate("abc")} | {"ab": 3, "abc": 4}
    library = Tokenizer(models.BPE(vocabulary, [("a", "b")]))
    library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert sorted(token_counts.whole_tokens(library.to_str())) == ["a", "ab", "b", "c"]
    library.save(str(tmp_path / "made_up.json"))
    docs = spark.createDataFrame([(1, "abc"), (2, "abcab" * 5000)], "doc_id long, text string")
    rows = token_counts.count_tokens(docs, str(tmp_path / "made_up.json")).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {1: 2, 2: 15000}


def test_codec_matches_the_library(docs):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = bpe_codec.encode_and_decode(docs, path("word_bpe_49k.json")).where("doc_id IS NOT NULL").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = expected("word_bpe_49k.json", TEXTS[r.doc_id])
        assert r.token_ids == ids
        assert r.decoded_text == library.decode(ids, skip_special_tokens=False)


def test_trie_encodes_random_words_as_the_library_does():
    draw = random.Random(1)
    words = ["".join(draw.choice("abcdeehlnorstth") for _ in range(draw.randint(1, 14))) for _ in range(3000)]
    words += [c * n for c in "a!" for n in range(1, 50)]
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    with open(path("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = bpe_codec.TextEncoder(f.read())
    assert encoder.encode(words) == [e.ids for e in library.encode_batch(words, add_special_tokens=False)]


def test_token_files_round_trip(spark, docs, tmp_path):
    token_files.write_token_files(docs.where("doc_id IS NOT NULL"), path("byte_bpe_50k.json"), str(tmp_path / "files"))
    start = 0
    for r in token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect():
        ids = [*expected("byte_bpe_50k.json", TEXTS[r.doc_id]), 2]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert zlib.crc32(r.tokens) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_no_documents(spark, docs, tmp_path):
    none = docs.limit(0)
    assert token_counts.count_tokens(none, path("byte_bpe_50k.json")).count() == 0
    assert bpe_codec.encode_and_decode(none, path("word_bpe_49k.json")).count() == 0
    token_files.write_token_files(none, path("byte_bpe_50k.json"), str(tmp_path / "files"))
    assert token_files.read_token_files(spark, str(tmp_path / "files")).count() == 0
