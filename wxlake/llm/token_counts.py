"""Token counts by the whole-token shortcut.

Most words of a text are vocabulary entries that encode alone as one token.
Which entries do so is proved once, before the scan: the tokenizers library
merges each of them from its characters, and an entry that its merges don't
reach is no shortcut.
A scan then splits a text into words and looks them up; merges run only for
words outside the proved set, once per distinct word that a worker meets.
The job has no shuffle: each text is counted where it is read.
"""

from __future__ import annotations

import os

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxlake.llm.byte_bpe import PATTERN, special_splitter, vocabulary_bytes
from wxlake.llm.columns import read_table, read_text

#: Counts of merged words that one worker remembers; it forgets them all when full.
REMEMBERED = 400_000


def _library(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer_json: str) -> list[str]:
    """Vocabulary strings that, standing alone as a word, encode as exactly one token."""
    words = []
    for token in vocabulary_bytes(tokenizer_json):
        try:
            words.append(token.decode("utf-8"))
        except UnicodeDecodeError:
            continue  # half a character never stands alone as a word
    encoded = _library(tokenizer_json).encode_batch(words, add_special_tokens=False)
    return [word for word, tokens in zip(words, encoded) if len(tokens.ids) == 1]


class WordCounts(dict):
    """Tokens of each word: proved whole tokens from the start, merged words as they appear."""

    def __init__(self, tokenizer_json: str, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole = whole
        self.encode = _library(tokenizer_json).encode
        self.special = special_splitter(tokenizer_json)
        self.words = regex.compile(PATTERN).findall

    def __missing__(self, word: str) -> int:
        n = len(self.encode(word, add_special_tokens=False).ids)
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        if len(word) <= 64:
            self[word] = n
        return n

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words(part))) for part in parts)


_counters: dict[int, WordCounts] = {}


def _counter(tokenizer_json: str, whole: list[str]) -> WordCounts:
    """This worker's counter, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _counters:
        _counters.clear()
        _counters[key] = WordCounts(tokenizer_json, whole)
    return _counters[key]


def token_count(text: F.Column, tokenizer_path: str) -> F.Column:
    """Number of tokens of each text, without begin or end tokens; null and empty texts have none.

    Special strings inside a text count as one token each, as the tokenizers library has it.
    """
    tokenizer_json = read_text(tokenizer_path)
    whole = whole_tokens(tokenizer_json)

    def count(texts: pa.Array) -> pa.Array:
        of_text = _counter(tokenizer_json, whole).of_text
        return pa.array((of_text(t.as_py()) for t in texts), pa.int64())

    return F.arrow_udf(count, "long")(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Returns one row per input row (repeated rows stay): the id column as it
    is, ``n_bytes``, ``n_tokens``, ``over_limit``. Other columns are not read.
    """
    text = F.col(text_column)
    return docs.select(
        F.col(id_column),
        F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes"),
        F.coalesce(token_count(text, tokenizer_path), F.lit(0)).cast("long").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json")
