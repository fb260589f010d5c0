"""BPE encoding and decoding with word ends, by a trie of distinct words.

The encoding of a prefix is known from its last token alone: what stands
before that token is the encoding of a shorter prefix. A worker sorts the
distinct words that it hasn't met yet, which lists them as a depth-first walk
through their trie, and keeps the last token of every prefix on the current
path. Words that begin alike share that work. Which token ends a prefix
follows from pairs: exactly one token that fits the prefix's end stays apart
from the last token before it when the two are merged by rank.

Texts are encoded where they are read, without a shuffle; decoding looks
tokens up in Spark.
"""

from __future__ import annotations

import json
import math
import os
import re
import unicodedata
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxlake.llm.byte_bpe import byte_of_char
from wxlake.llm.columns import free_names, held, read_table, read_text

#: Split pattern of vocabularies of this family, for normalised text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
#: Characters outside the common scripts. The tokenizers library splits texts that hold any, since its table of
#: letters is of an older version of Unicode than the one here.
UNCOMMON = re.compile("[^\0-\u052f\u2010-\u203a\u20ac]")
WORD_END = "</w>"
#: Encoded words that one worker remembers; it forgets them all when full.
REMEMBERED = 200_000
#: Characters of texts that are split into words and encoded at once.
PART = 1_000_000


class WordEncoder:
    """Encodes words of stand-in characters (one a byte), the last of which carries the word end."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        #: For each merged token the two tokens that it is made of, and the merge's rank.
        self.parts = {a + b: (a, b, rank) for rank, (a, b) in reversed(list(enumerate(merges)))}
        self.longest = max(map(len, self.ids))
        self.apart: dict[tuple[str, str], bool] = {}

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging by rank leaves two neighbouring tokens as they are.

        While both are being built, the pieces at their border change when the
        piece on either side goes into a larger one. The two stay apart if no
        pair of border pieces may merge before that happens.
        """
        known = self.apart.get((left, right))
        if known is not None:
            return known
        # Border pieces from the first characters to the whole tokens, each with the rank that ends it.
        lefts, piece, ends = [], left, math.inf
        while True:
            lefts.append((piece, ends))
            if piece not in self.parts:
                break
            _, piece, ends = self.parts[piece]
        rights, piece, ends = [], right, math.inf
        while True:
            rights.append((piece, ends))
            if piece not in self.parts:
                break
            piece, _, ends = self.parts[piece]
        i, j, result = len(lefts) - 1, len(rights) - 1, True
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            rank = self.ranks.get((a, b), math.inf)
            # Of equal merges the one further left comes first.
            if rank < a_ends and rank <= b_ends and rank < math.inf:
                result = False
                break
            if a_ends == b_ends == math.inf:
                break
            if a_ends <= b_ends:
                i -= 1
            else:
                j -= 1
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        self.apart[left, right] = result
        return result

    def last_token(self, word: str, end: int, suffix: str, lasts: list[str]) -> str:
        """The last token of ``word[:end] + suffix``; ``lasts[n]`` is that of the first n characters."""
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + suffix
            if token in self.ids and (start == 0 or self.stay_apart(lasts[start], token)):
                return token
        raise ValueError(f"no token of the vocabulary ends {word[:end]!r}")

    def encode_all(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of every word, computed once for each prefix that the words share."""
        encoded, before, lasts = {}, "", [""]
        for word in sorted(words):
            shared = len(os.path.commonprefix([before[:len(lasts) - 1], word[:-1]]))
            del lasts[shared + 1:]
            for end in range(shared + 1, len(word)):
                lasts.append(self.last_token(word, end, "", lasts))
            token, at, ids = self.last_token(word, len(word), WORD_END, lasts), len(word), []
            at -= len(token) - len(WORD_END)
            ids.append(self.ids[token])
            while at > 0:
                ids.append(self.ids[lasts[at]])
                at -= len(lasts[at])
            encoded[word], before = ids[::-1], word
        return encoded


def normalise(text: str) -> str:
    """NFC, and lower case character by character (a Greek final sigma is not told apart)."""
    if not unicodedata.is_normalized("NFC", text):
        text = unicodedata.normalize("NFC", text)
    return text.replace("Σ", "σ").lower()


class TextEncoder:
    """Ids of whole texts; remembers the words that it has encoded."""

    def __init__(self, tokenizer_json: str):
        self.encoder = WordEncoder(tokenizer_json)
        added = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        self.special = {text: [i] for text, i in added.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.words = regex.compile(PATTERN).findall
        self.tokenizer_json = tokenizer_json
        self.char_of_byte = {b: c for c, b in byte_of_char().items()}
        self.known: dict[str, list[int]] = {}

    @cached_property
    def library(self) -> Tokenizer:
        """The library's own splitter, made only where a text needs it."""
        return Tokenizer.from_str(self.tokenizer_json)

    def stand_ins(self, word: str) -> str:
        return "".join(map(self.char_of_byte.__getitem__, word.encode("utf-8", "surrogatepass")))

    def split(self, text: str) -> list[str]:
        """The words of a text, normalised."""
        if not UNCOMMON.search(text):
            return self.words(normalise(text))
        normal = self.library.normalizer.normalize_str(text)
        return [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of every text; the special strings in a text are encoded as such."""
        split = []
        for text in texts:
            words = []
            for k, part in enumerate(self.cut.split(text) if self.cut else [text]):
                words.append([part] if k % 2 else self.split(part))
            split.append(words)
        new = {w for words in split for part in words[::2] for w in part if w not in self.known}
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = {w for words in split for part in words[::2] for w in part}
        names = {self.stand_ins(w): w for w in new}
        for name, ids in self.encoder.encode_all(list(names)).items():
            self.known[names[name]] = ids
        result = []
        for words in split:
            ids: list[int] = []
            for k, part in enumerate(words):
                of_word = self.special if k % 2 else self.known
                for word in part:
                    ids += of_word[word]
            result.append(ids)
        return result


def encoded(text: F.Column, tokenizer_path: str) -> F.Column:
    """Token ids of each text as an array; null and empty texts have none."""
    tokenizer_json = read_text(tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        encoder, parts = held(TextEncoder, tokenizer_json), []
        part, size = [], 0
        for text in texts:
            part.append(text.as_py() or "")
            size += len(part[-1])
            if size > PART:
                parts.append(pa.array(encoder.encode(part), pa.list_(pa.int32())))
                part, size = [], 0
        parts.append(pa.array(encoder.encode(part), pa.list_(pa.int32())))
        return pa.concat_arrays(parts)

    return F.arrow_udf(encode, "array<int>")(text)


def decoded(ids: F.Column, tokenizer_path: str) -> F.Column:
    """The text of token ids: their strings, word ends included, joined by one space."""
    spec = json.loads(read_text(tokenizer_path))
    strings = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    by_id = dict(zip(strings.values(), strings))
    vocabulary = F.split(F.lit("\n".join(by_id.get(i, "") for i in range(max(by_id) + 1))), "\n")
    return F.array_join(F.transform(ids, lambda i: F.get(vocabulary, i)), " ")


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """Every row and column of ``docs`` with ``token_ids`` and ``decoded_text`` added.

    Columns of those names are replaced. Null and empty texts have an empty
    array and an empty decoded text. Repeated rows stay as they are.
    """
    docs = docs.drop("token_ids", "decoded_text")
    (ids,) = free_names(docs, "encoded_ids")
    docs = docs.withColumn(ids, encoded(F.col(text_column), tokenizer_path))
    return docs.select(*[c for c in docs.columns if c != ids], F.col(ids).alias("token_ids"),
                       decoded(F.col(ids), tokenizer_path).alias("decoded_text"))


def run_bpe_codec(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with hashes of their ids and of the decoded texts."""
    vocabulary = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
