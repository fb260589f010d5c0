"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector by multiplying the letters' vectors, each rotated by its place
in the run, so that "abc" and "cab" differ. The vectors of all runs in a text
add up to the text's vector, those of all texts of a language to its
prototype, and a text gets the language whose prototype is nearest by cosine.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.columns import held, in_training_part, read_table
from wxlake.llm.words import slices

DIMENSIONS = 1024
#: Places for letters; 0 is the gap between words. Rare letters of large alphabets share places.
LETTERS = 128
#: What texts without any letter get.
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letter_places() -> np.ndarray:
    """The place of every code point's lower-case letter, 0 for what isn't a letter."""
    places = np.zeros(sys.maxunicode + 1, np.int32)
    for code in range(sys.maxunicode + 1):
        if chr(code).isalpha():
            letter = ord(chr(code).lower()[0])
            places[code] = letter - 96 if 97 <= letter <= 122 else 27 + letter % (LETTERS - 27)
    return places


def run_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random vectors of the letters at the first, second and third place of a run."""
    letters = np.random.default_rng(20240229).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    return np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters


def text_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The vector of each text, of length 1 or else 0, and whether it has any letter."""
    codes = np.frombuffer("\n\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    places = np.concatenate([letter_places()[codes], np.zeros(2, np.int32)])
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])[:len(codes)]
    runs = (places[:-2] * LETTERS + places[1:-1]) * LETTERS + places[2:]
    runs = runs[:len(codes)]
    # Runs within or at the edge of words; one with a gap in its middle would join two words.
    good = (places[1:-1][:len(codes)] > 0)
    runs, owner = runs[good], owner[good]
    has_letter = np.zeros(len(texts), bool)
    has_letter[np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])[:len(codes)][places[:len(codes)] > 0]] = True
    seen = np.zeros(LETTERS ** 3, bool)
    seen[runs] = True
    kinds = np.flatnonzero(seen)
    index = np.zeros(LETTERS ** 3, np.int32)
    index[kinds] = np.arange(len(kinds))
    first, second, third = held(run_vectors)
    vectors = (first[kinds // LETTERS ** 2] * second[kinds // LETTERS % LETTERS] * third[kinds % LETTERS]).astype(np.float32)
    sums = np.zeros((len(texts), DIMENSIONS), np.float32)
    step = max(1, 2_000_000 // max(1, len(kinds)))
    cell = owner * np.int64(len(kinds)) + index[runs]
    bounds = np.searchsorted(owner, np.arange(0, len(texts) + step, step))
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        low, n = k * step, min(step, len(texts) - k * step)
        if n > 0 and b > a:
            counts = np.bincount(cell[a:b] - low * len(kinds), minlength=n * len(kinds)).reshape(n, -1)
            sums[low:low + n] = counts.astype(np.float32) @ vectors
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    return sums / np.where(length > 0, length, 1), has_letter


def learn_prototypes(docs: DataFrame, per_language: int = 1000, longest: int = 20_000, id_column: str = "doc_id",
                     text_column: str = "text", language_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in alphabetical order and their prototypes.

    Learns from about ``per_language`` texts a language, or all where there are
    fewer, of up to ``longest`` bytes each, picked by a hash of the id. Rows
    without an id, text or language aren't learnt from; the caller leaves out
    those held back.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")) \
        .where("id IS NOT NULL AND lang IS NOT NULL").where(F.octet_length("text").between(1, longest))
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))
    # A row a language goes to the texts; each text then knows by itself whether it is drawn.
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    drawn = rows.join(F.broadcast(counts), "lang").where(draw < per_language / F.col("n"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = batch.column("lang").to_pylist(), 0
            for part in slices(t.as_py() for t in batch.column("text")):
                vectors, _ = text_vectors(part)
                own = np.array(langs[at:at + len(part)], object)
                at += len(part)
                for lang in set(own.tolist()):
                    sums[lang] = sums.get(lang, 0) + vectors[own == lang].sum(axis=0, dtype=np.float64)
        if sums:
            # Whole numbers add up to the same total in any order.
            vectors = pa.array([np.rint(v * 2.0 ** 32).astype(np.int64) for v in sums.values()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), vectors], ["lang", "vector"])

    partial = drawn.select("lang", "text").mapInArrow(add_up, "lang string, vector array<long>")
    totals: dict[str, np.ndarray] = {}
    for row in partial.select("lang", F.posexplode("vector").alias("at", "value")).groupBy("lang", "at") \
            .agg(F.sum("value").alias("value")).collect():
        totals.setdefault(row.lang, np.zeros(DIMENSIONS))[row["at"]] = row.value
    names = sorted(totals)
    prototypes = np.array([totals[n] / max(np.linalg.norm(totals[n]), 1e-12) for n in names]).reshape(-1, DIMENSIONS)
    return names, prototypes.astype(np.float32)


def language(text: F.Column, names: list[str], prototypes: np.ndarray) -> F.Column:
    """A struct of ``lang`` and ``score`` (the cosine, 0 at least) for each text.

    Texts that are null or have no letter get ``und`` and 0; other texts get
    null and 0 when no language was learnt. Equal cosines go to the alphabetically first language.
    """
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for part in slices(t.as_py() for t in texts):
            vectors, has_letter = text_vectors(part)
            cosines = vectors @ prototypes.T if names else np.zeros((len(part), 1))
            best = cosines.argmax(axis=1)
            langs += [(names or [None])[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter)]
            scores.append(np.where(has_letter, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(np.float64))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text)


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held back from learning."""
    docs = read_table(spark, tables_dir, "documents")
    names, prototypes = learn_prototypes(docs.where(in_training_part("doc_id")))
    return docs.select("doc_id", (~in_training_part("doc_id")).alias("held_out"),
                       language(F.col("text"), names, prototypes).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
