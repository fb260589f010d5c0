"""Toxicity by a small recurrent network over overlapping windows of words.

Each word enters as three numbers: how much the word itself, and the most
telling and the average five-character piece of it, speak for toxic text in
the labelled sample. A gated recurrent network reads each window forwards and
backwards, attention pools its states into a score, and a text scores as its
worst window. Everything is trained in numpy on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.llm.columns import in_training_part, read_table
from wxlake.llm.words import Words, mix, slices, split_words

#: Words in a window, and from one window's start to the next.
WINDOW, STEP = 24, 12
UNITS = 8
BUCKETS = 1 << 18
_MASK = np.uint64(BUCKETS - 1)


def pieces(words: Words) -> np.ndarray:
    """The bucket of the five characters from each place on, or -1 where they aren't all of one word.

    The first or last of the five may be the gap beside the word. Place 0 is the gap before the text.
    """
    padded = np.concatenate([np.zeros(1, np.uint64), words.letters, np.zeros(4, np.uint64)])
    n = len(words.letters) + 1
    total = np.zeros(n, np.uint64)
    for k in range(5):
        total = total * np.uint64(0x9E3779B97F4A7C15) + padded[k:k + n]
    inside = (padded[1:n + 1] != 0) & (padded[2:n + 2] != 0) & (padded[3:n + 3] != 0)
    return np.where(inside, (mix(total) & _MASK).astype(np.int64), -1)


def evidence_table(buckets: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For each bucket -1 to 1: how much more often toxic texts have it, less where few texts do."""
    with_it = np.zeros((2, BUCKETS))
    for own, label in zip(buckets, toxic):
        with_it[int(label), own] += 1
    texts = np.bincount(toxic.astype(int), minlength=2)
    odds = np.log((with_it[1] + 0.5) / (texts[1] + 1)) - np.log((with_it[0] + 0.5) / (texts[0] + 1))
    total = with_it.sum(axis=0)
    return (np.clip(odds, -4, 4) / 4 * total / (total + 4)).astype(np.float32)


def word_inputs(words: Words, of_word: np.ndarray, of_piece: np.ndarray) -> np.ndarray:
    """The three numbers of each word, and a row of zeros at the end for the empty places of a window."""
    inputs = np.zeros((len(words.hashes) + 1, 3), np.float32)
    if len(words.hashes):
        found = pieces(words)
        known = np.where(found >= 0, of_piece[found], np.float32(0))
        inputs[:-1, 0] = of_word[words.hashes & _MASK]
        inputs[:-1, 1] = np.maximum.reduceat(known, words.starts)
        inputs[:-1, 2] = np.add.reduceat(known, words.starts) / (words.ends - words.starts)
    return inputs


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The word indices of every window, and the text that each belongs to; each text has one at least."""
    counts = np.diff(words.first)
    n = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1)
    owner = np.repeat(np.arange(len(counts)), n)
    start = words.first[owner] + STEP * (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n))
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < words.first[owner + 1][:, None], at, len(words.hashes)), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Two gated recurrent layers of opposite direction under attention pooling."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls) -> Network:
        draw = np.random.default_rng(11)
        shapes = {"attend": (2 * UNITS,), "out": (2 * UNITS,), "bias": (1,)}
        for way in ("forth", "back"):
            shapes |= {f"{way}_in": (3, 3 * UNITS), f"{way}_gates": (UNITS, 2 * UNITS), f"{way}_new": (UNITS, UNITS),
                       f"{way}_bias": (3 * UNITS,)}
        return cls({k: draw.normal(0, 0.3, s).astype(np.float32) * (not k.endswith("bias")) for k, s in shapes.items()})

    def _read(self, x: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States after each word (window, word, unit), in the order of reading."""
        w = self.weights
        entering = x @ w[f"{way}_in"] + w[f"{way}_bias"]
        state = np.zeros((len(x), UNITS), np.float32)
        states = np.empty((len(x), x.shape[1], UNITS), np.float32)
        for t in range(x.shape[1]):
            gates = _sigmoid(entering[:, t, :2 * UNITS] + state @ w[f"{way}_gates"])
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(entering[:, t, 2 * UNITS:] + (reset * state) @ w[f"{way}_new"])
            if keep is not None:
                keep.append((state, update, reset, new))
            state = state + update * (new - state)
            states[:, t] = state
        return states

    def forward(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A logit for each window."""
        kept = {"forth": [], "back": []} if keep is not None else {"forth": None, "back": None}
        states = np.concatenate([self._read(x, "forth", kept["forth"]),
                                 self._read(x[:, ::-1], "back", kept["back"])[:, ::-1]], axis=2)
        attention = np.exp(states @ self.weights["attend"])
        attention /= attention.sum(axis=1, keepdims=True)
        pooled = (attention[:, :, None] * states).sum(axis=1)
        if keep is not None:
            keep |= kept | {"states": states, "attention": attention, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def gradients(self, x: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy, by backpropagation through time."""
        w, keep, g = self.weights, {}, {}
        error = (_sigmoid(self.forward(x, keep)) - toxic) / len(x)
        states, attention, pooled = keep["states"], keep["attention"], keep["pooled"]
        g["bias"], g["out"] = np.array([error.sum()]), error @ pooled
        to_pooled = error[:, None] * w["out"]
        scores = attention * ((states - pooled[:, None]) @ to_pooled[:, :, None])[:, :, 0]
        g["attend"] = np.einsum("nt,ntu->u", scores, states)
        to_states = attention[:, :, None] * to_pooled[:, None] + scores[:, :, None] * w["attend"]
        for way, own in (("forth", to_states[:, :, :UNITS]), ("back", to_states[:, ::-1, UNITS:])):
            read = x if way == "forth" else x[:, ::-1]
            for name in ("in", "gates", "new", "bias"):
                g[f"{way}_{name}"] = np.zeros_like(w[f"{way}_{name}"])
            later = np.zeros((len(x), UNITS), np.float32)
            for t in reversed(range(x.shape[1])):
                state, update, reset, new = keep[way][t]
                here = own[:, t] + later
                to_new = here * update * (1 - new ** 2)
                to_reset_state = to_new @ w[f"{way}_new"].T
                to_gates = np.concatenate([here * (new - state) * update * (1 - update),
                                           to_reset_state * state * reset * (1 - reset)], axis=1)
                later = here * (1 - update) + to_reset_state * reset + to_gates @ w[f"{way}_gates"].T
                entering = np.concatenate([to_gates, to_new], axis=1)
                g[f"{way}_in"] += read[:, t].T @ entering
                g[f"{way}_bias"] += entering.sum(axis=0)
                g[f"{way}_gates"] += state.T @ to_gates
                g[f"{way}_new"] += (reset * state).T @ to_new
        return g

    def fit(self, x: np.ndarray, toxic: np.ndarray, rounds: int = 300, rate: float = 0.02) -> None:
        """Adam over random batches."""
        draw = np.random.default_rng(5)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, rounds + 1):
            batch = draw.integers(len(x), size=min(512, len(x)))
            for k, g in self.gradients(x[batch], toxic[batch]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] = (self.weights[k] - rate * (first[k] / (1 - 0.9 ** step))
                                   / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)


@dataclass
class Model:
    of_word: np.ndarray
    of_piece: np.ndarray
    network: Network

    def scores(self, texts: list[str]) -> np.ndarray:
        """0 to 1 for each text: its worst window's."""
        words = split_words(texts)
        inputs = word_inputs(words, self.of_word, self.of_piece)
        at, owner = windows(words)
        logits = np.concatenate([self.network.forward(inputs[at[k:k + 8192]]) for k in range(0, len(at), 8192)])
        return _sigmoid(np.maximum.reduceat(logits, np.searchsorted(owner, np.arange(len(texts)))).astype(np.float64))


def train(texts: list[str], toxic: np.ndarray) -> Model:
    """Fits the evidence tables, and the network on the most suspicious window of each text.

    The network learns from what the tables of one half say about the other,
    so that it doesn't trust words that a single text taught.
    """
    words = [split_words([t]) for t in texts]
    own_words = [np.unique(w.hashes & _MASK) for w in words]
    own_pieces = [np.unique(p[p >= 0]) for p in map(pieces, words)]
    half = np.arange(len(texts)) % 2 == 1
    chosen = np.zeros((len(texts), WINDOW, 3), np.float32)
    for side in (False, True):
        taught = np.flatnonzero(half != side)
        tables = [evidence_table([own[k] for k in taught], toxic[taught]) for own in (own_words, own_pieces)]
        for k in np.flatnonzero(half == side):
            inputs = word_inputs(words[k], *tables)[windows(words[k])[0]]
            chosen[k] = inputs[np.maximum(inputs[:, :, :2], 0).sum(axis=(1, 2)).argmax()]
    network = Network.fresh()
    network.fit(chosen, toxic.astype(np.float32))
    return Model(evidence_table(own_words, toxic), evidence_table(own_pieces, toxic), network)


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 3000, longest: int = 20_000) -> Model | None:
    """Learns from at most ``per_label`` texts a label, of up to ``longest`` bytes each, picked by a hash of the id.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic`` (0 or 1); the
    caller leaves out the labels held back.
    None if either label has no text.
    """
    # Drawn in eight parts, each small enough for Spark to cut it before the shuffle.
    order = Window.partitionBy("toxic", F.pmod(F.xxhash64("doc_id"), F.lit(8))).orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = labels.where("toxic IN (0, 1)").select("doc_id", "toxic", F.row_number().over(order).alias("n")) \
        .where(F.col("n") <= max(1, per_label // 8)).select("doc_id", "toxic").distinct()
    # Twice per_label ids at most, so they go to the texts and not the texts to them.
    sample = docs.select("doc_id", "text").where(F.octet_length("text").between(1, longest)) \
        .join(F.broadcast(drawn), "doc_id").toArrow().sort_by("doc_id")
    toxic = sample.column("toxic").to_numpy().astype(int)
    if len(set(toxic.tolist())) < 2:
        return None
    return train(sample.column("text").to_pylist(), toxic)


def toxicity(text: F.Column, model: Model | None) -> F.Column:
    """A score from 0 to 1 for each text, higher for toxic ones; without a model 0 for all.

    A null text scores as an empty one.
    """
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(part) for part in slices(t.as_py() for t in texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return F.lit(0.0) if model is None else F.arrow_udf(score, "double")(text)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of them is held back from learning."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(in_training_part("doc_id")))
    return docs.select("doc_id", (~in_training_part("doc_id")).alias("held_out"),
                       toxicity(F.col("text"), model).alias("score")) \
        .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
