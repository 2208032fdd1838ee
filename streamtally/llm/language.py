"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads windows of UTF-8 bytes in both directions and gives every
position a probability for each language; a text gets the language with the
highest mean over all of its positions. It is trained in numpy by
backpropagation through time, on the driver, from a bounded sample of
labelled texts (`per_language` texts for each language, one passage of
PASSAGE characters from each). Scoring runs on the executors and reads whole
texts; the model is a few kilobytes.

Defined cases: a null text, a text without letters, or any text when no text
is labelled gets the language `und` and the score 0. Rows with a null label
teach nothing. Repeated rows are scored alike. Columns of the input named as
an output give way to it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from streamtally.llm.tokens import category
from streamtally.llm.words import free_name, map_texts, raw
from streamtally.sources.tables import read_table

UNKNOWN = "und"
PER_LANGUAGE = 400
PASSAGE = 512
WINDOW = 128
HIDDEN = 8
STEPS = 200
BATCH = 256
LEARNING_RATE = 0.02
#: Least mean probability at which the corpus pipeline accepts a document's language.
MIN_SCORE = 0.35
HALF = np.float32(0.5)
#: Windows scored together, so that their states stay in a processor's cache.
TOGETHER = 512


class Network:
    """Two gated recurrent layers, one for each reading direction, and a shared softmax over languages.

    `steps` and `gates` hold a byte's and the state's share of the update gate,
    the reset gate and the candidate state, side by side.
    """

    def __init__(self, n_languages: int, rng: np.random.Generator, hidden: int = HIDDEN):
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.hidden = hidden
        self.weights = [draw(256, 3 * hidden), draw(hidden, 3 * hidden), draw(hidden, n_languages),
                        draw(256, 3 * hidden), draw(hidden, 3 * hidden), draw(hidden, n_languages),
                        np.zeros(n_languages, np.float32)]

    def read(self, letters: np.ndarray, steps: np.ndarray, gates: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each byte; letters has a row for each position. keep: also what the gradient needs."""
        k, n = self.hidden, letters.shape[1]
        states, kept = np.zeros((len(letters) + 1, n, k), np.float32), []
        own, past = np.empty((n, 3 * k), np.float32), np.empty((n, 3 * k), np.float32)
        both, new = np.empty((n, 2 * k), np.float32), np.empty((n, k), np.float32)
        for t, column in enumerate(letters):
            state, after = states[t], states[t + 1]
            steps.take(column, 0, own, "clip")
            np.matmul(state, gates, past)
            np.add(own[:, :2 * k], past[:, :2 * k], both)
            np.tanh(both, both)
            both *= HALF
            both += HALF
            np.multiply(both[:, k:], past[:, 2 * k:], new)
            new += own[:, 2 * k:]
            np.tanh(new, new)
            if keep:
                kept.append((state, both[:, :k].copy(), both[:, k:].copy(), new.copy(), past[:, 2 * k:].copy()))
            np.subtract(state, new, after)
            after *= both[:, :k]
            after += new
        return states[1:], kept

    def unread(self, letters: np.ndarray, gates: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of `steps` and `gates` through time, from those of the states."""
        d_own, d_gates = np.empty((*letters.shape, 3 * self.hidden), np.float32), np.zeros_like(gates)
        carried = np.zeros_like(d_states[0])
        for t in range(len(letters) - 1, -1, -1):
            state, update, reset, new, past = kept[t]
            d = d_states[t] + carried
            d_new = d * (1 - update) * (1 - new * new)
            d_update = d * (state - new) * 2 * update * (1 - update)
            d_reset = d_new * past * 2 * reset * (1 - reset)
            np.concatenate([d_update, d_reset, d_new], 1, d_own[t])
            d_past = np.concatenate([d_update, d_reset, d_new * reset], 1)
            d_gates += state.T @ d_past
            carried = d * update + d_past @ gates.T
        order = np.argsort(letters, axis=None, kind="stable")
        present, first = np.unique(letters.ravel()[order], return_index=True)
        d_steps = np.zeros((256, 3 * self.hidden), np.float32)
        d_steps[present] = np.add.reduceat(d_own.reshape(-1, 3 * self.hidden)[order], first)
        return d_steps, d_gates

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Of each language at each position; windows has a row for each window."""
        steps, gates, out, steps_back, gates_back, out_back, bias = self.weights
        letters = np.ascontiguousarray(windows.T)
        ahead, _ = self.read(letters, steps, gates)
        back, _ = self.read(letters[::-1], steps_back, gates_back)
        scores = ahead @ out + (back @ out_back)[::-1] + bias
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        return scores / scores.sum(-1, keepdims=True)

    def gradients(self, windows: np.ndarray, used: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over the positions in use."""
        steps, gates, out, steps_back, gates_back, out_back, bias = self.weights
        letters = np.ascontiguousarray(windows.T)
        ahead, kept = self.read(letters, steps, gates, keep=True)
        back, kept_back = self.read(letters[::-1], steps_back, gates_back, keep=True)
        scores = ahead @ out + (back @ out_back)[::-1] + bias
        error = np.exp(scores - scores.max(-1, keepdims=True))
        error /= error.sum(-1, keepdims=True)
        error[:, np.arange(len(labels)), labels] -= 1
        error *= (used.T / used.sum())[:, :, None].astype(np.float32)
        error_back = error[::-1]
        return [*self.unread(letters, gates, kept, error @ out.T), np.einsum("tnh,tnl->hl", ahead, error),
                *self.unread(letters[::-1], gates_back, kept_back, error_back @ out_back.T),
                np.einsum("tnh,tnl->hl", back, error_back), error.sum((0, 1))]


def cut_windows(data: np.ndarray, offsets: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of all rows in windows of one row each, zero where a row has ended; which bytes are text; each window's row."""
    n = -(-np.diff(offsets) // size)
    row = np.repeat(np.arange(len(n)), n)
    first = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * size
    at = first[:, None] + np.arange(size)
    used = at < offsets[row + 1][:, None]
    return np.where(used, data[np.minimum(at, max(len(data) - 1, 0))], 0) if len(row) else at.astype(np.uint8), used, row


def train(texts: list[str], labels: list[str], steps: int = STEPS, seed: int = 0) -> tuple[list[str], Network | None]:
    """The languages found in labels and a network that tells them apart."""
    languages = sorted(set(labels))
    if not languages:
        return [], None
    rng = np.random.default_rng(seed)
    network = Network(len(languages), rng)
    windows, used, row = cut_windows(*raw(pa.array(texts, pa.string())))
    label = np.searchsorted(languages, labels)[row]
    places = [np.flatnonzero(label == k) for k in range(len(languages))]
    places = [p for p in places if len(p)]
    mean, square = [np.zeros_like(w) for w in network.weights], [np.zeros_like(w) for w in network.weights]
    for step in range(1, steps + 1 if places else 1):
        picked = np.concatenate([rng.choice(p, -(-BATCH // len(places))) for p in places])
        rate = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1))) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        for w, g, m, s in zip(network.weights, network.gradients(windows[picked], used[picked], label[picked]), mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= (rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return languages, network


def labelled_sample(docs: DataFrame, text: str, label: str, per_language: int) -> tuple[list[str], list[str]]:
    """One passage from each of at most per_language texts of each language, chosen by hash."""
    order = F.xxhash64(text)
    start = F.pmod(order, F.greatest(F.char_length(text) - PASSAGE, F.lit(1))) + 1
    passages = docs.where(F.col(label).isNotNull() & (F.char_length(text) > 0)).select(
        F.col(label).cast("string").alias("label"), order.alias("order"),
        F.col(text).substr(start.cast("int"), F.lit(PASSAGE)).alias("passage"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("order", "passage"))
    rows = passages.withColumn("rank", rank).where(F.col("rank") <= per_language).orderBy("label", "rank").collect()
    return [r.passage for r in rows], [r.label for r in rows]


def identify_languages(docs: DataFrame, text: str = "text", label: str = "lang", learn_from: Column | None = None,
                       keep: list[str] | None = None, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The columns `keep` of docs (default: all) with lang_pred and score. learn_from: rows whose label may teach."""
    teachers = docs if learn_from is None else docs.where(learn_from)
    languages, network = train(*labelled_sample(teachers, text, label, per_language))
    names = np.array([*languages, UNKNOWN], object)

    def prepare():
        letter = re.compile(f"[{category('L')}]").search

        def compute(column: pa.Array) -> list:
            data, offsets = raw(column)
            total = np.zeros((len(column), max(len(languages), 1)))
            windows, used, row = cut_windows(data, offsets)
            for k in range(0, len(row) if languages else 0, TOGETHER):
                part = slice(k, k + TOGETHER)
                shares = np.einsum("tnl,nt->nl", network.probabilities(windows[part]), used[part].astype(np.float32))
                np.add.at(total, row[part], shares)
            known = np.array([bool(languages and t.is_valid and letter(t.as_py())) for t in column], bool)
            score = np.where(known, np.minimum(total.max(1) / np.maximum(np.diff(offsets), 1), 1), 0)
            return [pa.array(names[np.where(known, total.argmax(1), len(languages))], pa.string()), score]

        return compute

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return map_texts(docs, text, docs.columns if keep is None else keep, fields, prepare)


def accepted(docs: DataFrame, text: str = "text", label: str = "lang", min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of docs whose language is recognised, with their own columns only."""
    row = free_name(docs, "row")
    boxed = docs.select(F.struct(*docs.columns).alias(row), F.col(text).alias("text"), F.col(label).alias("label"))
    found = identify_languages(boxed, "text", "label", keep=[row])
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select(f"{row}.*")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents, by a hash of the id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", held_out)
    return identify_languages(docs, learn_from=~F.col("held_out"), keep=["doc_id", "held_out"])
