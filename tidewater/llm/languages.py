"""Language of whole texts by a bidirectional gated recurrent network over bytes.

The network reads a window of bytes in both directions and gives every position a
probability for each language; a document's probabilities are the mean over all
its positions.  Every byte of a text is read: texts are cut into windows that are
run side by side, so time grows with the text and memory doesn't.

It is trained in numpy by backpropagation through time on windows from a bounded
sample of labelled documents (``DOCS_PER_LANGUAGE`` of each language, or fewer where
there are so many languages that this would pass ``MOST_DOCS``, chosen by a hash of
the id; windows from anywhere in the text).  Every label that occurs is learned.  Training uses the text and
its label only.

Defined results: a null text and one without a letter are ``und`` with score 0; so
is every text if there was nothing to learn from; repeated rows repeat; rows with
a null id are predicted like others; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import stored

UNKNOWN = "und"
WINDOW = 96  # bytes
HIDDEN = 8
DOCS_PER_LANGUAGE = 400
WINDOWS_PER_DOC = 4
LEAST_DRAWN = 10  # documents drawn of a language on average, so that none is left out by chance
MOST_DOCS = 80_000  # but at least one a language
STEPS = 300
BATCH = 192
RATE = 0.02
COLUMNS = 2048  # windows run side by side; fewer with very many languages
DOCS_AT_ONCE = 512


def _sigmoid(x: np.ndarray) -> None:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the middle one of three axes."""
    e = np.exp(x - x.max(axis=1, keepdims=True))
    e /= e.sum(axis=1, keepdims=True)
    return e


@dataclass
class Network:
    """Weights: per direction, byte inputs ``x`` and state ``u`` of the three gates; ``v`` and ``c`` for the output."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> Network:
        w = {}
        for way in ("f", "b"):
            w[f"x{way}"] = rng.normal(0, 0.3, (256, 3 * HIDDEN))
            w[f"u{way}"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            w[f"v{way}"] = rng.normal(0, 0.3, (HIDDEN, len(languages)))
        w["c"] = np.zeros(len(languages))
        return cls(languages, {k: x.astype(np.float32) for k, x in w.items()})

    def _read(self, way: str, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (positions, units, windows) after each position of ``data`` (positions, windows) in reading order."""
        h, windows = HIDDEN, data.shape[1]
        x, u = np.ascontiguousarray(self.weights[f"x{way}"].T), np.ascontiguousarray(self.weights[f"u{way}"].T)
        states = np.zeros((len(data) + 1, h, windows), np.float32)
        for t, row in enumerate(data.astype(np.intp)):
            before, held, seen = states[t], u @ states[t], x.take(row, axis=1)
            gates = seen[: 2 * h]
            gates += held[: 2 * h]
            _sigmoid(gates)
            z, r, new = gates[:h], gates[h:], seen[2 * h :]
            new += r * held[2 * h :]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((before, z, r, new, held[2 * h :]))
            np.subtract(before, new, out=states[t + 1])
            states[t + 1] *= z
            states[t + 1] += new
        return states[1:]

    def _output(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        w = self.weights
        return _softmax(w["vf"].T @ forward + w["vb"].T @ backward[::-1] + w["c"][:, None])

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probabilities (positions, languages, windows) of every position."""
        return self._output(self._read("f", data), self._read("b", data[::-1]))

    def gradients(self, data: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions, through time."""
        w, h = self.weights, HIDDEN
        kept: dict[str, list] = {"f": [], "b": []}
        states = {"f": self._read("f", data, kept["f"]), "b": self._read("b", data[::-1], kept["b"])}
        error = self._output(states["f"], states["b"])
        error[:, label, np.arange(data.shape[1])] -= 1
        error /= data.size
        grads = {k: np.zeros_like(x) for k, x in w.items()}
        grads["c"] = error.sum(axis=(0, 2))
        for way, rows, out in (("f", data, error), ("b", data[::-1], error[::-1])):
            u, v = w[f"u{way}"], w[f"v{way}"]
            grads[f"v{way}"] = np.tensordot(states[way], out, ((0, 2), (0, 2)))
            back = np.zeros((h, data.shape[1]), np.float32)
            inputs = np.empty((3 * h, *rows.shape), np.float32)
            for t in range(len(rows) - 1, -1, -1):
                before, z, r, new, held = kept[way][t]
                back = back + v @ out[t]
                d_new = back * (1 - z) * (1 - new * new)
                d_z = back * (before - new) * z * (1 - z)
                d_r = d_new * held * r * (1 - r)
                into = np.concatenate([d_z, d_r, d_new * r])
                grads[f"u{way}"] += before @ into.T
                inputs[: 2 * h, t], inputs[2 * h :, t] = into[: 2 * h], d_new
                back = back * z + u @ into
            for k in range(3 * h):
                grads[f"x{way}"][:, k] = np.bincount(rows.reshape(-1), inputs[k].reshape(-1), 256)
        return grads

    def fit(self, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> None:
        """Adam over random batches; ``windows`` is (examples, positions)."""
        first = {k: np.zeros_like(x) for k, x in self.weights.items()}
        second = {k: np.zeros_like(x) for k, x in self.weights.items()}
        for step in range(1, STEPS + 1):
            some = rng.integers(0, len(windows), BATCH)
            rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
            for k, g in self.gradients(windows[some].T, labels[some]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def documents(self, texts: list[str]) -> np.ndarray:
        """Mean probabilities (texts, languages) over all positions of each text."""
        data = [t.encode("utf-8", "surrogatepass").lower() or b" " for t in texts]
        sizes = np.array([len(d) for d in data])
        counts = -(-sizes // WINDOW)
        windows = np.frombuffer(b"".join(d.ljust(n * WINDOW, b" ") for d, n in zip(data, counts)), np.uint8).reshape(-1, WINDOW)
        owner = np.repeat(np.arange(len(texts)), counts)
        filled = np.full(len(windows), WINDOW)
        filled[np.cumsum(counts) - 1] = sizes - (counts - 1) * WINDOW
        total = np.zeros((len(texts), len(self.languages)))
        columns = max(1, COLUMNS * 32 // max(32, len(self.languages)))
        for at in range(0, len(windows), columns):
            some = slice(at, at + columns)
            shares = self.label(windows[some].T)
            shares *= (np.arange(WINDOW)[:, None] < filled[some])[:, None]  # not the padding
            np.add.at(total, owner[some], shares.sum(axis=0).T)
        return total / sizes[:, None]


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", seed: int = 7) -> Network | None:
    """A network for the languages of ``labelled``, or None if it has no labelled text."""
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    counts = stored(known.groupBy("lang").count(), "language-counts")
    per_language = max(1, min(DOCS_PER_LANGUAGE, MOST_DOCS // max(1, counts.count())))
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000)) < F.lit(1_000_000.0) * F.greatest(F.lit(per_language), F.lit(LEAST_DRAWN)) / F.col("count")
    places = F.transform(
        F.sequence(F.lit(1), F.lit(WINDOWS_PER_DOC)), lambda k: F.pmod(F.xxhash64("id", k), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    )
    picked = known.join(counts, "lang").where(draw).select("lang", "id", F.transform(places, lambda p: F.substring("text", p.cast("int"), F.lit(WINDOW))).alias("windows"))
    rows = sorted(picked.collect())  # bounded by the number of labels, MOST_DOCS and the window size
    languages = sorted({r["lang"] for r in rows})
    if not rows:
        return None
    examples = [(w.encode("utf-8", "surrogatepass").lower()[:WINDOW].ljust(WINDOW, b" "), languages.index(r["lang"])) for r in rows for w in r["windows"]]
    # Every language is seen equally often.
    rng = np.random.default_rng(seed)
    label = np.array([e[1] for e in examples])
    even = np.concatenate([rng.choice(np.flatnonzero(label == k), per_language * WINDOWS_PER_DOC) for k in range(len(languages))])
    network = Network.new(languages, rng)
    network.fit(np.frombuffer(b"".join(e[0] for e in examples), np.uint8).reshape(-1, WINDOW)[even], label[even], rng)
    return network


def language_of(text: Column, network: Network | None) -> Column:
    """A struct of the predicted ``lang`` and its mean probability ``score``."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        read = np.flatnonzero(texts.notna()) if network is not None else []
        for at in range(0, len(read), DOCS_AT_ONCE):
            some = read[at : at + DOCS_AT_ONCE]
            shares = network.documents([texts.iloc[k] for k in some])
            names[some] = np.array(network.languages, object)[shares.argmax(axis=1)]
            scores[some] = np.clip(shares.max(axis=1), 0, 1)
        return pd.DataFrame({"lang": names, "score": scores})

    # Called non-deterministic so that the planner never runs it twice for a filter and a result.
    return predict.asNondeterministic()(F.when(text.rlike(r"\p{L}"), text))


def identify(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every document."""
    found = docs.select(F.col(id_col).alias("doc_id"), language_of(F.col(text_col), network).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
