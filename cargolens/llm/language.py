"""Language identification by a small convolutional network over bytes.

Bytes are embedded, filters of several widths run over a window of fixed length,
each filter keeps its largest response, and a softmax layer turns these into
language probabilities.  The network is trained in numpy on windows of labelled
texts; then all windows of every whole text are scored in batches, and a text's
language is the one with the highest mean log-probability over its windows.

Defined results: texts that are NULL or hold no letter are ``und`` with score 0, as is
every text when there is nothing to learn from.  Repeated rows are judged alike.
Memory is bounded by a batch of windows, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
SAMPLE = 6000
STEPS = 1500
UNKNOWN = "und"
_BATCH = 128


class ByteNetwork:
    """Embedding, filters of several widths with max pooling, and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"bytes": rng.normal(0, 0.5, (256, EMBEDDING))}
        for width in WIDTHS:
            size = width * EMBEDDING
            self.weights[f"filter{width}"] = rng.normal(0, size**-0.5, (size, FILTERS))
            self.weights[f"bias{width}"] = np.zeros(FILTERS)
        self.weights["out"] = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages)))
        self.weights["out_bias"] = np.zeros(len(languages))
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Every filter's response at each place of each window where the widest filter fits."""
        widest = max(WIDTHS) * EMBEDDING
        filters = [np.pad(self.weights[f"filter{w}"], ((0, widest - w * EMBEDDING), (0, 0))) for w in WIDTHS]
        embedded = self.weights["bytes"][windows].reshape(len(windows), -1)
        runs = np.lib.stride_tricks.sliding_window_view(embedded, widest, axis=1)[:, ::EMBEDDING]
        return (runs.reshape(-1, widest) @ np.concatenate(filters, axis=1)).reshape(*runs.shape[:2], -1)

    def _active(self, best: np.ndarray) -> np.ndarray:
        return np.maximum(best + np.concatenate([self.weights[f"bias{w}"] for w in WIDTHS]), 0)

    def _log_softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights["out"] + self.weights["out_bias"]
        scores = scores - scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row per window, one column per language."""
        return self._log_softmax(self._active(self._responses(windows).max(axis=1)))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy; only the winning place of each filter passes it on."""
        responses = self._responses(windows)
        places = responses.argmax(axis=1)
        pooled = self._active(np.take_along_axis(responses, places[:, None], axis=1)[:, 0])
        error = np.exp(self._log_softmax(pooled))
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        found = {"out": pooled.T @ error, "out_bias": error.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"].T) * (pooled > 0)
        for k, width in enumerate(WIDTHS):
            mine = slice(k * FILTERS, (k + 1) * FILTERS)
            part = back[:, mine]
            seen = windows[np.arange(len(windows))[:, None, None], places[:, mine, None] + np.arange(width)]
            runs = self.weights["bytes"][seen].reshape(len(windows), FILTERS, -1)
            found[f"filter{width}"] = np.einsum("bf,bfs->sf", part, runs)
            found[f"bias{width}"] = part.sum(axis=0)
            onward = part[:, :, None] * self.weights[f"filter{width}"].T[None]
            np.add.at(found["bytes"], seen.reshape(-1), onward.reshape(-1, EMBEDDING))
        return found


def _drawn_windows(texts: list[bytes], rng: np.random.Generator) -> np.ndarray:
    """A window from anywhere in each text, some cut short so that short texts are known too."""
    windows = np.zeros((len(texts), WINDOW), np.uint8)
    for row, text in zip(windows, texts):
        size = min(len(text), WINDOW if rng.random() < 0.6 else int(rng.integers(12, WINDOW)))
        start = int(rng.integers(0, len(text) - size + 1))
        row[:size] = np.frombuffer(text, np.uint8, size, start)
    return windows


def train(texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 0) -> ByteNetwork:
    """Fit a network by Adam, each step on 32 texts drawn anew."""
    network = ByteNetwork(sorted(set(labels)), seed)
    wanted = np.array([network.languages.index(label) for label in labels])
    rng = np.random.default_rng(seed)
    first = {name: np.zeros_like(w) for name, w in network.weights.items()}
    second = {name: np.zeros_like(w) for name, w in network.weights.items()}
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(texts), 32)
        rate = 0.01 * (1 - 0.9 * step / steps)
        for name, slope in network.gradients(_drawn_windows([texts[i] for i in chosen], rng), wanted[chosen]).items():
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.001 * (slope**2 - second[name])
            moved = (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
            network.weights[name] -= (rate * moved).astype(np.float32)
    return network


def training_sample(docs: DataFrame, may_learn: Column, most: int = SAMPLE) -> tuple[list[bytes], list[str]]:
    """Parts of at most ``most`` labelled texts with a letter, drawn by hash, each from a place drawn by hash."""
    draw = F.xxhash64("text", "doc_id")
    latest = F.greatest(F.char_length("text") - 2 * WINDOW, F.lit(0)) + 1
    part = F.substring("text", (F.pmod(draw, latest) + 1).cast("int"), F.lit(2 * WINDOW))
    labelled = docs.where(may_learn & F.col("lang").isNotNull())
    # A first draw of about twice the sample keeps what tasks send to the driver bounded as well.
    share = min(1.0, 2 * most / max(1, labelled.count()))
    rows = (
        labelled.where((F.pmod(draw, F.lit(1 << 40)) < int(share * (1 << 40))) & has_letter(F.col("text")))
        .select("lang", part.alias("part"), draw.alias("draw"))
        .orderBy("draw", "part")
        .limit(most)
        .collect()
    )
    return [r.part.encode() for r in rows], [r.lang for r in rows]


def has_letter(text: Column) -> Column:
    """Whether a text is known and holds any letter."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _scored(texts: list[bytes], network: ByteNetwork) -> np.ndarray:
    """The mean log-probabilities of each text over all its windows, weighted by their bytes."""
    sums = np.zeros((len(texts), len(network.languages)))
    held: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def run() -> None:
        windows, own = np.concatenate(held), np.concatenate(owners)
        for at in range(0, len(windows), _BATCH):
            part = windows[at : at + _BATCH]
            filled = (part != 0).sum(axis=1, keepdims=True)
            np.add.at(sums, own[at : at + _BATCH], filled * network.log_probabilities(part))
        held.clear()
        owners.clear()

    waiting = 0
    for n, text in enumerate(texts):
        for start in range(0, len(text), _BATCH * WINDOW):
            part = np.frombuffer(text, np.uint8)[start : start + _BATCH * WINDOW]
            windows = np.pad(part, (0, -len(part) % WINDOW)).reshape(-1, WINDOW)
            held.append(windows)
            owners.append(np.full(len(windows), n))
            waiting += len(windows)
            if waiting >= _BATCH:
                run()
                waiting = 0
    if held:
        run()
    return sums / np.maximum([[len(t)] for t in texts], 1)


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column("text")]
            known = batch.column("known").to_pylist()
            if network is None or not texts:
                best, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
            else:
                chances = np.exp(_scored(texts, network))
                chances /= chances.sum(axis=1, keepdims=True)
                best = [network.languages[k] if ok else UNKNOWN for k, ok in zip(chances.argmax(axis=1), known)]
                score = np.where(known, chances.max(axis=1), 0.0)
            columns = [batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), has_letter(F.col("text")).alias("known"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def identify(docs: DataFrame, may_learn: Column, sample: int = SAMPLE) -> DataFrame:
    """Train on the rows that ``may_learn`` selects, then predict every row of ``docs`` (``doc_id``, ``text``, ``lang``)."""
    texts, labels = training_sample(docs, may_learn, sample)
    return predict(docs, train(texts, labels) if texts else None)
