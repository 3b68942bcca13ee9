"""Score document quality with a linear-chain CRF over lines.

Each line is good or bad.  What is known of a line are counts of kinds of
characters and of repeated words, its own and its neighbours'.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.batches import score_texts

#: Labelled documents that the model is fitted to at most.
TRAINING_DOCS = 2000
#: Bytes by kind; bytes above 127 belong to letters.
KINDS = np.full(256, 1, np.uint8)
KINDS[:128] = 4
for _kind, _chars in enumerate((b" \t\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"", b".,;:'\"-()?")):
    KINDS[list(_chars)] = _kind
FEATURES = 9


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that isn't empty, and the lines' lengths in bytes."""
    raw = [line for line in text.encode("utf-8", "replace").split(b"\n") if line.strip()]
    if not raw:
        return np.zeros((1, FEATURES), np.float32), np.ones(1)
    sizes = np.array([len(line) for line in raw], np.int64)
    kinds = KINDS[np.frombuffer(b"".join(raw), np.uint8)]
    starts = np.cumsum(sizes) - sizes
    share = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6)], 1) / sizes[:, None]
    words = [line.split() for line in raw]
    many = np.array([len(w) for w in words])
    different = np.array([len(set(w)) for w in words])
    features = np.column_stack([share, np.log1p(sizes) / 5, 1 - different / many, (sizes / many) / 10])
    return features.astype(np.float32), sizes


def with_neighbours(features: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after, and a constant."""
    edge = np.zeros((1, features.shape[1]), features.dtype)
    before, after = np.concatenate([edge, features[:-1]]), np.concatenate([features[1:], edge])
    return np.column_stack([features, before, after, np.ones(len(features), features.dtype)])


def marginals(gains: list[np.ndarray], moves: np.ndarray) -> list[np.ndarray]:
    """The probability that each line is good, by forward-backward over many documents at once.

    *gains* holds each document's scores of good over bad.  Documents are
    padded to the longest of their kind of length, so one long text doesn't
    make the others long.
    """
    found: list[np.ndarray] = [np.empty(0)] * len(gains)
    order = sorted(range(len(gains)), key=lambda i: len(gains[i]))
    while order:
        longest = max(8, 2 * len(gains[order[0]]))
        part = [i for i in order if len(gains[i]) <= longest]
        order = order[len(part) :]
        steps = max(len(gains[i]) for i in part)
        score = np.zeros((steps, len(part), 2))
        for k, i in enumerate(part):
            score[: len(gains[i]), k, 1] = gains[i]
        sizes = np.array([len(gains[i]) for i in part])
        ahead, back = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, steps):
            ahead[t] = np.logaddexp(ahead[t - 1][:, :1] + moves[0], ahead[t - 1][:, 1:] + moves[1]) + score[t]
        for t in range(steps - 2, -1, -1):
            after = score[t + 1] + back[t + 1]
            step = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
            back[t] = np.where((t + 1 < sizes)[:, None], step, 0)
        both = ahead + back
        good = 1 / (1 + np.exp(np.clip(both[..., 0] - both[..., 1], -500, 500)))
        for k, i in enumerate(part):
            found[i] = good[: len(gains[i]), k]
    return found


@dataclass
class LineModel:
    """Weights of a line's features, scores of moving between bad (0) and good (1), and the final scale."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def raw(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The length-weighted mean over each document's lines of the probability to be good."""
        good = marginals([with_neighbours(f) @ self.weights for f, _ in texts], self.moves)
        return np.array([np.average(g, weights=sizes) for g, (_, sizes) in zip(good, texts)])

    def scores(self, texts: list[str]) -> np.ndarray:
        shares = self.raw([line_features(text) for text in texts])
        return 1 / (1 + np.exp(-(self.slope * shares + self.offset)))


def fit(documents: list[np.ndarray], sizes: list[np.ndarray], good: np.ndarray, rounds: int = 70, rate: float = 0.2) -> LineModel:
    """Fit to documents' line features, each line labelled as its document is.

    The gradient of the CRF's likelihood is the true counts less the expected
    ones.  Labels of whole documents can't teach how often good and bad lines
    alternate, so the moves only say that neighbours tend to agree.  Lastly the
    documents' mean probabilities are scaled to their labels.
    """
    if not documents:
        return LineModel(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)), 0.0, 3.0)
    lines = [with_neighbours(f) for f in documents]
    every, labels = np.concatenate(lines), np.repeat(good, [len(x) for x in lines]).astype(float)
    # A document counts once, however many lines it has.
    weight = np.concatenate([np.full(len(x), 1 / len(x)) for x in lines]) / len(lines)
    cuts = np.cumsum([len(x) for x in lines])[:-1]
    theta, moves = np.zeros(every.shape[1]), np.array([[0.5, -0.5], [-0.5, 0.5]])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        expected = np.concatenate(marginals(np.split(every @ theta, cuts), moves))
        gradient = every.T @ (weight * (expected - labels)) + 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model = LineModel(theta, moves)
    shares, slope, offset = model.raw(list(zip(documents, sizes))), 4.0, -2.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(slope * shares + offset)))
        x = np.column_stack([shares, np.ones(len(shares))])
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        slope, offset = np.array([slope, offset]) - np.linalg.solve(curve, x.T @ (p - good) + 1e-3 * np.array([slope, offset]))
    model.slope, model.offset = float(slope), float(offset)
    return model


def _features():
    def score(texts: list[str]) -> dict[str, list]:
        found = [line_features(text) for text in texts]
        return {"lines": [f.ravel() for f, _ in found], "sizes": [sizes.astype(float) for _, sizes in found]}

    return score


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most_docs: int = TRAINING_DOCS) -> LineModel:
    """A model fitted to at most *most_docs* labelled documents, chosen by a hash of their key.

    All lines of the chosen documents count.  Only line features reach the driver.  Labels may be 0, 1 or null, which
    teaches nothing.  Without any label every document is taken for good.
    """
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_key"), "_key").limit(most_docs)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    scored = score_texts(F.col("_text"), "lines array<float>, sizes array<double>", _features)
    rows = texts.select("_key", "_label", scored.alias("f")).select("_key", "_label", "f.lines", "f.sizes").collect()
    rows.sort(key=lambda row: (row[0], row[1], len(row[2])))
    features = [np.array(row[2], np.float32).reshape(-1, FEATURES) for row in rows]
    return fit(features, [np.array(row[3]) for row in rows], np.array([float(row[1] > 0) for row in rows]))


def _build(model: LineModel):
    return lambda texts: {"score": model.scores(texts)}


def score_quality(docs: DataFrame, model: LineModel, text: str = "text") -> DataFrame:
    """*docs* with ``score``, from 0 (bad) to 1 (good), of each whole text.

    Null and empty texts are scored as one empty line.
    """
    return docs.withColumn("score", score_texts(F.col(text), "score double", partial(_build, model))["score"])
