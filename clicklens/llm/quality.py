"""Document quality from line labels of a linear-chain conditional random field.

Every line is good or bad. Its evidence is its own shape (symbols, digits,
repeated words, lengths) and that of the lines around it; transition weights
tie neighbouring labels. The forward-backward algorithm gives the probability
that each line is bad, given the whole text; the mean over all lines, weighted
by their bytes, is the text's badness, which a logistic curve turns into a score.

Labels exist for texts only. Lines of good texts are good; which lines of a bad
text are bad is found in turns with a line classifier, starting from all.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.bytes import row_sums, text_blocks, word_hashes, words
from clicklens.llm.common import about

#: About so many labelled texts train the model.
TRAINING_TEXTS = 6_000
_STEPS = 80

_SYMBOL, _DIGIT, _UPPER, _STOP = (np.zeros(256) for _ in range(4))
_SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:!?'\"()-"]] = 1
_DIGIT[48:58] = 1
_UPPER[65:91] = 1
_STOP[[ord(c) for c in ".!?"]] = 1


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines, and each row's first line. Every
    row has at least one line, which may be empty."""
    breaks = np.flatnonzero(data == 10) + 1
    cuts = np.sort(np.concatenate([offsets[:-1], breaks[~np.isin(breaks, offsets)]]))
    first = np.searchsorted(cuts, offsets[:-1])
    if len(first) > 1:  # empty rows start where the next row does
        same = np.concatenate([[0], np.cumsum(offsets[1:-1] == offsets[:-2])])
        first = first + same - np.maximum.accumulate(np.where(np.append(True, offsets[1:-1] != offsets[:-2]), same, 0))
    first = np.append(first, len(cuts))
    cuts = np.append(cuts, len(data))
    size = np.diff(cuts)
    starts, ends, word = words(data, cuts)
    count = np.diff(word)
    hashes = word_hashes(data, starts, ends)
    line = np.repeat(np.arange(len(size)), count)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    per = lambda table: row_sums(table[data], cuts) / np.maximum(size, 1)
    own = np.stack(
        [
            np.log1p(size) / 5, per(_SYMBOL) * 10, np.minimum(1, per(_SYMBOL) * 50), per(_DIGIT) * 10, per(_UPPER) * 10, per(_STOP) * 20,
            row_sums(again, word) / np.maximum(count, 1), row_sums((ends - starts).astype(float), word) / np.maximum(count, 1) / 10, count == 0, count == 1,
        ],
        axis=1,
    )
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    edge = np.zeros((len(own), 2))
    edge[first[:-1], 0] = 1
    edge[first[1:] - 1, 1] = 1
    return np.hstack([own, before, after, edge, np.ones((len(own), 1))]), size, first


def marginals(evidence: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is bad, and the expected transitions.

    ``evidence``: log-odds of bad by line; ``moves``: log-weights of label pairs."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    active = np.searchsorted(-count[order], -np.arange(count.max(initial=0)), "left")
    begin = first[:-1][order]
    emit = np.stack([-evidence, evidence], axis=1) / 2
    emit = np.exp(emit - emit.max(1, keepdims=True))
    moves = np.exp(moves)
    ahead, back = emit.copy(), np.full_like(emit, 0.5)
    for t, k in enumerate(active):
        at = begin[:k] + t
        if t:
            ahead[at] *= ahead[at - 1] @ moves
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = begin[: active[t]] + t
        told = emit[at] * back[at]
        joint = ahead[at - 1][:, :, None] * moves * told[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        new = told @ moves.T
        back[at - 1] = new / new.sum(1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(1), pairs


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + penalty * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return w


class LineField:
    """A trained field with the curve from badness to score."""

    def __init__(self, features: np.ndarray, size: np.ndarray, first: np.ndarray, good: np.ndarray):
        count = np.diff(first)
        text = np.repeat(np.arange(len(count)), count)
        suspect = ~good[text]
        bad = suspect.copy()
        weight = np.maximum(size, 1) / np.maximum(row_sums(np.maximum(size, 1), first), 1)[text]
        for _ in range(4):
            line = _logistic(features, bad.astype(float), weight)
            odds = features @ line
            best = np.maximum.reduceat(odds, first[:-1])
            bad = suspect & ((odds > 0) | (odds >= best[text]))
        self.weights, self.moves = line, np.zeros((2, 2))
        goal = np.zeros((2, 2))
        follow = np.flatnonzero(text[1:] == text[:-1])
        np.add.at(goal, (bad[follow].astype(int), bad[follow + 1].astype(int)), 1)
        state = [np.zeros(len(line)), np.zeros(len(line)), np.zeros((2, 2)), np.zeros((2, 2))]
        for step in range(1, _STEPS + 1):  # Adam on the log-likelihood of the label sequences
            p, pairs = marginals(features @ self.weights, first, self.moves)
            slopes = (features.T @ (bad - p) - self.weights * 0.5) / len(count), (goal - pairs - self.moves * 0.5) / len(count)
            for i, slope in enumerate(slopes):
                state[2 * i] = 0.9 * state[2 * i] + 0.1 * slope
                state[2 * i + 1] = 0.99 * state[2 * i + 1] + 0.01 * slope**2
                change = 0.05 * (state[2 * i] / (1 - 0.9**step)) / (np.sqrt(state[2 * i + 1] / (1 - 0.99**step)) + 1e-8)
                if i:
                    self.moves = self.moves + change
                else:
                    self.weights = self.weights + change
        self.curve = _logistic(self._summary(features, size, first), good.astype(float), np.ones(len(good)), 0.1)

    def _summary(self, features: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        p, _ = marginals(features @ self.weights, first, self.moves)
        weight = size + 1.0
        badness = np.clip(row_sums(p * weight, first) / row_sums(weight, first), 1e-4, 1 - 1e-4)
        return np.stack([np.log(badness / (1 - badness)), badness, np.ones(len(badness))], axis=1)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality for every row."""
        return 1 / (1 + np.exp(-np.clip(self._summary(*line_features(data, offsets)) @ self.curve, -30, 30)))


def train_line_field(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LineField | None:
    """Train on ``doc_id``, ``text`` and ``quality`` (1 good, 0 bad). Rows with a
    null text or label are left out. None if a kind is missing."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch["text"]):
                found, size, first = line_features(data, offsets)
                cut = lambda values, by=1, first=first: pa.ListArray.from_arrays(pa.array(first * by, pa.int32()), pa.array(values.ravel(), pa.float32()))
                yield pa.RecordBatch.from_pydict({"quality": batch["quality"][start:end], "size": cut(size), "features": cut(found, found.shape[1])})

    known = labelled.where("text is not null and quality in (0, 1)").select("doc_id", "text", F.col("quality").cast("int"))
    table = about(known, "doc_id", texts).select("text", "quality").mapInArrow(features, "quality int, size array<float>, features array<float>").toArrow()
    good = table["quality"].to_numpy() == 1
    if good.all() or not good.any():
        return None
    size = table["size"].combine_chunks()
    first = np.append(0, np.cumsum(pa.compute.list_value_length(size).to_numpy(zero_copy_only=False)))
    found = table["features"].combine_chunks().flatten().to_numpy().reshape(first[-1], -1).astype(float)
    return LineField(found, size.flatten().to_numpy().astype(float), first, good)


def score_quality(docs: DataFrame, field: LineField | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to ``docs``, replacing a column of
    that name. Null and empty texts are one empty line. Without a trained field
    every text gets 0.5."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [field.scores(data, offsets) for _, _, data, offsets in text_blocks(texts)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn("score", score.asNondeterministic()(F.col("text")) if field else F.lit(0.5))
