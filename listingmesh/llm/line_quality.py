"""Document quality from its lines: a linear-chain conditional random field labels each line good or bad.

A line is described by its characters and words and by those of its neighbours; labels of
neighbouring lines also influence each other. Only whole documents are labelled for training: a
good one has good lines only, a bad one at least one bad line, and the model maximises the
probability of exactly that. A document's quality is the mean probability of its lines to be good
(forward-backward marginals), weighted by their length and put on the scale of the labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingmesh.llm.labelled import labelled_sample
from listingmesh.llm.text import WordCodes, in_small_batches, word_spans

TRAINING_ROWS = 4_000
"""Labelled documents that the model is fitted on, at most."""
GROUP_BYTES = 4_000_000
"""Documents are judged together until their texts reach this size."""

_CLASSES = (range(65, 91), b"#$%&*@^~<>{}\\=+_", b"!?", b"|", range(48, 58), b".,;:'\"()-")
_TABLE = np.zeros((len(_CLASSES), 256), np.uint8)
for _row, _members in zip(_TABLE, _CLASSES):
    _row[list(_members)] = 1


def line_features(texts: list[bytes], codes: WordCodes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of each text, and for all lines their length in bytes and features."""
    counts = np.array([t.count(b"\n") + 1 for t in texts])
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = ends - starts
    shares = [np.add.reduceat(row[data], starts, dtype=np.int64) / np.maximum(size, 1) for row in _TABLE]
    words = codes.of(joined.split())
    line = np.searchsorted(ends, word_spans(data, np.array([0, len(data)]))[0])
    n_words = np.bincount(line, minlength=len(ends))
    repeated = np.bincount(line[1:], (words[1:] == words[:-1]) & (line[1:] == line[:-1]), len(ends)) / np.maximum(n_words, 1)
    own = np.stack([*shares, repeated], axis=1)
    before, after = np.vstack([own[:1], own[:-1]]), np.vstack([own[1:], own[-1:]])
    first = np.cumsum(counts) - counts
    before[first], after[first + counts - 1] = own[first], own[first + counts - 1]  # no neighbours across documents
    other = np.stack([np.log1p(n_words) / 5, size / np.maximum(n_words, 1) / 20, n_words == 0, np.ones(len(ends))], axis=1)
    return counts, size, np.hstack([own, np.sqrt(own), (before + after) / 2, np.minimum(other, 3)])


@dataclass
class LineModel:
    """Weights of the features for a bad line, log-potentials of neighbouring labels, and the score's scale."""

    weights: np.ndarray
    steps: np.ndarray
    scale: tuple[float, float] = (0.0, 1.0)


def _marginals(counts: np.ndarray, bad: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line P(bad); per document the log-normaliser and expected pairs of neighbouring labels.

    ``bad`` has each line's log-odds. All documents advance together, the long ones first, so that
    those still running are always the first of them.
    """
    order = np.argsort(-counts, kind="stable")
    sizes, first = counts[order], (np.cumsum(counts) - counts)[order]
    running = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    local = np.exp(np.stack([np.minimum(0, -bad), np.minimum(0, bad)], axis=1))
    norm_log = np.maximum(0, bad)
    move = np.exp(steps)
    forward, backward, scale = np.empty((len(bad), 2)), np.ones((len(bad), 2)), np.ones(len(bad))
    for t, n in enumerate(running):
        at = first[:n] + t
        now = local[at] * (forward[at - 1] @ move) if t else local[at]
        scale[at] = now.sum(axis=1)
        forward[at] = now / scale[at, None]
    pairs = np.zeros((len(counts), 2, 2))
    for t in range(len(running) - 1, 0, -1):
        n = running[t]
        at = first[:n] + t
        ahead = local[at] * backward[at] / scale[at, None]
        pairs[order[:n]] += forward[at - 1][:, :, None] * move * ahead[:, None, :]
        backward[at - 1] = ahead @ move.T
    return (forward * backward)[:, 1], np.add.reduceat(np.log(scale) + norm_log, np.cumsum(counts) - counts), pairs


def fit_lines(texts: list[bytes], labels: list[int], steps: int = 120) -> LineModel:
    """Fit the field to documents' labels (1 good, 0 bad), then the scale of the score."""
    if not texts:
        return LineModel(np.zeros(25), np.zeros((2, 2)), (20.0, 0.0))
    counts, size, x = line_features(texts, WordCodes())
    good, owner = np.array(labels) > 0, np.repeat(np.arange(len(texts)), counts)
    weights = np.zeros(x.shape[1] + 3)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        moves = np.array([[0, weights[-3]], [weights[-2], weights[-1]]])
        p, log_norm, pairs = _marginals(counts, x @ weights[:-3], moves)
        all_good = np.exp(-log_norm)  # every line good has potential 1
        # Expected counts given the label, less those without it.
        factor = np.where(good, -1.0, all_good / np.maximum(1 - all_good, 1e-9))
        gradient = np.concatenate([x.T @ (p * factor[owner]), [(factor * pairs[:, a, b]).sum() for a, b in ((0, 1), (1, 0), (1, 1))]])
        gradient = gradient / len(texts) - 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model = LineModel(weights[:-3], np.array([[0, weights[-3]], [weights[-2], weights[-1]]]))
    share = _good_share(counts, size, x, model)
    slope = offset = 0.0
    for _ in range(50):  # logistic regression on one number, by Newton's method with a slight pull to 0
        q = 1 / (1 + np.exp(-(slope * share + offset)))
        design = np.stack([share, np.ones(len(share))], axis=1)
        step_to = np.linalg.solve((design.T * (q * (1 - q))) @ design + 1e-2 * np.eye(2), design.T @ (good - q) - 1e-2 * np.array([slope, offset]))
        slope, offset = slope + step_to[0], offset + step_to[1]
    model.scale = (float(slope), float(offset))
    return model


def _good_share(counts: np.ndarray, size: np.ndarray, x: np.ndarray, model: LineModel) -> np.ndarray:
    """Per document the mean probability of a good line, weighted by length; 1 if it has no characters."""
    p, _, _ = _marginals(counts, x @ model.weights, model.steps)
    first = np.cumsum(counts) - counts
    total = np.add.reduceat(size, first)
    return np.where(total > 0, np.add.reduceat(size * (1 - p), first) / np.maximum(total, 1), 1.0)


def quality_of(texts: list[bytes], model: LineModel, codes: WordCodes) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each text's score, and the numbers (from 0) of its lines that are more likely bad than good."""
    counts, size, x = line_features(texts, codes)
    score = 1 / (1 + np.exp(-(model.scale[0] * _good_share(counts, size, x, model) + model.scale[1])))
    bad = _marginals(counts, x @ model.weights, model.steps)[0] > 0.5
    return score, [np.flatnonzero(b) for b in np.split(bad, np.cumsum(counts)[:-1])]


def _score(model: LineModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            sizes = np.array([len(t.as_py() or b"") for t in batch.column("text")], np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // GROUP_BYTES)) + 1
            for rows in np.split(np.arange(batch.num_rows), cuts):
                if len(rows):
                    part = batch.slice(int(rows[0]), len(rows))
                    score, bad = quality_of([t.as_py() or b"" for t in part.column("text")], model, codes)
                    codes.trim()
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(score), pa.array([b.tolist() for b in bad], pa.list_(pa.int32()))],
                        ["doc_id", "score", "bad_lines"],
                    )

    return run


def line_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score and bad_lines.

    The model is fitted on at most ``rows`` documents that ``labels`` (doc_id, quality) marks 0 or
    1, and applied to every whole text. score is between 0 and 1, higher for better documents;
    bad_lines numbers the lines judged bad, from 0. NULL and empty texts are one empty line, which
    isn't bad. Without labels every score is high. Other columns are ignored; equal texts score equally.
    """
    model = fit_lines(*labelled_sample(docs, labels, "quality", rows))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _score(model), f"doc_id {id_type}, score double, bad_lines array<int>"
    )
