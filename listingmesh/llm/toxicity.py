"""Toxicity of documents by multiple-instance learning: only documents are labelled, sentences are judged.

A sentence's probability comes from its words and their beginnings (so that inflected forms count
too). A document is toxic if at least one sentence is, so its score combines them by noisy-or:
1 - (1 - p1)(1 - p2)... The weights are fitted to the documents' labels through that formula,
and the trained model then points at the sentences that made a document toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingmesh.llm.labelled import labelled_sample
from listingmesh.llm.text import in_small_batches, then_free

TRAINING_ROWS = 6_000
"""Labelled documents that the model is fitted on, at most."""
THRESHOLD = 0.3

_END = b"\1"
_WORDS = bytes(
    1 if chr(b) in ".!?\n" else b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_KEEP = 200_000


def _tokens(text: bytes) -> list[bytes]:
    """Lower-cased words, with a mark at the end of each sentence."""
    return text.translate(_WORDS).replace(_END, b" \1 ").split()


def _features(word: bytes) -> list[bytes]:
    return [word, *(word[:k] + b"*" for k in (4, 5, 6) if len(word) >= k)]


class WordWeights(dict):
    """The summed weight of a word's features, remembered for words seen before."""

    def __init__(self, weights: dict[bytes, float]):
        self.weights = weights
        self[_END] = np.inf

    def __missing__(self, word: bytes) -> float:
        if len(self) > _KEEP:
            self.clear()
            self[_END] = np.inf
        value = self[word] = sum(map(self.weights.get, _features(word), repeat(0.0)))
        return value


def fit_toxicity(texts: list[bytes], labels: list[int], steps: int = 400) -> tuple[dict[bytes, float], float]:
    """Feature weights and the log-odds of a sentence without any, from labelled whole texts."""
    y = np.array(labels, float)
    toxic, clean = Counter(), Counter()
    for text in (t for t, label in zip(texts, labels) if label):
        toxic.update({f for w in set(_tokens(text)) if w != _END for f in _features(w)})
    toxic = Counter({f: n for f, n in toxic.items() if n >= 3})
    for text in (t for t, label in zip(texts, labels) if not label):
        clean.update({f for w in set(_tokens(text)) for f in _features(w) if f in toxic})
    share = (y.sum() + 1) / (len(y) + 2)

    def excess(feature: bytes) -> float:
        expected = share * (toxic[feature] + clean[feature])
        return (toxic[feature] - expected) / expected**0.5

    chosen = sorted((f for f in toxic if excess(f) > 3), key=lambda f: (-excess(f), f))
    column = {f: k for k, f in enumerate(chosen)}
    sentence, owner, rows, columns = -1, [], [], []
    for number, text in enumerate(texts):
        fresh = True
        for word in _tokens(text):
            if word == _END:
                fresh = True
                continue
            if fresh:
                sentence, fresh = sentence + 1, False
                owner.append(number)
            for f in _features(word):
                if f in column:
                    rows.append(sentence)
                    columns.append(column[f])
    owner, rows, columns = (np.array(x, np.int64) for x in (owner, rows, columns))
    weights, bias, pull = np.zeros(len(chosen)), -5.0, 1e-4
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(bias + np.bincount(rows, weights[columns], len(owner)))))
        whole = 1 - np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y)))
        slope = np.where(y > 0, (1 - whole) / np.maximum(whole, 1e-12), -1.0)[owner] * p  # of the log-likelihood, per sentence
        gradient = np.append(np.bincount(columns, slope[rows], len(chosen)), slope.sum()) / max(1, len(y))
        gradient[:-1] -= pull * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights + move[:-1], bias + move[-1]
    return dict(zip(chosen, weights.tolist())), float(bias)


def judge_sentences(text: bytes, words: WordWeights, bias: float) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (from 0, empty ones counted) and toxic probabilities of the sentences that have words."""
    tokens = _tokens(text)
    weights = np.fromiter(map(words.__getitem__, tokens), float, len(tokens))
    ends = np.isinf(weights)
    number = np.cumsum(ends)[~ends]
    if not len(number):
        return number, np.zeros(0)
    sums = np.bincount(number, weights[~ends])
    used = np.unique(number)
    return used, 1 / (1 + np.exp(-(bias + sums[used])))


def document_score(sentences: np.ndarray) -> float:
    """Noisy-or of the sentences' probabilities; 0 without sentences."""
    return float(-np.expm1(np.log1p(-np.minimum(sentences, 1 - 1e-12)).sum()))


def _score(weights: dict[bytes, float], bias: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordWeights(weights)
        for batch in batches:
            scores, found = [], []
            for value in batch.column("text"):
                text = value.as_py() or b""
                number, p = judge_sentences(text, words, bias)
                scores.append(document_score(p))
                bad = np.flatnonzero(p >= THRESHOLD)
                parts = text.translate(_ENDS).split(_END) if len(bad) else []
                found.append([
                    {"sentence": int(number[k]), "text": parts[number[k]].decode("utf-8", "replace").strip(), "probability": float(p[k])} for k in bad
                ])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(found, _FOUND)], ["doc_id", "score", "toxic_sentences"]
            )

    return run


_ENDS = bytes(1 if chr(b) in ".!?\n" else 32 if b == 1 else b for b in range(256))
_FOUND = pa.list_(pa.struct([("sentence", pa.int32()), ("text", pa.string()), ("probability", pa.float64())]))


def toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score and toxic_sentences.

    The model is fitted on at most ``rows`` documents that ``labels`` (doc_id, toxic) marks 0 or 1,
    and applied to every whole text. score is between 0 and 1. toxic_sentences has the number,
    text and probability of each sentence of at least 0.3. NULL, empty and wordless texts score 0.
    Without labels every score is low. Other columns are ignored; equal texts score equally.
    An empty table gives no rows.
    """
    weights, bias = fit_toxicity(*labelled_sample(docs, labels, "toxic", rows))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _score(weights, bias),
        f"doc_id {id_type}, score double, toxic_sentences array<struct<sentence: int, text: string, probability: double>>",
    )


def without_toxic(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` (doc_id, text) without the rows that score 0.3 or more; all columns are kept."""
    weights, bias = fit_toxicity(*labelled_sample(docs, labels, "toxic", rows))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordWeights(weights)
        for batch in batches:
            texts = ((t.as_py() or "").encode("utf-8", "surrogatepass") for t in batch.column("text"))
            yield batch.filter(pa.array([document_score(judge_sentences(t, words, bias)[1]) < THRESHOLD for t in texts], pa.bool_()))

    return in_small_batches(docs).mapInArrow(then_free(keep), docs.schema)
