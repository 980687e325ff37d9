"""Quality classifier over learned subword vectors.

A document is the average of the vectors of its hashed words and character n-grams; a softmax
layer turns that average into class probabilities. Of word bigrams one is told apart, a word that
repeats the one before it, which has a vector of its own. Vectors and layer are trained together by
stochastic gradient descent in NumPy on a bounded sample of labelled documents. Because the
output is linear in the average, each distinct word of a task's texts is scored once.

Null and empty texts have an all-zero average, so they get the score of the bias alone. Texts of
any length are used whole. Repeated rows are scored alike, one output row for each input row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.words import Grams, coded, slices, totals

BUCKETS = 1 << 15
GRAMS = (3, 5)
#: Bytes of text scored at a time.
SLICE_BYTES = 3 << 20
#: The feature after the hashed ones: a word equal to the one before it.
REPEAT = BUCKETS


@dataclass
class QualityModel:
    """``weights``: what each feature adds to the log-odds of label 1, before averaging."""

    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Grams]:
    lists = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    codes, words, starts = coded(lists)
    return codes, starts, Grams(words, *GRAMS, BUCKETS)


def _repeats(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    same = np.zeros(len(codes))
    same[1:] = codes[1:] == codes[:-1]
    same[starts[:-1][starts[:-1] < len(codes)]] = 0
    return same


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature numbers and their shares for each labelled text: bounded, however long the text."""
    for batch in slices(batches, "text"):
        codes, starts, grams = _features(batch["text"])
        order = np.argsort(grams.owner, kind="stable")
        ids, firsts = grams.ids[order], np.searchsorted(grams.owner[order], np.arange(grams.n_words + 1))
        repeats = totals(_repeats(codes, starts), starts)
        found, shares = [], []
        for a, b, again in zip(starts, starts[1:], repeats):
            words, times = np.unique(codes[a:b], return_counts=True)
            own = np.concatenate([ids[firsts[w]:firsts[w + 1]] for w in words] or [ids[:0]])
            count = np.bincount(own, np.repeat(times, firsts[words + 1] - firsts[words]), BUCKETS + 1)
            count[REPEAT] = again
            seen = np.flatnonzero(count)
            found.append(seen.astype(np.int32))
            shares.append(count[seen] / max(count.sum(), 1))
        yield pa.record_batch([batch["label"].cast(pa.int32()), pa.array(found, pa.list_(pa.int32())),
                               pa.array(shares, pa.list_(pa.float32()))], names=["label", "ids", "shares"])


def train_quality(documents: DataFrame, labels: DataFrame, *, max_documents: int = 2_500, dim: int = 8,
                  epochs: int = 5, rate: float = 0.6, seed: int = 7) -> QualityModel:
    """Fit the classifier on ``documents(doc_id, text)`` and ``labels(doc_id, label 0 or 1)``.

    At most ``max_documents`` labelled rows are used, those with the smallest hash of their id, so
    the same tables give the same model. Without any labelled row every score is one half.
    """
    chosen = (labels.where("label in (0, 1) and doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_documents))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
            .select("label", "text").mapInArrow(_counted, "label int, ids array<int>, shares array<float>").toArrow())
    label = rows["label"].to_numpy()
    ids = [np.asarray(x) for x in rows["ids"].combine_chunks().to_numpy(zero_copy_only=False)] if len(rows) else []
    shares = [np.asarray(x) for x in rows["shares"].combine_chunks().to_numpy(zero_copy_only=False)] if len(rows) else []
    # Tasks return rows in any order; sorting by content makes training repeatable.
    by_content = sorted(range(len(ids)), key=lambda i: (label[i], len(ids[i]), ids[i][:50].tobytes()))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS + 1, dim)).astype(np.float32)
    layer = rng.normal(0, 0.1, (dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(by_content) if by_content else []:
            own = vectors[ids[i]]
            mean = shares[i] @ own
            logits = mean @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            # An average spreads the gradient over many vectors; the size of its support undoes that.
            vectors[ids[i]] = own - step * 20 * np.outer(shares[i], back)
    weights = vectors @ (layer[:, 1] - layer[:, 0])
    return QualityModel(weights, float(bias[1] - bias[0]))


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability of label 1 as column ``score``, in place of any column of that name."""
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    # Only texts go to Python and only scores come back; the other columns stay where they are.
    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, bias = shared.value
        for batch in texts:
            found = [np.zeros(0)]
            for part in slices([pa.record_batch([batch], names=["text"])], "text", SLICE_BYTES):
                codes, starts, grams = _features(part["text"])
                again = _repeats(codes, starts)
                summed = totals(grams.sums(weights)[codes] + weights[REPEAT] * again, starts)
                count = totals(grams.sizes()[codes] + again, starts)
                found.append(1 / (1 + np.exp(-(summed / np.maximum(count, 1) + bias))))
            yield pa.array(np.concatenate(found))

    return documents.drop(score).withColumn(score, scored(text))
