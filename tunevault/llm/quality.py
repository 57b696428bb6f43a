"""Text quality from how well good and bad examples help to compress a text.

Two Zstandard dictionaries are trained on blocks of labelled good and bad texts. A text
is compressed with each, whole and block by block; the difference of the compressed sizes
per byte is turned into a probability by a logistic curve fitted on further labelled rows.
"""

from __future__ import annotations

import math

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunevault.llm.batches import map_texts
from tunevault.llm.labelled import labelled_texts

PER_CLASS = 4_000
BLOCK = 1_024
BLOCKS_PER_TEXT = 6
DICTIONARY_BYTES = 112_640
LEVEL = 3


def blocks(data: bytes, size: int = BLOCK) -> list[bytes]:
    return [data[i : i + size] for i in range(0, len(data), size)]


def spread(items: list, most: int) -> list:
    """At most ``most`` items, evenly spaced over the list."""
    step = max(1.0, len(items) / most)
    return [items[int(i * step)] for i in range(min(most, len(items)))]


class SizeDifference:
    """(size with the bad dictionary - size with the good one) per byte of text."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = self._compressor(good), self._compressor(bad)

    @staticmethod
    def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)

    def __call__(self, text: str) -> float:
        data = text.encode("utf-8")
        good, bad = self.good.compress, self.bad.compress
        return sum(len(bad(b)) - len(good(b)) for b in blocks(data)) / max(1, len(data))


def fit_logistic(x: np.ndarray, y: np.ndarray, rows: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of P(y = 1 | x) by Newton's method with a weak pull to zero slope.

    ``rows`` is the number of rows that each example stands for.
    """
    rows = rows / rows.mean()
    scale = float(np.std(x)) or 1.0
    design, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (rows * (y - p)) - 1e-2 * weights
        hessian = (design * (rows * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def sigmoid(z: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def train_quality(docs: DataFrame, labels: DataFrame, train: Column, per_class: int = PER_CLASS):
    """Dictionaries and curve from at most about ``per_class`` labelled rows of each class.

    Half of the sample trains the dictionaries, the other half the curve, whose rows are weighted
    back to the classes' shares of all labels. Returns None if either class has too little text.
    """
    sample = labelled_texts(docs, labels.filter(F.col("quality").isin(0, 1)), "quality", per_class, train)
    half = F.pmod(F.xxhash64("doc_id", F.lit("halves")), F.lit(2))

    def excerpts():
        def cut(texts):
            found = [(row, b) for row, t in enumerate(texts) for b in spread(blocks(t.encode("utf-8")), BLOCKS_PER_TEXT)]
            return {"block": [b for _, b in found]}, [row for row, _ in found]

        return cut

    found = map_texts(sample.filter(half == 0), excerpts, "block binary", keep=("label",)).collect()
    dictionaries = []
    for label in (1, 0):
        parts = sorted(bytes(r["block"]) for r in found if r["label"] == label)
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, parts, level=LEVEL)
        except (zstandard.ZstdError, ValueError):  # too few examples for a dictionary
            return None
        dictionaries.append(trained.as_bytes())

    def differences():
        difference = SizeDifference(*dictionaries)
        return lambda texts: ({"x": [difference(t) for t in texts]}, None)

    curve = map_texts(sample.filter(half == 1), differences, "x double", keep=("label", "weight")).toPandas()
    if curve["label"].nunique() < 2:
        return None
    return (*dictionaries, *fit_logistic(curve["x"].to_numpy(), curve["label"].to_numpy(float), curve["weight"].to_numpy()))


def score_quality(docs: DataFrame, labels: DataFrame, train: Column, threshold: float = 0.7, keep=("doc_id",)) -> DataFrame:
    """Columns ``keep`` plus ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Only labelled rows that ``train`` admits are learned from. Null and empty texts get the
    score of a size difference of zero; without labels of both classes every score is 0.5.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(train_quality(docs, labels, train))

    def scorer():
        if model.value is None:
            return lambda texts: ({"score": [0.5] * len(texts), "predicted": [int(threshold <= 0.5)] * len(texts)}, None)
        good, bad, slope, intercept = model.value
        difference = SizeDifference(good, bad)

        def score(texts):
            scores = [sigmoid(slope * difference(t or "") + intercept) for t in texts]
            return {"score": scores, "predicted": [int(s >= threshold) for s in scores]}, None

        return score

    return map_texts(docs, scorer, "score double, predicted int", keep=keep)
