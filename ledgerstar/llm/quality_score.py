"""A quality score from document statistics: kernel ridge regression by random features.

Random Fourier features approximate a Gaussian kernel over standardised statistics of
each text.  Every partition of labelled documents adds up its share of the normal
equations; the sums meet in a tree, and the solved weights give raw scores, which an
isotonic regression turns into probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.texts import map_texts, words
from ledgerstar.session import stored

FEATURES = 256
RIDGE = 1e-3
#: Raw scores are counted in this many equal bins between -0.5 and 1.5 for calibration.
BINS = 1_000
_MARKS = ("#*$%&<>", "|", ".", ",", "!?", "0123456789", "\n")
STATISTICS = 10 + len(_MARKS)


def statistics(text: str) -> tuple[list[float]]:
    """Length, word, line, character and repetition statistics of one text."""
    own, size = words(text), max(len(text), 1)
    count = max(len(own), 1)
    lines = text.split("\n")
    times = Counter(own)
    plain = text.encode()
    packed = len(zstandard.ZstdCompressor(level=3).compress(plain))
    letters = sum(map(len, own)) / count
    values = [
        math.log1p(len(own)),
        letters,
        sum(len(word) ** 2 for word in times) / max(len(times), 1) / 100,
        len(times) / count,
        max(times.values(), default=0) / count,
        len(set(zip(own, own[1:]))) / count,
        len(set(lines)) / len(lines),
        math.log(size / len(lines)),
        math.log((len(plain) + 1) / packed),
        sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) / size,
    ]
    return ([*values, *(math.sqrt(sum(map(text.count, marks)) / size) for marks in _MARKS)],)


@dataclass
class Model:
    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, values: np.ndarray) -> np.ndarray:
        """Cosines whose inner products approach the Gaussian kernel, and a constant."""
        standard = np.clip((values - self.mean) / self.spread, -5, 5)
        waves = np.sqrt(2 / FEATURES) * np.cos(standard @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(values), 1))])

    def scores(self, values: np.ndarray) -> np.ndarray:
        raw = self.features(values) @ self.weights
        return raw if self.raw is None else np.interp(raw, self.raw, self.calibrated)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), STATISTICS)


def fit(labelled: DataFrame, seed: int = 1) -> Model:
    """Fit to ``stats`` and ``label`` (0 or 1).  Without any row every score is 0.5."""
    sums = labelled.select(F.posexplode("stats").alias("i", "x")).groupBy("i").agg(F.avg("x"), F.stddev_pop("x")).orderBy("i").collect()
    if not sums:
        sums = [(i, 0.0, 0.0) for i in range(STATISTICS)]
    draw = np.random.default_rng(seed)
    model = Model(
        np.array([r[1] for r in sums]),
        np.maximum([r[2] for r in sums], 1e-6),
        draw.normal(0, 1 / math.sqrt(STATISTICS), (STATISTICS, FEATURES)),
        draw.uniform(0, 2 * math.pi, FEATURES),
    )

    def equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = labelled.select("stats", "label").mapInArrow(equations, "sums binary")
    none = np.zeros((FEATURES + 1, FEATURES + 2))
    total = parts.rdd.map(lambda row: np.frombuffer(row[0]).reshape(none.shape)).treeAggregate(none, lambda a, b: a + b, lambda a, b: a + b)
    rows = max(total[-1, -2], 1.0)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * rows / FEATURES * np.eye(FEATURES + 1), total[:, -1])
    bins = F.least(F.greatest(F.floor((F.col("score") + 0.5) * (BINS / 2)), F.lit(0)), F.lit(BINS - 1))
    counts = score(labelled, model, ["label"]).groupBy(bins.alias("bin")).agg(F.count("*"), F.sum("label")).orderBy("bin").collect()
    model.raw, model.calibrated = isotonic([((b + 0.5) * 2 / BINS - 0.5, n, y) for b, n, y in counts])
    return model


def isotonic(points: list[tuple[float, float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve nearest to the label shares of ``(score, rows, ones)`` in
    ascending order, as its corner points."""
    blocks: list[list[float]] = []  # weighted score, rows, ones
    for at, rows, ones in points:
        blocks.append([at * rows, rows, ones])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    if not blocks:
        return np.array([0.0]), np.array([0.5])
    return np.array([b[0] / b[1] for b in blocks]), np.array([b[2] / b[1] for b in blocks])


def score(rows: DataFrame, model: Model, keys: list[str]) -> DataFrame:
    """The key columns and the ``score`` of each row's ``stats``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = model.scores(_matrix(batch.column(len(keys)))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], pa.array(made)], names=[*keys, "score"])

    kinds = dict(rows.dtypes)
    return rows.select(*keys, "stats").mapInArrow(run, ", ".join(f"`{k}` {kinds[k]}" for k in keys) + ", score double")


def quality_scores(docs: DataFrame, labels: DataFrame, held_out) -> DataFrame:
    """``doc_id, held_out, score`` for every row of ``docs``: how likely its ``labels``
    value ``quality`` is 1.

    ``held_out`` is a boolean column of ``doc_id``; marked rows are never learnt from.
    Only the text is looked at; null counts as empty, and such texts get a score too.
    Labels other than 0 and 1 are left out, repeated ones count as often as they come.
    """
    rows = stored(map_texts(docs, ["doc_id"], statistics, "doc_id long, stats array<double>"), "document_statistics")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    labelled = stored(rows.where(~held_out).join(known, "doc_id").select("stats", "label"), "labelled_statistics")
    marked = rows.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return score(marked, fit(labelled), ["doc_id", "held_out"])
