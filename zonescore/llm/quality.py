"""Quality grades of documents by ordinal cumulative-link regression.

Raters grade documents 0 (harmful), 1 (poor) or 2 (good).  One linear score
over hashed words and a few measures of form is shared by all grades; ordered
thresholds cut it, so P(grade >= k) = sigmoid(score - threshold k).  This gives
an expected grade for ranking and tail probabilities for selection.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonescore.llm.words import words_of_each

GRADES = 3
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_FORM = 8
_SYMBOLS = re.compile(rb"[!#$%&*|<>{}\[\]\\^~=_]")
_UPPER = re.compile(rb"[A-Z]")
_DIGIT = re.compile(rb"[0-9]")


def _form(text: bytes, words: np.ndarray, distinct: int) -> list[float]:
    """Measures of form between 0 and about 1: size, symbols, capitals, digits, repetition, line and word length."""
    n, size = max(1, len(words)), max(1, len(text))
    symbols, upper, digits = (len(p.findall(text)) for p in (_SYMBOLS, _UPPER, _DIGIT))
    return [np.log1p(n) / 10, min(1.0, 5 * symbols / size), upper / size, digits / size, 1 - distinct / n,
            min(1.0, text.count(b"\n") * 10 / size), min(2.0, size / n / 10), float(n < 5)]


def features(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, list[float]]]:
    """Sorted distinct word hashes and measures of form, per text."""
    plain = [(t or b"").translate(_PLAIN) for t in texts]
    for text, words in zip(texts, words_of_each(plain), strict=True):
        distinct = np.unique(words)
        yield distinct, _form(text or b"", words, len(distinct))


@dataclass(frozen=True)
class GradeModel:
    """Weights of known word hashes (sorted) and of form; thresholds ascend."""

    words: np.ndarray
    weights: np.ndarray
    form: np.ndarray
    thresholds: np.ndarray

    def tails(self, words: np.ndarray, form: list[float]) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2)."""
        score = float(np.dot(form, self.form))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            score += self.weights[at[self.words[at] == words]].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def _fit(row: np.ndarray, word: np.ndarray, form: np.ndarray, grade: np.ndarray, size: int,
         steps: int, shrink: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Adam on the likelihood of the grades; (row, word) are the non-zero cells of the word matrix."""
    n = len(grade)
    parts = np.zeros(size + _FORM + GRADES - 1)
    parts[-2:] = -1.0, np.log(2.0)  # the first threshold and the logarithm of the gap to the second
    m, v = np.zeros_like(parts), np.zeros_like(parts)
    share = np.array([(grade == g).sum() for g in range(GRADES)])
    balance = (n / np.maximum(share, 1) / GRADES)[grade] ** 0.5
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for t in range(1, steps + 1):
        w, f, low, gap = parts[:size], parts[size:size + _FORM], parts[-2], np.exp(parts[-1])
        score = np.bincount(row, w[word], n) + form @ f
        a, b = sigmoid(score - low), sigmoid(score - low - gap)
        chance = np.maximum(np.choose(grade, [1 - a, a - b, b]), 1e-9)
        da, db = a * (1 - a), b * (1 - b)
        d_low = np.choose(grade, [-da, da, np.zeros(n)]) / chance * balance / n   # by the score through a
        d_high = np.choose(grade, [np.zeros(n), -db, db]) / chance * balance / n  # by the score through b
        d = d_low + d_high
        g = -np.concatenate([np.bincount(word, d[row], size), form.T @ d, [-d.sum(), -d_high.sum() * gap]])
        g[:size] += shrink * w / n
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        parts -= 0.05 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-9)
    return parts[:size], parts[size:size + _FORM], np.array([parts[-2], parts[-2] + np.exp(parts[-1])])


def train(documents: DataFrame, ratings: DataFrame, most: int = 4_000, least_documents: int = 4, steps: int = 500,
          shrink: float = 4.0) -> GradeModel:
    """Fit on documents (doc_id, text) and their ratings (doc_id, grade).

    At most about ``most`` ratings of each grade are used, cut by a hash of
    doc_id; that bounds the list of ids sent to every task to find their texts
    without a shuffle.  Words that fewer than ``least_documents`` sampled
    documents hold are left out.  Rows without text or grade are not used;
    without any row every grade is as likely.
    """
    some = ratings.filter("doc_id is not null and grade is not null").select(
        "doc_id", F.col("grade").cast("int").alias("grade"))
    share = F.lit(0.0)
    for r in some.groupBy("grade").count().collect():
        share = F.when(F.col("grade") == r["grade"], min(1.0, most / r["count"])).otherwise(share)
    some = some.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    some = (documents.filter("text is not null").select("doc_id", "text").join(F.broadcast(some), "doc_id")
            .select("grade", "text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(features([x.as_py() for x in batch.column(1).cast(pa.large_binary())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([w.tobytes() for w, _ in found], pa.binary()),
                 pa.array([f for _, f in found], pa.list_(pa.float64()))], names=["grade", "words", "form"])

    sample = some.mapInArrow(rows, "grade int, words binary, form array<double>").toPandas()
    if not len(sample):
        return GradeModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(_FORM), np.array([0.0, 1.0]))
    words = [np.frombuffer(x, np.uint64) for x in sample["words"]]
    known, count = np.unique(np.concatenate(words), return_counts=True)
    known = known[count >= least_documents]
    at = [np.flatnonzero(np.isin(known, w, assume_unique=True)) for w in words]
    row = np.repeat(np.arange(len(at)), [len(x) for x in at])
    weights, form, thresholds = _fit(row, np.concatenate(at), np.array(sample["form"].tolist()),
                                     sample["grade"].to_numpy(), len(known), steps, shrink)
    kept = np.abs(weights) > 1e-3
    return GradeModel(known[kept], weights[kept], form, thresholds)


def grade(quality: Column, toxic: Column) -> Column:
    """The grade of a rated document; null where either rating is missing."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when((quality == 1) & (toxic == 0), 2)


def predict(documents: DataFrame, model: GradeModel) -> DataFrame:
    """Add expected_grade, p_not_harmful, p_good and selected (good more likely than not) from whole texts.

    A null or empty text is scored by its form alone.  Input columns named
    like the added ones are replaced; all others stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = ["expected_grade", "p_not_harmful", "p_good", "selected"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts = [x.as_py() for x in batch.column(batch.schema.get_field_index("text")).cast(pa.large_binary())]
            tails = np.array([m.tails(w, f) for w, f in features(texts)]).reshape(-1, GRADES - 1)
            columns = [tails.sum(axis=1), tails[:, 0], tails[:, 1], tails[:, 1] >= 0.5]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)],
                                             names=[*batch.schema.names, *added])

    rows = documents.drop(*added)
    schema = StructType(list(rows.schema.fields))
    for name in added[:3]:
        schema = schema.add(name, "double")
    return rows.mapInArrow(score, schema.add("selected", "boolean"))
