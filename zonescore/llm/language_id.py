"""Language identification by averaged hashed subword embeddings.

A text's subwords are its runs of one to three bytes after lower-casing A-Z
and turning digits and ASCII punctuation into spaces.  Each subword hashes to
one of ``BUCKETS`` embeddings; their average goes through a linear softmax.
Embeddings and softmax are trained together by stochastic gradient descent in
numpy on a bounded sample of labelled documents; a second part of the sample
calibrates the probabilities (one temperature) and the rejection threshold.

Since both layers are linear, a trained model folds into one table of bucket
by language, and whole texts are scored inside Spark tasks, a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 4096
UNKNOWN = "und"
_BLOCK = 1 << 18
_TO_SPACE = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
HAS_LETTER = r"\p{L}"


def subword_shares(text: bytes | None) -> np.ndarray:
    """The share of a text's subwords in every bucket; zeros without text."""
    total = np.zeros(BUCKETS)
    text = text or b""
    for at in range(0, len(text), _BLOCK):
        data = np.frombuffer(text[max(0, at - 2):at + _BLOCK].lower().translate(_TO_SPACE), np.uint8).astype(np.uint32)
        new = min(2, at)  # bytes seen before, which only complete longer subwords
        one = data[new:]
        two = data[:-1] * np.uint32(257) + data[1:]
        three = two[:-1] * np.uint32(263) + data[2:]
        for order, codes in enumerate((one, two[max(0, new - 1):], three)):
            mixed = (codes + np.uint32(order * 7919)) * np.uint32(2654435761)
            total += np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)
    return total / max(1.0, total.sum())


@dataclass(frozen=True)
class LanguageModel:
    """Logits of a text are ``shares @ table + bias``; below ``threshold`` a prediction is rejected."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    threshold: float

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        z = shares @ self.table + self.bias
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)


def _descend(x: np.ndarray, y: np.ndarray, classes: int, size: int, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """Adaptive stochastic gradient descent for embeddings and softmax; returns the folded table and the bias."""
    rng = np.random.default_rng(7)
    parts = [rng.normal(0, 0.5, (BUCKETS, size)), rng.normal(0, 0.1, (size, classes)), np.zeros(classes)]
    speed = [np.full_like(p, 1e-8) for p in parts]
    scale = 1 / np.maximum(np.sqrt(np.einsum("ij,ij->j", x, x) / len(x)), 1e-4)
    for _ in range(passes):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 64):
            rows = order[at:at + 64]
            shares = x[rows] * scale
            hidden = shares @ parts[0] / BUCKETS ** 0.5
            z = hidden @ parts[1] + parts[2]
            e = np.exp(z - z.max(axis=1, keepdims=True))
            error = e / e.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            steps = [shares.T @ (error @ parts[1].T) / BUCKETS ** 0.5, hidden.T @ error, error.sum(axis=0)]
            for p, s, g in zip(parts, speed, steps, strict=True):
                s += g * g
                p -= 0.05 * g / np.sqrt(s)
    return (scale[:, None] * parts[0] / BUCKETS ** 0.5) @ parts[1], parts[2]


def train(labelled: DataFrame, per_language: int = 300, size: int = 8, passes: int = 20,
          precision: float = 0.99) -> LanguageModel:
    """Fit a model on rows of (text, lang).

    At most ``per_language`` different texts of each language are used, those
    with the smallest hash, so the sample depends neither on how the table is
    stored nor on how often a text is repeated.  Only their subword shares
    reach the driver.  Every fifth
    document is kept for calibration: one temperature, then the lowest
    threshold above which at least ``precision`` of the predictions are right.
    Rows without text, letter or language are not used.
    """
    some = (labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER))
            .select("lang", F.xxhash64("text").alias("h"), "text"))
    bound = some.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()
    if not bound:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0), 0.0)
    # Hashes are uniform, so a cut of the hash range leaves a few more rows than needed, and no sort of all texts.
    cut = F.lit(None).cast("double")
    for row in bound:
        share = min(1.0, 2 * per_language / row["n"] + 20 / row["n"])
        cut = F.when(F.col("lang") == row["lang"], F.lit(share)).otherwise(cut)
    some = some.filter(F.pmod("h", F.lit(1_000_003)) < cut * 1_000_003).dropDuplicates(["lang", "h"])

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary())
            made = [subword_shares(t.as_py()).astype(np.float32).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(made, pa.binary())],
                                             names=["lang", "h", "shares"])

    found = some.mapInArrow(shares, "lang string, h long, shares binary").toPandas()
    found = found.sort_values(["lang", "h"]).groupby("lang").head(per_language)
    languages = tuple(sorted(found["lang"].unique()))
    x = np.frombuffer(b"".join(found["shares"]), np.float32).reshape(-1, BUCKETS)
    y = np.array([languages.index(v) for v in found["lang"]])
    held = np.arange(len(x)) % 5 == 4
    table, bias = _descend(x[~held], y[~held], len(languages), size, passes)
    if not held.any():
        return LanguageModel(languages, table, bias, 0.0)
    z = x[held] @ table + bias

    def chosen(t: float) -> np.ndarray:
        e = np.exp(t * (z - z.max(axis=1, keepdims=True)))
        return e / e.sum(axis=1, keepdims=True)

    at = np.arange(held.sum())
    best = min((0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0),
               key=lambda t: -np.log(chosen(t)[at, y[held]] + 1e-12).mean())
    p = chosen(best)
    order = np.argsort(-p.max(axis=1), kind="stable")
    right = np.cumsum((p.argmax(axis=1) == y[held])[order]) / (at + 1)
    good = np.flatnonzero(right >= precision)
    last = good[-1] if len(good) else 0
    threshold = 0.0 if last == len(order) - 1 else float(p.max(axis=1)[order[last]])
    return LanguageModel(languages, table * best, bias * best, threshold)


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every document, from its whole text.

    A text that is null or has no letter gets ``und``, score 0 and is rejected,
    as is every text when the model knows no language.  Input columns of these
    three names are replaced; all others stay as they are.
    """
    table = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = table.value
        for batch in batches:
            at = batch.schema.get_field_index("text")
            found = []
            for t in batch.column(at).cast(pa.large_binary()):
                p = m.probabilities(subword_shares(t.as_py()))
                best = int(p.argmax())
                found.append((m.languages[best], float(p[best])))
            names, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    rows = documents.drop("lang_pred", "score", "accepted")
    kinds = StructType(list(rows.schema.fields)).add("lang_pred", "string").add("score", "double")
    if model.languages:
        scored = rows.mapInArrow(score, kinds)
    else:
        scored = rows.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    known = F.coalesce(F.col("text").rlike(HAS_LETTER), F.lit(False)) & F.lit(bool(model.languages))
    return scored.withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("score")).otherwise(0.0),
        "accepted": known & (F.col("score") >= model.threshold),
    })
