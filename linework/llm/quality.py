"""Select documents with an ordinal model of graded ratings.

A rating is a grade from 0 (worst) up.  The model is a cumulative-link
regression: one score per document, the sum of weights of its hashed tokens, and
ordered thresholds between the grades, so that P(grade >= k) =
sigmoid(score - threshold k).  All grades share the weights, which lets few rated
documents of a rare grade profit from the others.  The model gives an expected
grade and the probability of at least the wanted grade.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a run of letters and digits, or of other visible characters.
TOKEN = re.compile(r"[^\W_]+|[^\w\s]+|_+")
# Bytes of text whose tokens a worker holds at once.
PORTION_BYTES = 1_000_000


class OrdinalModel(NamedTuple):
    weights: np.ndarray  # one for each hashed token
    thresholds: np.ndarray  # ascending; threshold k lies between grades k and k+1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def token_slots(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed tokens of each text, as parallel arrays of row and slot, by row."""
    portion = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // PORTION_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(texts)]
    keys = [np.zeros(0, dtype=np.int64)]
    for start, end in zip(cuts, cuts[1:]):
        found = [TOKEN.findall((text.as_py() or "").lower()) for text in texts[start:end]]
        coded = pa.array([t for tokens in found for t in tokens], pa.string()).dictionary_encode()
        slot = np.array([xxhash.xxh64_intdigest(t) % slots for t in coded.dictionary.to_pylist()], dtype=np.int64)
        row = np.repeat(np.arange(start, end), [len(tokens) for tokens in found])
        keys.append(np.unique(row * slots + slot[coded.indices.to_numpy()]))
    return np.divmod(np.concatenate(keys), slots)


def _scores(row: np.ndarray, slot: np.ndarray, rows: int, weights: np.ndarray) -> np.ndarray:
    return np.bincount(row, weights=weights[slot], minlength=rows)


def fit(row: np.ndarray, slot: np.ndarray, grades: np.ndarray, n_grades: int, slots: int,
        penalty: float = 5.0) -> OrdinalModel:
    """Fit twice: with a penalty that leaves most tokens without a weight, then the others freely."""
    chosen = _descend(row, slot, grades, n_grades, slots, penalty).weights != 0
    kept = chosen[slot]
    return _descend(row[kept], slot[kept], grades, n_grades, slots, penalty / 10)


def _descend(row: np.ndarray, slot: np.ndarray, grades: np.ndarray, n_grades: int, slots: int,
             penalty: float, rounds: int = 150) -> OrdinalModel:
    """Climb the likelihood with a step size for each weight.

    Every step also moves each weight by ``penalty`` towards zero, measured like the
    gradient, so tokens that hardly bear on the grades keep the weight 0.
    """
    rows, each = len(grades), np.arange(len(grades))
    share = ((grades[:, None] > np.arange(n_grades - 1)).sum(axis=0) + 0.5) / (rows + 1)
    weights, thresholds = np.zeros(slots), -np.log(share / (1 - share))
    squares, threshold_squares = np.full(slots, 1e-8), np.full(n_grades - 1, 1e-8)
    for _ in range(rounds if rows else 0):
        # The likelihood of a grade is the difference between two neighbouring tails.
        inner = _sigmoid(_scores(row, slot, rows, weights)[:, None] - thresholds)
        tails = np.column_stack([np.ones(rows), inner, np.zeros(rows)])
        likely = np.maximum(tails[each, grades] - tails[each, grades + 1], 1e-9)
        slopes = tails * (1 - tails)
        own, above = slopes[each, grades] / likely, slopes[each, grades + 1] / likely
        step = np.bincount(slot, weights=(own - above)[row], minlength=slots)
        squares += step ** 2
        rate = 0.3 / np.sqrt(squares)
        weights += rate * step
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        move = np.array([above[grades == k].sum() - own[grades == k + 1].sum() for k in range(n_grades - 1)])
        threshold_squares += move ** 2
        thresholds = np.sort(thresholds + 0.3 * move / np.sqrt(threshold_squares))
    return OrdinalModel(weights, thresholds)


def train(documents: DataFrame, ratings: DataFrame, n_grades: int, max_rated: int = 8000,
          slots: int = 1 << 18) -> OrdinalModel:
    """Fit a model on whole texts of at most ``max_rated`` rated documents, chosen by a hash of their id.

    ``ratings`` has ``doc_id`` and ``grade`` (0 to n_grades - 1); rows with a NULL
    or an unknown document are left out.  Without any rating all documents are
    taken to have the best grade or the worst with equal odds.
    """
    chosen = (ratings.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, n_grades - 1))
              .select("doc_id", "grade").distinct().orderBy(F.xxhash64("doc_id"), "grade").limit(max_rated))

    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        row, slot = token_slots(texts, slots)
        ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(texts)))).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(slot.astype(np.int32)))

    rated = documents.select("doc_id", "text").join(chosen, "doc_id").select(
        "grade", hashed(F.col("text")).alias("slots")).toArrow()
    lists = rated["slots"].combine_chunks()
    row = np.repeat(np.arange(len(rated)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return fit(row, lists.flatten().to_numpy(), rated["grade"].to_numpy().astype(np.int64), n_grades, slots)


def grade(text: Column, model: OrdinalModel, wanted: int) -> Column:
    """A struct of the expected grade and the probability of grade ``wanted`` or better."""
    slots = len(model.weights)

    @F.arrow_udf("expected_grade double, tail_probability double")
    def graded(texts: pa.Array) -> pa.Array:
        row, slot = token_slots(texts, slots)
        tails = _sigmoid(_scores(row, slot, len(texts), model.weights)[:, None] - model.thresholds)
        return pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), pa.array(tails[:, wanted - 1])],
                                          names=["expected_grade", "tail_probability"])

    return graded(text)


def select_documents(documents: DataFrame, ratings: DataFrame, n_grades: int = 3, wanted: int = 2,
                     least_probability: float = 0.5, max_rated: int = 8000) -> DataFrame:
    """The documents likely to have grade ``wanted`` or better, with a column ``quality``.

    ``quality`` is a struct of expected_grade and tail_probability and replaces a
    column of that name.  A NULL text is graded as an empty one.  Repeated rows are
    graded alike, and an empty table gives an empty result.
    """
    model = train(documents, ratings, n_grades, max_rated)
    graded = documents.withColumn("quality", grade(F.col("text"), model, wanted))
    return graded.where(F.col("quality.tail_probability") >= least_probability)
