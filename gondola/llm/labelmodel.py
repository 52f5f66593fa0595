"""Learn from many weak voters instead of hand-given truth: a generative label model and a linear classifier."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType

from gondola.llm.textarrays import text_slices


@dataclass
class LabelModel:
    """Probability that the true label is 1, from votes of 1, -1 and 0 (no opinion).

    rates[y, j] is how often voter j votes 1, among its votes on texts of
    label y: its accuracy.  weights[j] is the part of voter j that other
    voters do not repeat: voters that err together count once.
    """

    prior: float
    rates: np.ndarray
    weights: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        for_one, for_other = (np.log(self.rates[1] / self.rates[0]), np.log((1 - self.rates[1]) / (1 - self.rates[0])))
        odds = (votes > 0) @ (self.weights * for_one) + (votes < 0) @ (self.weights * for_other)
        return 1 / (1 + np.exp(-np.clip(odds + np.log(self.prior / (1 - self.prior)), -40, 40)))


def fit_label_model(votes: np.ndarray, start: np.ndarray, independent: int | None = None, rounds: int = 30, trust: float = 0.9) -> LabelModel:
    """Estimate the voters' accuracies and correlations by expectation-maximisation.

    votes is (texts, voters); start is a first guess at every text's
    probability of label 1.

    independent is the number of a voter that does not err with the others,
    such as a person's mark.  What the others say about a text tells how often it is
    right, and it is taken to be right at least as often as trust says; that
    keeps the classes' meaning, while marks that many others contradict are
    overruled.
    """
    said, yes = (votes != 0).astype(np.float32), (votes > 0).astype(np.float32)
    guess = others = start.astype(np.float32)
    for _ in range(rounds):
        classes = np.stack([1 - guess, guess])
        rates = (classes @ yes + 0.5) / (classes @ said + 1)
        # What a voter says beyond what the label explains; voters alike in this repeat each other.
        rest = said * (yes - guess[:, None] * rates[1] - (1 - guess[:, None]) * rates[0])
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        weights = 1 / np.maximum(1, np.maximum(0, rest.T @ rest / spread[:, None] / spread).sum(0))
        if independent is not None:
            weights[independent] = 1
            judged = np.stack([1 - others, others])
            right = (judged @ yes[:, independent] + 0.5) / (judged @ said[:, independent] + 1)
            rates[:, independent] = min(right[0], 1 - trust), max(right[1], trust)
        rates = np.clip(rates.astype(float), 1e-4, 1 - 1e-4)
        model = LabelModel(float(np.clip(guess.mean() if len(guess) else 0.5, 1e-3, 1 - 1e-3)), rates, weights.astype(float))
        before, guess = guess, model.posterior(votes).astype(np.float32)
        if independent is not None:
            silent = LabelModel(model.prior, model.rates, np.where(np.arange(len(weights)) == independent, 0, model.weights))
            others = silent.posterior(votes).astype(np.float32)
        if not len(guess) or np.abs(guess - before).max() < 1e-4:
            break
    return model


def posterior_of_kinds(votes: np.ndarray, kinds: int = 12, rounds: int = 2000) -> np.ndarray:
    """Probability that each text's true label is 1, where label 0 has many kinds and every voter knows a few of them.

    votes is (texts, voters).  Expectation-maximisation estimates how often
    each voter votes 1 on texts of label 1 and on each kind of label 0.  The
    most frequent combinations of two or more voters against a text are
    the first guess at the kinds, unless one of these voters is alone more often than they
    are together; a single such voter leaves the label open.  So a
    voter that is often alone is found to be wrong, and voters that agree
    because they know the same kind don't count as independent proof of another.
    """
    votes, which, times = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    against, yes, no = (x.astype(float) for x in (votes < 0, votes > 0, votes < 0))
    single = against.sum(1) == 1
    alone = (against[single] * times[single, None]).sum(0)
    sure = np.flatnonzero((against.sum(1) >= 2) & (times >= (against * alone).max(1, initial=0)))
    seeds = against[sure[np.argsort(-times[sure], kind="stable")][:kinds]]
    common = against @ seeds.T
    alike = common / np.maximum(1, against.sum(1)[:, None] + seeds.sum(1) - common) + 0.01
    one = np.array([0.99, 0.9, 0.01])[np.minimum(against.sum(1).astype(int), 2)]
    member = np.column_stack([one, (1 - one)[:, None] * alike / alike.sum(1, keepdims=True)]) if len(seeds) else np.ones((len(votes), 1))
    for _ in range(rounds):
        texts = member * times[:, None]
        rates = np.clip((texts.T @ yes + 0.01) / (texts.T @ (yes + no) + 0.02), 1e-4, 1 - 1e-4)
        odds = np.log(texts.sum(0) + 0.01) + yes @ np.log(rates.T) + no @ np.log(1 - rates.T)
        before, member = member, np.exp(odds - odds.max(1, keepdims=True))
        member /= member.sum(1, keepdims=True)
        if not len(votes) or np.abs(member - before).max() < 1e-7:
            break
    return member[which.ravel(), 0]


def fit_linear(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, targets: np.ndarray, width: int,
               penalty: float = 1e-3, rounds: int = 300) -> tuple[np.ndarray, float]:
    """(weights, bias) of a logistic regression on a sparse matrix; targets are probabilities."""
    count = max(1, len(targets))
    scale = np.sqrt(np.bincount(columns, values**2, width) / count) + 1e-3
    values = values / scale[columns]
    weights, squares = np.zeros(width), np.full(width, 1e-10)
    mean = targets.mean() if len(targets) else 0.5
    bias, bias_squares = float(np.log((mean + 0.01) / (1.01 - mean))), 1e-10
    for _ in range(rounds if len(targets) else 0):
        odds = np.bincount(rows, values * weights[columns], len(targets)) + bias
        error = 1 / (1 + np.exp(-np.clip(odds, -40, 40))) - targets
        slope = np.bincount(columns, values * error[rows], width) / count + penalty * weights
        squares += slope**2
        weights -= 0.1 * slope / np.sqrt(squares)
        bias_squares += error.mean() ** 2
        bias -= 0.1 * error.mean() / np.sqrt(bias_squares)
    return weights / scale, bias


def with_score(docs: DataFrame, name: str, score: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """docs with the column name set to the score of each row's text; score takes the bytes and offsets of some texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [score(data, offsets) for _, data, offsets in text_slices(batch.column(text))]
            if parts:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(parts))], [*batch.schema.names, name])

    docs = docs.drop(name)
    text = docs.columns.index("text")
    return docs.mapInArrow(scan, StructType([*docs.schema.fields]).add(name, DoubleType()))
