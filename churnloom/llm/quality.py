"""Document quality scoring using regularised quadratic discriminant analysis (QDA) on text statistics.

Good and bad documents are each modelled as a Gaussian. The class covariances are shrunk towards the pooled
covariance and its diagonal (Friedman, "Regularized Discriminant Analysis", 1989). Spark aggregates the moments
over all labelled rows, so fitting needs no sampling and collects only two rows to the driver.
"""

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, pairwise
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.llm.columns import map_texts

# Typical value of each ratio in prose, used as a prior to smooth the ratios of very short texts.
PRIOR_SHARES = {
    "upper_case": 0.03,
    "digits": 0.005,
    "symbols": 0.005,
    "punctuation": 0.03,
    "white_space": 0.16,
    "short_words": 0.35,
    "commonest_word": 0.06,
    "doubled_words": 0.01,
    "repeated_word_pairs": 0.03,
    "repeated_lines": 0.03,
}
STATISTICS = (*PRIOR_SHARES, "words")

_PRIOR_WORDS = 10
_PRIOR_CHARACTERS = 60
_MIN_SHARE = 0.02
_MIN_VARIANCE = 1e-3

_LETTER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(6)
_PROSE_PUNCTUATION = ".,;:?'\"()-’“”¿。，、"


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _PROSE_PUNCTUATION:
        return _PUNCTUATION
    category = unicodedata.category(character)
    return (
        _UPPER
        if category == "Lu"
        else {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)
    )


def _compute_statistics(classes: np.ndarray, text: str) -> list[float]:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    char_counts = np.bincount(
        classes.take(code_points, mode="clip"), minlength=_SYMBOL + 1
    ).tolist()
    lines = text.lower().split("\n")
    distinct_lines = dict.fromkeys(lines)
    words = " ".join(distinct_lines).split()
    word_counts = Counter(words)

    def char_ratio_terms(count: int) -> tuple[int, int, int]:
        return count, len(text), _PRIOR_CHARACTERS

    def word_ratio_terms(count: int) -> tuple[int, int, int]:
        return count, len(words), _PRIOR_WORDS

    terms = {
        "upper_case": char_ratio_terms(char_counts[_UPPER]),
        "digits": char_ratio_terms(char_counts[_DIGIT]),
        "symbols": char_ratio_terms(char_counts[_SYMBOL]),
        "punctuation": char_ratio_terms(char_counts[_PUNCTUATION]),
        "white_space": char_ratio_terms(char_counts[_SPACE]),
        "short_words": word_ratio_terms(
            sum(count for word, count in word_counts.items() if len(word) <= 3)
        ),
        "commonest_word": word_ratio_terms(max(word_counts.values(), default=1) - 1),
        "doubled_words": word_ratio_terms(sum(map(eq, words, words[1:]))),
        "repeated_word_pairs": word_ratio_terms(
            max(len(words) - 1, 0) - len(set(pairwise(words)))
        ),
        "repeated_lines": (len(lines) - len(distinct_lines), len(lines), _PRIOR_WORDS),
    }
    ratios = [
        (count + prior * PRIOR_SHARES[name]) / (total + prior)
        for name, (count, total, prior) in terms.items()
    ]
    log_odds = [
        math.log((ratio + _MIN_SHARE) / (1 - ratio + _MIN_SHARE)) for ratio in ratios
    ]
    return [*log_odds, math.log(len(words) + _PRIOR_WORDS)]


def text_statistics(text: Column | str = "text") -> Column:
    """Compute the ``STATISTICS`` feature array over the full text: ratios as log-odds, then the log word count.

    All values are finite. Null text is treated as empty, which gives the prior ratios and zero words.
    Words are counted over distinct lines, since duplicate lines are measured by a separate statistic.
    """
    classes = np.array(
        [_classify_character(chr(code_point)) for code_point in range(2**16)], np.uint8
    )
    return map_texts(
        lambda: partial(_compute_statistics, classes), "array<double>", text
    )


class Moments(NamedTuple):
    """Row count, mean and covariance of the examples in one class."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Gaussian:
    """Multivariate normal density. Stores the inverse Cholesky factor so that scoring is one matrix product."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, omitting the constant term that depends only on the dimension."""
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return np.log(np.diag(self.inverse_factor)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Fitted QDA model: the prior log-odds of a good document, plus class densities if both classes had examples."""

    prior_log_odds: float
    good: Gaussian | None = None
    bad: Gaussian | None = None

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.good and self.bad:
            log_odds += self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return the probability that a document is good, given its :func:`text_statistics`."""

        def quality_score(batch: pa.Array) -> pa.Array:
            return pa.array(
                self.probability(
                    batch.flatten().to_numpy().reshape(-1, len(STATISTICS))
                )
            )

        return F.arrow_udf(quality_score, "double")(statistics)


def _class_moments(
    examples: DataFrame, statistics: str, label: str
) -> dict[int, Moments]:
    num_features = len(STATISTICS)
    features = [F.col("values")[i] for i in range(num_features)]
    terms = [
        F.lit(1.0),
        *features,
        *(left * right for left, right in combinations_with_replacement(features, 2)),
    ]
    labelled_df = examples.select(
        F.col(label).cast("int").alias("label"), F.col(statistics).alias("values")
    )
    sums_df = (
        labelled_df.filter(F.col("label").isin(0, 1))
        .groupBy("label")
        .agg(F.array(*map(F.sum, terms)))
    )

    moments = {}
    for class_label, (row_count, *sums) in sums_df.collect():
        mean = np.array(sums[:num_features]) / row_count
        products = np.zeros((num_features, num_features))
        products[np.triu_indices(num_features)] = sums[num_features:]
        products += np.triu(products, 1).T
        moments[class_label] = Moments(
            int(row_count), mean, products / row_count - np.outer(mean, mean)
        )
    return moments


def fit_quality(
    examples: DataFrame,
    statistics: str = "statistics",
    label: str = "quality",
    pooling: float = 0.02,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit the QDA model on :func:`text_statistics` features labelled 1 (good) or 0 (bad).

    Each class covariance is blended with the pooled covariance, with weight ``pooling`` or higher for small classes,
    then shrunk towards the pooled variances by ``shrinkage``. The result is always invertible, even for one row.

    Rows with a null or any other label are ignored, and rows are not deduplicated. If either class is missing,
    the model always predicts the smoothed fraction of good examples, which is 0.5 for empty input.
    """
    class_moments = _class_moments(examples, statistics, label)
    bad_count, good_count = (
        class_moments[value].rows if value in class_moments else 0 for value in (0, 1)
    )
    prior_log_odds = math.log((good_count + 1) / (bad_count + 1))
    if not (good_count and bad_count):
        return QualityModel(prior_log_odds)

    pooled = sum(stats.rows * stats.covariance for stats in class_moments.values()) / (
        good_count + bad_count
    )

    def fit_gaussian(stats: Moments) -> Gaussian:
        pooled_weight = max(pooling, len(STATISTICS) / (len(STATISTICS) + stats.rows))
        blended = (1 - pooled_weight) * stats.covariance + pooled_weight * pooled
        return Gaussian.of(
            stats.mean,
            (1 - shrinkage) * blended
            + np.diag(shrinkage * np.diag(pooled) + _MIN_VARIANCE),
        )

    return QualityModel(
        prior_log_odds,
        good=fit_gaussian(class_moments[1]),
        bad=fit_gaussian(class_moments[0]),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column without a shuffle. Identical texts get the same score; null text is treated as empty."""
    return docs.withColumn("score", model.score(text_statistics(text)))
