"""Quality rules combined by weak supervision.

Each rule votes good or bad on a document, or abstains. Expectation-maximisation (Dawid and Skene,
1979) estimates each rule's accuracy on good and bad documents from the votes alone. Documents are
then scored by their posterior probability of being good, so that a single unreliable rule can't
reject a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from tallyhall.llm.tables import exclude_documents
from tallyhall.llm.text_statistics import compute_text_statistics
from tallyhall.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# The model is fitted on distinct vote patterns, of which there are at most 3 ** len(rules).
MAX_RULES = 12

# Hard filter: reject documents that are too short or too repetitive, regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Priors for class balance and per-class accuracy, and their strength as a document pseudo-count.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.5
_PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class Rule:
    """A SQL `measure` over the text statistics, with the conditions for a good or bad vote.

    The rule abstains if neither condition holds or the measure is null.
    """

    name: str
    measure: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return a column that evaluates to `GOOD`, `BAD` or `ABSTAIN`."""
        is_good, is_bad = (
            expr(f"({self.measure}) {condition}") for condition in (self.good, self.bad)
        )
        return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN).cast("tinyint")


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", "< 0.03", "> 0.1"),
    Rule("letters", "try_divide(n_letters, word_chars)", "> 0.9", "< 0.8"),
    Rule("capitals", "try_divide(n_capitals, n_letters)", "< 0.2", "> 0.4"),
    Rule("doubled_marks", "try_divide(n_doubled_marks, n_words)", "< 0.05", "> 0.2"),
    Rule("word_length", "try_divide(word_chars, n_words)", "BETWEEN 3 AND 7", "> 10"),
    Rule("word_openings", "try_divide(n_letter_words, n_words)", "> 0.9", "< 0.8"),
    Rule(
        "short_words",
        "n_short_words / IF(n_words < 30, NULL, n_words)",
        "> 0.2",
        "< 0.1",
    ),
    Rule(
        "sentences", "n_sentences / IF(n_words < 80, NULL, n_words)", "> 0.03", "< 0.01"
    ),
    Rule("stutter", "try_divide(n_stutters, n_words)", "< 0.05", "> 0.2"),
    Rule(
        "repeated_lines",
        "n_dup_lines / IF(n_lines < 4, NULL, n_lines)",
        "< 0.1",
        "> 0.3",
    ),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", "< 0.1", "> 0.3"),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        counts: np.ndarray,
        max_iter: int = 500,
        tolerance: float = 1e-9,
    ) -> LabelModel:
        """Fit the model to the distinct vote patterns and their counts."""
        good_votes = patterns == GOOD
        bad_votes = patterns == BAD
        num_rules = patterns.shape[1]
        has_vote = good_votes | bad_votes

        def smooth_rate(successes, trials, prior: float):
            return (successes + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)

        priors = np.full(num_rules, _PRIOR_ON_GOOD), np.full(num_rules, _PRIOR_ON_BAD)
        model = cls(_PRIOR_GOOD_SHARE, *priors)
        posterior = np.full(len(counts), np.inf)
        for _ in range(max_iter):
            bias, good_weights, bad_weights = model.log_odds()
            odds_against = np.exp(
                -(bias + good_votes @ good_weights + bad_votes @ bad_weights)
            )
            previous = posterior
            posterior = 1 / (1 + odds_against)
            if np.abs(posterior - previous).max(initial=0) < tolerance:
                break
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = cls(
                smooth_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
                # Keep accuracy on good documents at 0.5 or above to prevent label switching.
                smooth_rate(
                    good_counts @ good_votes, good_counts @ has_vote, _PRIOR_ON_GOOD
                ).clip(min=0.5),
                smooth_rate(
                    bad_counts @ bad_votes, bad_counts @ has_vote, _PRIOR_ON_BAD
                ),
            )
        return model

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good, and each rule's good and bad vote weights.

        A rule that does no better than chance gets zero weight.
        """
        bias = float(np.log(self.good_share / (1 - self.good_share)))
        good_weights = np.log(self.on_good / (1 - self.on_bad)).clip(min=0)
        return bias, good_weights, np.log((1 - self.on_good) / self.on_bad).clip(max=0)

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        bias, good_weights, bad_weights = self.log_odds()
        logit = lit(bias)
        for index, (good, bad) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            logit += (
                when(votes[index] == GOOD, good)
                .when(votes[index] == BAD, bad)
                .otherwise(0)
            )
        return 1 / (1 + exp(-logit))


def fit_label_model(votes_df: DataFrame, num_rules: int) -> LabelModel:
    """Fit the model to the `votes` arrays of all rows."""
    if not 0 < num_rules <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts], np.int8).reshape(
        -1, num_rules
    )
    return LabelModel.fit(
        patterns, np.array([count for _, count in pattern_counts], float)
    )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's text statistics with `votes`, `quality`, `base_failed` and `kept`.

    A document is kept if it doesn't match `BASE_FAILURE_CONDITION` and its `quality`, the posterior
    probability of being good, is at least `min_probability`. Null or empty text has no words and is
    rejected. Every row is scored on its own text and contributes to the fit, including duplicates
    and rows with a null `doc_id`. Empty input returns no rows, and other columns are ignored.
    """
    statistics = materialize(compute_text_statistics(docs), "text-statistics")
    votes_df = statistics.withColumn("votes", array(*(rule.vote() for rule in rules)))
    quality = fit_label_model(votes_df, len(rules)).probability(col("votes"))
    scored = votes_df.withColumns(
        {"quality": quality, "base_failed": expr(BASE_FAILURE_CONDITION)}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Drop the documents that `score_quality` rejects, preserving all input columns."""
    return exclude_documents(docs, score_quality(docs, **options).filter("NOT kept"))
