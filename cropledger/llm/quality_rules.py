"""Learn interpretable quality rules from labelled documents as a decision list.

Uses sequential covering as in Cohen, "Fast Effective Rule Induction" (1995): each rule is grown on
two thirds of the examples and pruned on the rest, then the examples it covers are removed from the
training set. The list compiles to a single ``CASE WHEN`` expression.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, lit, when

from cropledger.functions.rules import all_of
from cropledger.llm.labels import MAX_EXAMPLES, sample_labelled_documents
from cropledger.llm.text_statistics import compute_text_metrics, compute_text_counts

# Thresholds for the base rules, which apply regardless of the learned rules.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class Condition(NamedTuple):
    """A threshold predicate on one metric: ``>`` if ``above`` is true, otherwise ``<=``."""

    measure: str
    above: bool
    threshold: float

    def holds(self, metrics: Mapping[str, Column] | pd.DataFrame) -> Column | pd.Series:
        """Evaluate the condition on Spark columns or on a pandas DataFrame of examples."""
        value = metrics[self.measure]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. The first rule whose conditions all hold rejects the text."""

    rules: tuple[Rule, ...] = ()

    def rejecting_rule(self, metrics: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if no rule rejects the text."""
        decision = when(lit(False), lit(""))
        for rule in self.rules:
            is_match = all_of(condition.holds(metrics) for condition in rule)
            decision = decision.when(is_match, " AND ".join(map(str, rule)))
        return decision


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = 0.7,
) -> DecisionList:
    """Learn rules that predict ``quality == 0`` among texts that pass the base rules.

    Only metrics for the sample from :func:`~cropledger.llm.labels.sample_labelled_documents` are
    collected. Unless both classes are present, the list is empty and only the base rules apply.
    """
    counts = compute_text_counts("text")
    metric_cols = [
        metric.alias(name) for name, metric in compute_text_metrics(counts).items()
    ]
    sample = sample_labelled_documents(docs, labels, max_examples)
    metrics = sample.select(
        "draw", "is_good", _fails_base_rules(counts).alias("failed"), *metric_cols
    )
    examples = metrics.toArrow().to_pandas().set_index("draw").sort_index()
    return fit_decision_list(examples[~examples.pop("failed")], min_precision)


def with_rule_verdicts(
    docs: DataFrame, rules: DecisionList, text: str = "text"
) -> DataFrame:
    """Add the :data:`REPORTED_COUNTS`, ``base_failed``, ``rejecting_rule`` and ``kept`` columns.

    Null or empty text has no words and fails the base rules; long text is not truncated. A metric
    equal to a threshold does not count as above it. Rows are evaluated independently, so duplicates
    are kept and empty input gives empty output. Existing columns with these names are overwritten;
    other columns pass through.
    """
    counts = compute_text_counts(text)
    base_failed = _fails_base_rules(counts)
    rule = rules.rejecting_rule(compute_text_metrics(counts))
    return docs.withColumns(
        {
            **{name: counts[name] for name in REPORTED_COUNTS},
            "base_failed": base_failed,
            "kept": ~base_failed & isnull(rule),
            "rejecting_rule": rule,
        }
    )


def fit_decision_list(examples: pd.DataFrame, min_precision: float) -> DecisionList:
    """Fit rules that match examples where ``is_good`` is false, using the other columns as features.

    Stops at the first rule with insufficient precision or support.
    """
    rules = []
    while examples.is_good.nunique() == 2:
        is_holdout = examples.groupby("is_good").cumcount() % 3 == 2
        rule = _prune_rule(_grow_rule(examples[~is_holdout]), examples[is_holdout])
        is_covered = _matches_rule(rule, examples)
        fails_holdout = _laplace_precision(examples[is_holdout & is_covered]) < 0.5
        if (
            not rule
            or fails_holdout
            or _laplace_precision(examples[is_covered]) < min_precision
        ):
            break
        rules.append(rule)
        examples = examples[~is_covered]
    return DecisionList(tuple(rules))


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _matches_rule(rule: Sequence[Condition], examples: pd.DataFrame) -> np.ndarray:
    return np.all(
        [np.ones(len(examples), bool), *(cond.holds(examples) for cond in rule)], axis=0
    )


def _laplace_precision(covered: pd.DataFrame) -> float:
    """Return the Laplace-smoothed fraction of bad examples, which is 0.5 for empty input."""
    return ((~covered.is_good).sum() + 1) / (len(covered) + 2)


def _grow_rule(examples: pd.DataFrame) -> Rule:
    """Greedily add the best condition while its information gain exceeds its description length.

    The description length penalty keeps a rule from overfitting to a few mislabelled examples.
    """
    metric_names = examples.columns.drop("is_good")
    description_length = np.log2(2 * len(metric_names) * len(examples))
    rule = []
    while examples.is_good.any():
        splits = [
            split
            for name in metric_names
            for split in _find_best_splits(examples, name)
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= description_length:
            break
        rule.append(condition)
        examples = examples[condition.holds(examples)]
    return tuple(rule)


def _find_best_splits(
    examples: pd.DataFrame, metric_name: str
) -> list[tuple[float, float, Condition]]:
    """Return (FOIL gain, relative gap, condition) for the highest-gain split in each direction."""
    ordered = examples[[metric_name, "is_good"]].sort_values(metric_name)
    values = ordered[metric_name].to_numpy()
    is_bad = ~ordered.is_good.to_numpy()
    n_below = np.flatnonzero(np.diff(values)) + 1
    if not len(n_below):
        return []
    bad_below = np.cumsum(is_bad)[n_below - 1]
    sides = {
        False: (bad_below, n_below),
        True: (is_bad.sum() - bad_below, len(values) - n_below),
    }

    splits = []
    for above, (n_bad, n_covered) in sides.items():
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        low = values[n_below[gains.argmax()] - 1]
        high = values[n_below[gains.argmax()]]
        gap = (high - low) / (abs(high) + abs(low))
        splits.append(
            (gains.max(), gap, Condition(metric_name, above, float(low + high) / 2))
        )
    return splits


def _prune_rule(rule: Rule, holdout: pd.DataFrame) -> Rule:
    """Return the shortest prefix of the rule that minimises errors on the holdout set."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    return min(
        prefixes,
        key=lambda prefix: (_matches_rule(prefix, holdout) == holdout.is_good).sum(),
        default=(),
    )
