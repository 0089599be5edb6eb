"""Learn a decision list of threshold rules by sequential covering, using only Spark aggregations.

Each rule is grown one condition at a time on two thirds of the examples and pruned on the held-out third. The
examples it covers are then removed and the next rule is learned on the rest. Each condition is chosen from a single
histogram aggregation over the remaining examples, so the data collected to the driver is bounded for any input size.

See Cohen, "Fast effective rule induction" (1995).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_, itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log2,
    posexplode,
    signum,
    struct,
    when,
)

from marketloom.runtime import collect_bounded

PRUNING_FRACTION = 1 / 3

_BINS_PER_DOUBLING = 16
# Doubles span about 2,100 powers of two for each sign.
_MAX_BINS = 2 * 2_100 * _BINS_PER_DOUBLING


def _feature_value(features: Column, name: str) -> Column:
    """Return a feature as a double. Non-finite values become null, which matches no condition."""
    value = features[name].cast("double")
    return when(F.abs(value) < math.inf, value)


@dataclass(frozen=True)
class Condition:
    feature: str
    is_above: bool
    threshold: float

    def holds(self, features: Column) -> Column:
        value = _feature_value(features, self.feature)
        return coalesce(
            value > self.threshold if self.is_above else value <= self.threshold,
            lit(False),
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...] = ()

    def holds(self, features: Column) -> Column:
        return reduce(
            and_,
            (condition.holds(features) for condition in self.conditions),
            lit(True),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that predict the positive class. Examples that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Build a ``CASE`` expression over a feature struct that returns the first matching rule's text, or null."""
        case = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case = case.when(rule.holds(features), str(rule))
        return case


@dataclass(frozen=True)
class RuleConstraints:
    """Acceptance criteria for a rule. It must cover at least ``min_examples`` and ``min_share`` of all examples."""

    max_conditions: int = 4
    min_precision: float = 0.8
    min_examples: int = 3
    min_share: float = 0.001


def _round_threshold(low: float, high: float) -> float:
    """Return a threshold near the midpoint of two values, rounded to as few significant digits as possible."""
    midpoint = low / 2 + high / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _compute_histograms(examples: DataFrame, feature_names: Sequence[str]) -> list[Row]:
    """Compute a histogram per feature. Log-scale bins suit any magnitude and need no extra pass to find edges."""
    values = array(*(_feature_value(col("features"), name) for name in feature_names))
    bins = (
        examples.select("is_positive", posexplode(values).alias("feature", "value"))
        .groupBy(
            "feature", signum("value"), floor(log2(F.abs("value")) * _BINS_PER_DOUBLING)
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count_if("is_positive").alias("positives"),
            count("*").alias("examples"),
        )
    )
    return collect_bounded(bins, len(feature_names) * _MAX_BINS, "bins")


def _split_gains(
    feature_name: str, bins: list[Row]
) -> Iterator[tuple[float, float, Condition]]:
    """Yield the FOIL information gain, relative gap width and condition for each split side that improves precision."""
    total_positives = sum(bin_.positives for bin_ in bins)
    total_examples = sum(bin_.examples for bin_ in bins)
    bins = sorted(
        (bin_ for bin_ in bins if bin_.low is not None), key=itemgetter("low")
    )
    below = (0, 0)
    above = (sum(bin_.positives for bin_ in bins), sum(bin_.examples for bin_ in bins))
    for lower, upper in pairwise(bins):
        below = below[0] + lower.positives, below[1] + lower.examples
        above = above[0] - lower.positives, above[1] - lower.examples
        threshold = _round_threshold(lower.high, upper.low)
        gap = (upper.low - lower.high) / (abs(upper.low) + abs(lower.high))
        for is_above, (positives, examples) in ((False, below), (True, above)):
            if positives * total_examples > total_positives * examples:
                gain = positives * math.log2(
                    positives * total_examples / (total_positives * examples)
                )
                yield gain, gap, Condition(feature_name, is_above, threshold)


def _grow_rule(examples: DataFrame, names: Sequence[str], max_conditions: int) -> Rule:
    """Greedily add the highest-gain condition until none improves precision or ``max_conditions`` is reached."""
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        bins = sorted(
            _compute_histograms(examples.filter(rule.holds(col("features"))), names),
            key=itemgetter("feature"),
        )
        gains = [
            gain
            for i, group in groupby(bins, itemgetter("feature"))
            for gain in _split_gains(names[i], [*group])
        ]
        if not gains:
            break
        rule = Rule((*rule.conditions, max(gains, key=itemgetter(0, 1))[2]))
    return rule


def _prune_rule(examples: DataFrame, grown_rule: Rule) -> tuple[Rule, Row]:
    """Return the rule prefix that scores best on the held-out set, with its ``positives`` and ``examples`` counts.

    Ties are broken by the score on the growing set, then in favour of the shorter rule.
    """
    prefixes = [
        Rule(grown_rule.conditions[:length])
        for length in range(1, len(grown_rule.conditions) + 1)
    ]
    signed_label = when(col("is_positive"), 1).otherwise(-1)

    def score(rule: Rule) -> Column:
        covered = rule.holds(col("features"))
        return struct(
            F.sum(
                when(
                    covered & (col("draw") < PRUNING_FRACTION), signed_label
                ).otherwise(0)
            ).alias("held_out"),
            F.sum(when(covered, signed_label).otherwise(0)).alias("overall"),
            count_if(covered & col("is_positive")).alias("positives"),
            count_if(covered).alias("examples"),
        )

    scores = examples.agg(array(*map(score, prefixes)).alias("scores")).first().scores
    return max(
        zip(prefixes, scores), key=lambda pair: (pair[1].held_out, pair[1].overall)
    )


def learn_decision_list(
    examples: DataFrame, constraints: RuleConstraints = RuleConstraints()
) -> DecisionList:
    """Learn a decision list from labelled examples.

    ``examples`` should be materialised and have a numeric ``features`` struct, ``is_positive`` and a random ``draw``
    in [0, 1). Learning stops at the first rule that violates ``constraints``. The list is empty unless both classes
    are present.
    """
    feature_names = examples.schema["features"].dataType.names
    min_coverage = max(
        constraints.min_examples, constraints.min_share * examples.count(), 1
    )
    decision_list = DecisionList()
    while True:
        remaining = examples.filter(decision_list.first_match(col("features")).isNull())
        grown_rule = _grow_rule(
            remaining.filter(col("draw") >= PRUNING_FRACTION),
            feature_names,
            constraints.max_conditions,
        )
        if not grown_rule.conditions:
            return decision_list
        rule, coverage = _prune_rule(remaining, grown_rule)
        if (
            coverage.examples < min_coverage
            or coverage.positives < constraints.min_precision * coverage.examples
        ):
            return decision_list
        decision_list = DecisionList((*decision_list.rules, rule))
