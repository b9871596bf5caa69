"""Quality filtering with a learned decision list, applied as a single Spark `CASE` expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.covering import Rule, learn_covering_rules
from driftwatch.llm.examples import sample_labelled_texts, hash_to_uniform
from driftwatch.llm.text_statistics import RATIO_COLUMNS, with_statistics
from driftwatch.session import collect_bounded


@dataclass(frozen=True)
class BaseRules:
    """Fixed rules that are evaluated before any learned rules."""

    min_words: int = 20
    max_repeat_percent: int = 30

    @property
    def as_sql(self) -> tuple[str, str]:
        """The SQL predicates that reject a document."""
        return (
            f"n_words < {self.min_words}",
            f"100 * n_repeat_words > {self.max_repeat_percent} * n_words",
        )


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. The first match rejects a document; with no match, it is kept."""

    rules: tuple[Rule, ...] = ()
    base: BaseRules = BaseRules()

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add `base_failed`, `kept` and `rejected_by` (the text of the first matching rule).

        Also adds the counts from `text_statistics` and the ratios used by the rules. Null or blank
        text has no words, so it fails the base rules.
        """
        required_stats = {
            condition.statistic for rule in self.rules for condition in rule.conditions
        }
        stats_df = with_statistics(
            docs, [name for name in RATIO_COLUMNS if name in required_stats]
        )
        too_short, repetitive = self.base.as_sql
        rejected_by = F.when(F.expr(too_short), too_short).when(
            F.expr(repetitive), repetitive
        )
        for rule in self.rules:
            rejected_by = rejected_by.when(rule.holds(stats_df), str(rule))
        return stats_df.withColumns(
            {
                "base_failed": F.expr(too_short) | F.expr(repetitive),
                "kept": rejected_by.isNull(),
                "rejected_by": rejected_by,
            }
        )

    def __str__(self) -> str:
        lines = (f"reject if {rule}" for rule in (*self.base.as_sql, *self.rules))
        return "\n".join([*lines, "keep otherwise"])


def learn_decision_list(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 20_000,
    base: BaseRules = BaseRules(),
) -> DecisionList:
    """Learn rules that reject documents labelled 0, from at most `max_examples` labelled documents.

    Statistics are computed in Spark, and only those are collected to the driver. Examples rejected
    by the base rules are excluded. Unless both classes are present, only the base rules apply.
    """
    feature_names = [*RATIO_COLUMNS, "n_words"]
    stats_df = with_statistics(
        sample_labelled_texts(docs, labels, label_col, max_examples)
    )
    passed_base_df = stats_df.filter(~F.expr(" OR ".join(base.as_sql)))
    examples = passed_base_df.select(hash_to_uniform("doc_id"), "label", *feature_names)
    shuffled_rows = sorted(collect_bounded(examples, max_examples, "examples"))
    _, targets, *features = (
        np.array(shuffled_rows, float).reshape(-1, len(examples.columns)).T
    )
    return DecisionList(
        learn_covering_rules(
            dict(zip(feature_names, features, strict=True)), targets == 0
        ),
        base,
    )
