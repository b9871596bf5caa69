"""Tests for recovery from executor loss, which mixes recomputed and surviving shuffle outputs."""

from collections import Counter

import pytest

from driftwatch.llm.class_language_model import score_documents
from driftwatch.llm.inputs import default_tokenizer
from driftwatch.llm.packing import PackingConfig
from driftwatch.llm.simhash import SimHashConfig
from driftwatch.llm.substring_dedup import remove_repeated_windows
from driftwatch.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpus import TINY_SIZES, create_documents_df, generate_text

OPERATORS = {
    "near duplicates": lambda df: SimHashConfig().drop_near_duplicates(df),
    "repeated passages": lambda df: remove_repeated_passages(df, sizes=TINY_SIZES),
    "repeated windows": lambda df: remove_repeated_windows(df, sizes=TINY_SIZES),
    "language model": lambda df: score_documents(df, sizes=TINY_SIZES),
    "packing": lambda df: PackingConfig(run_bytes=10_000).pack(df, default_tokenizer()),
}


class ShuffleOutputs:
    """Track the map outputs of shuffles that a local session runs after this object is created."""

    def __init__(self, spark):
        self.jvm = spark._jvm
        self.tracker = self.jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
        self.first = spark._jsc.sc().newShuffleId()

    def statuses(self):
        all_statuses = self.jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            self.tracker.shuffleStatuses()
        )
        new_statuses = (
            (shuffle_id, all_statuses.get(shuffle_id))
            for shuffle_id in all_statuses
            if shuffle_id > self.first
        )
        return {
            shuffle_id: status
            for shuffle_id, status in new_statuses
            if status is not None
        }

    def lose_every_other(self):
        for shuffle_id, status in self.statuses().items():
            for map_index, map_status in list(enumerate(status.mapStatuses()))[
                shuffle_id % 2 :: 2
            ]:
                if map_status is not None:
                    status.removeMapOutput(map_index, map_status.location())
        self.tracker.incrementEpoch()

    def available(self):
        return Counter(
            {
                shuffle_id: status.numAvailableMapOutputs()
                for shuffle_id, status in self.statuses().items()
            }
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_losing_half_the_shuffle_outputs(spark, name):
    docs = [
        (n, f"{generate_text(n % 90, 40)} {generate_text(1000 + n % 3, 60)}")
        for n in range(120)
    ]
    outputs = ShuffleOutputs(spark)
    result_df = OPERATORS[name](create_documents_df(spark, docs, partitions=4))
    expected = Counter(map(repr, result_df.collect()))

    outputs.lose_every_other()
    available_after_loss = outputs.available()
    assert Counter(map(repr, result_df.collect())) == expected
    assert (
        outputs.available() - available_after_loss
    ), "no lost output was computed again"
