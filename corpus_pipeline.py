"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
Every stage's output is persisted, so losing an executor recomputes at most part of one stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.decontamination import ContainmentConfig
from driftwatch.llm.inputs import default_tokenizer, read_documents, read_table
from driftwatch.llm.packing import PackingConfig
from driftwatch.llm.quality_rules import learn_decision_list
from driftwatch.llm.simhash import SimHashConfig
from driftwatch.llm.suffix_dedup import remove_repeated_passages
from driftwatch.sources.workspace import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail the base rules or those learned from `labels`."""
    rules = learn_decision_list(docs, read_table(spark, sf_dir, "labels"))
    return rules.judge(_nest_input_row(docs)).filter("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keeps one row of each group of near duplicates, that with the smallest `doc_id`."""
    return SimHashConfig().drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, respecting character boundaries.

    Documents with no repeated passages are unchanged. The others are dropped if only whitespace
    remains; otherwise their `n_chars` is recomputed, if that column exists.
    """
    # Rename passthrough columns by position so the operator's output columns can't overwrite them.
    used_cols = ("doc_id", "text", "n_chars")
    names = [
        name if name in used_cols else f"_{i}" for i, name in enumerate(docs.columns)
    ]
    deduped_df = remove_repeated_passages(docs.toDF(*names), whole_characters=True)
    is_intact = F.col("n_removed") == 0
    remaining_text = F.col("kept_bytes").cast("string")
    updates = {"text": remaining_text, "n_chars": F.length(remaining_text)}
    updated_df = deduped_df.filter(is_intact | remaining_text.rlike(r"\S")).withColumns(
        {
            n: F.when(is_intact, F.col(n)).otherwise(new)
            for n, new in updates.items()
            if n in names
        }
    )
    return updated_df.select(*names).toDF(*docs.columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    checked_df = ContainmentConfig().find_leaks(
        _nest_input_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return checked_df.filter(F.size("leaks") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and their CRC32."""
    return (
        PackingConfig()
        .pack(docs, default_tokenizer())
        .withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed pieces.

    Each stage writes Parquet to `output_dir/<stage name>`, which must not already exist.
    `output_dir` defaults to a new directory under the cluster's shared directory.
    """
    docs = read_documents(spark, sf_dir)
    workspace = Workspace(spark, output_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(workspace.location(name))
        docs = spark.read.schema(result.schema).parquet(workspace.location(name))
    return docs


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the input columns in a `row` struct, safe from being overwritten."""
    return docs.select("text", F.struct("*").alias("row"))
