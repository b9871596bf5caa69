"""Queries that run each operator with production settings on a data directory's corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.chat_formatting import ChatFormat
from driftwatch.llm.class_language_model import score_documents
from driftwatch.llm.decontamination import ContainmentConfig
from driftwatch.llm.inputs import default_tokenizer, read_documents, read_table
from driftwatch.llm.language_id import train_language_model
from driftwatch.llm.packing import PackingConfig
from driftwatch.llm.quality_classifier import train_classifier
from driftwatch.llm.quality_rules import learn_decision_list
from driftwatch.llm.simhash import SimHashConfig
from driftwatch.llm.substring_dedup import remove_repeated_windows
from driftwatch.llm.suffix_dedup import remove_repeated_passages
from driftwatch.llm.text_statistics import COUNT_COLUMNS


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier, holding out a third of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    classifier = train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = F.col("probabilities")[1]
    return classifier.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gives each document its SimHash and the smallest id among its near duplicates."""
    groups = SimHashConfig().groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles of each conversation and render it."""
    return ChatFormat().format(read_table(spark, data_dir, "conversations"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    benchmark_items = read_table(spark, data_dir, "benchmark")
    return (
        ContainmentConfig()
        .find_leaks(read_documents(spark, data_dir), benchmark_items)
        .select(
            "doc_id",
            (F.size("leaks") > 0).alias("contaminated"),
            F.size("leaks").cast("long").alias("n_items"),
            F.zeroifnull(F.array_max("leaks.containment")).alias("max_containment"),
            "leaks",
        )
    )


def summarize_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication statistics for passages found in an earlier document."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model trained on six sevenths of the corpus."""
    scored = score_documents(
        _read_texts(spark, data_dir), learn_from=~_in_fold(2, of=7)
    )
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and the rules learned from the labels."""
    docs = read_documents(spark, data_dir)
    rules = learn_decision_list(docs, read_table(spark, data_dir, "labels"))
    return rules.judge(docs).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication statistics for word windows repeated in the corpus."""
    return remove_repeated_windows(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = train_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def build_packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each segment with a checksum of its token IDs."""
    docs = read_table(spark, data_dir, "documents")
    segments = PackingConfig().pack(docs, tokenizer or default_tokenizer())
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of `doc_id` modulo `of` equals `fold`. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
