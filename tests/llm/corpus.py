"""Small test corpora. All text in these tests is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from driftwatch.llm.blocks import TaskSizes

Document = tuple[int | None, str | None]

# Small enough that a few pages of text span many blocks, shards and buckets.
TINY_SIZES = TaskSizes(block_bytes=3_000, shard_entries=400)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su tra vé ß or in ush el"
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, unusual characters, duplicates, extreme IDs and long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "one"),
        (9005, "Two WORDS É é \x00\x00 \x1f\x85 😀😀 漢字。  \n\n<|endoftext|> it's"),
        (9006, generate_text(9006, 60)),
        (9006, generate_text(9006, 60)),
        (9007, generate_text(9007, 50)),
        (9007, generate_text(9008, 50)),
        (None, generate_text(9009, 50)),
        (None, generate_text(9007, 50)),
        (None, None),
        (-(2**63), generate_text(9010, 45)),
        (2**63 - 2, generate_text(9010, 45).replace(" ", "\t \n")),
        (9011, "a" * 40_000),
        (9012, "a" * 75),
        (9013, "ha " * 500),
        (9014, generate_text(9014, 15_000)),
    ]


def create_documents_df(
    spark: SparkSession, docs: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of documents with the given number of partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in docs], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the given names and with internal column names."""
    internal_columns = [
        "block",
        "row",
        "tokens",
        "_0",
        "shard",
        "label",
        "first",
        "a.b",
        "Mixed Case",
    ]
    extra_columns = dict.fromkeys([*internal_columns, *names])
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return list(zip(starts, ends, strict=True))
