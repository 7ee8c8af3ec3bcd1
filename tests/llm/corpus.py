"""Small test corpora and helpers for the text operators. All text here is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ne su ra te vo ña éu zü an or il".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key KEY_ salt hash slice content copy keep spans hit computed line lines count group score "
    "fingerprint n_lines token_ids n_tokens label held_out features row"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, word_count: int) -> str:
    return " ".join(words(random.Random(seed), word_count))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case (doc_id, text) rows.

    Covers null, empty, blank and long texts; null, negative and duplicate ids; and duplicate rows.
    """
    duplicate_text = generate_text(1, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "ÉCOLE École İ ß 漢字 😀 x y\x00z\x1c\x85 it's <|endoftext|>"),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, generate_text(2, 90)),
        (7, generate_text(3, 90)),
        (None, duplicate_text),
        (None, generate_text(4, 90)),
        (None, None),
        (-8, duplicate_text.upper()),
        (2**62, "\n".join(generate_text(100 + n, 40) for n in range(900))),
    ]


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]), "*"
    )


def read_input_rows(input_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(input_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()
