"""Helpers for building small synthetic corpora."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = {"doc_id": pa.int64(), "text": pa.string()}
SOURCED_DOCUMENT_SCHEMA = {**DOCUMENT_SCHEMA, "source": pa.string()}
PAGE_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
ITEM_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row row_id doc_key text_key size digest bytes payload host path words kept spans label count a.b".split()


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    columns: dict = DOCUMENT_SCHEMA,
    clashing: bool = True,
) -> DataFrame:
    """Create a DataFrame with three partitions, adding `CONFLICTING_COLUMNS` unless `clashing` is false."""
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if clashing)
    ).repartition(3)


def read_parquet_rows(
    data_dir: str, table_name: str, columns: Iterable[str]
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words: int, seed: object) -> str:
    """Generate deterministic random text. Texts with different seeds are very unlikely to share a phrase."""
    rng = random.Random(str(seed))
    syllables = "ba de fi go hu ja ke lo mé nu pa ri sö tu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def perturb_text(text: str, n_changes: int, seed: object) -> str:
    """Apply `n_changes` random edits, each replacing, deleting or duplicating a word."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_changes):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[generate_text(1, rng.random())], [], [words[index]] * 2]
        )
    return " ".join(words)
