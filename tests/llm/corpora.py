"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One\tTWO",
    "one two",
    "  leading,  double and trailing  ",
    "no break spaces\x85are\x1cnot　 white   here",
    "ÄÖÜ äöü İß 日本語のテキスト 😀😀 é\x00end",
    "line\nline\r\nline\n \n \nline",
    "it's 1,234 <b>#$%&|*</b> we'll <|endoftext|>  <|endoftext|>",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "count size label offset rank score shard kept stream parts taken copy id rest".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi né ru sa te vo zu bi da fe go hü ja".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_templated_texts(
    pairs: int, changes: int, every: int, slots: int = 100
) -> list[str]:
    """Generate templated texts with one binary slot per `every` words; pairs differ in `changes` slots."""
    rng = random.Random(5)
    segments = [prose(slot, every - 1) for slot in range(slots)]
    texts = []
    for _ in range(pairs):
        bits, flipped_slots = rng.choices((0, 1), k=slots), rng.sample(
            range(slots), changes
        )
        for variant in (
            bits,
            [bit ^ (slot in flipped_slots) for slot, bit in enumerate(bits)],
        ):
            texts.append(
                " ".join(
                    f"{segment} {'xy'[bit]}" for segment, bit in zip(segments, variant)
                )
            )
    rng.shuffle(texts)
    return texts


def documents(spark, texts, ids=None, sources=None) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources or ["web"] * len(texts), pa.string()),
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


def by_id(rows: DataFrame, key: str = "doc_id") -> dict:
    collected = rows.collect()
    assert len({row[key] for row in collected}) == len(collected)
    return {row[key]: row for row in sorted(collected, key=lambda row: row[key])}


def read_column_by_id(
    data_dir: str, table: str = "documents", column: str = "text"
) -> dict:
    """Read one column of a sample table into a dict keyed by ID."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(sorted(zip(rows[0].to_pylist(), rows[column].to_pylist())))


def run_sql(data_dir: str, table: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return pa.table(conn.sql(query))
