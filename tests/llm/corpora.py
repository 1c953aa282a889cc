"""Small test corpora. All languages, low-quality text and insults are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

COLUMNS = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sha", "po"],
    "bb": ["sch", "ung", "ber", "ä", "keit", "zu", "ka"],
    "cc": ["да", "ни", "ло", "сть", "мы", "ра", "ве"],
}
INSULTS = ["grobnik", "fuzzwit", "snarglepus"]

# Names the operators use for output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row row_key id number lane count size length score copies rate digest fingerprint component shard slot
    position spread ticket word _salt _rank _part _origin a.b
""".split()


def generate_text(seed: int, words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)
    )


def generate_toxic_text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return f"{rng.choice(INSULTS)} {generate_text(seed, words)} {rng.choice(INSULTS).upper()}!"


# Covers nulls in every column; empty, blank and very long texts; special characters; and duplicate rows and IDs.
EDGE_CASE_DOCS = [
    (1, generate_text(1), "aa", "web"),
    (1, generate_text(1), "aa", "web"),
    (2, generate_text(1).upper(), "aa", "books"),
    (3, generate_text(3, lang="bb"), "bb", None),
    (3, generate_text(4, lang="bb"), "bb", None),
    (None, generate_text(5), "aa", "web"),
    (None, generate_text(1), None, "web"),
    (6, None, "aa", "Web"),
    (7, "", None, "empty"),
    (8, " \t\r\n\x0b\x0c", "aa", "empty"),
    (9, "12 + 34 = 46", "bb", "books"),
    (10, "Äpfel İ ǅ é, 🚢\x00 it's <|endoftext|>", "bb", "🚢"),
    (11, "äpfel İ ǅ é, 🚢\x00 it's <|endoftext|>", "bb", "￮"),
    (-12, generate_text(12, words=40_000), "aa", "books"),
    (2**40, "kalo" * 5_000, "aa", "books"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    return make_df(spark, [(*row, None, None)[:4] for row in rows], COLUMNS)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus in `data_dir` and return an Arrow table."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(query).to_arrow_table()
