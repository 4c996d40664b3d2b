"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_dir
from voltfare.runtime import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th ing er wh ou ly ed an".split(),
    "de": "sch ung ei ch keit ü ver tz".split(),
    "fr": "eau é oi que ment è eux ç".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    " Two  WORDS\n",
    "É no-break spaces\x85are\x1cnot\x0bseparators\x0chere",
    "emoji 😀😀 and 漢字, a\x00nul, é and it's 1,234.50 <|endoftext|> too",
    "x" * 20_000,
    "again " * 300,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row_key fingerprint component_id count key votes kept n_words N_REMOVED score token_ids block "
    "others row length piece offset sequence_id label content path rank tile declared"
).split()


def generate_text(seed: int, num_words: int = 120, lang: str = "en") -> str:
    """Generate sentences and lines of pseudo-words that resemble the given language."""
    rng, text = random.Random(seed), ""
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        text += word.capitalize() if position % 12 == 1 else word
        text += ".\n" if position % 48 == 0 else ". " if position % 12 == 0 else " "
    return text.strip()


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, coalesced to two partitions."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_small_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    ).coalesce(2)


def make_documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create English documents from a single source, with ids from 0 unless ``ids`` is given."""
    rows = zip(ids or range(len(texts)), texts, strict=True)
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        ((id_, text, "en", "web", len(text or "")) for id_, text in rows),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator column names, plus a map column that needs quoting."""
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"a.b `c`": F.create_map(F.lit("k"), F.array(F.lit(1)))}
    )


@cache
def sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    """Read the raw rows of a sample table from Parquet."""
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()
