"""Small test corpora and related helpers. All text is synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CLASHING_NAMES = """
    block bucket carried chunk component content doc document end found group head ids keep_id kept
    key lane length n_words node offset payload piece rank row score size slice source spans start
""".split()

SYLLABLES = {
    "en": "th er an ing ed on re st wh ly".split(),
    "de": "sch ung keit ei ü ver ch pf tz ß".split(),
    "fr": "eau é oi ment que è ou ier aux ç".split(),
}


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate a text of random pseudo-words with almost no repeated phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS: Rows = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "12 34 !?"),
    (904, "Ünï cödé 漢字 🙂 é İΣ x\x00y\x1fz\x85"),
    (905, "  two  spaces\r\nand <s> <|endoftext|>, it's DON'T. <0x0A>\n\n"),
    (906, generate_text(906, 12_000)),
    (907, generate_text(907, 70)),
    (907, generate_text(907, 70)),
    (None, generate_text(908, 70)),
    (None, generate_text(907, 70)),
    (-5, "a"),
]


def create_corpus_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a corpus DataFrame in a few partitions, with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: lit(name) for name in CLASHING_NAMES}
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count rows per combination of values in ``columns`` (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches a DuckDB query over the documents, on the query's columns."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(query)
    assert count_by_columns(df, *expected.columns) == Counter(expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
