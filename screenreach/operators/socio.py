"""Deduplicate socioeconomic statements to one education and one economic code per person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from screenreach.functions.text import UNKNOWN, parse_code, is_missing


def clean_statements(socio: DataFrame) -> DataFrame:
    """Parse the statements that have an ``id``. Unparseable codes become -1."""
    return socio.filter(~is_missing(col("id"))).select(
        "id",
        parse_code(col("edu")).alias("edu"),
        parse_code(col("eco")).alias("eco"),
        "row_seq",
    )


def last_statements(statements: DataFrame) -> DataFrame:
    """Keep each person's latest statement by ``row_seq``, even if it has missing values."""
    cols = [name for name in statements.columns if name != "id"]
    return statements.groupBy("id").agg(
        *[max_by(name, "row_seq").alias(name) for name in cols]
    )


def get_latest_codes(socio: DataFrame) -> DataFrame:
    """Return each person's latest ``edu`` and ``eco`` codes from the raw statements."""
    return last_statements(clean_statements(socio)).drop("row_seq")


def fill_missing_codes(df: DataFrame) -> DataFrame:
    """Fill null ``edu`` and ``eco`` codes with -1 for people with no matching statement."""
    return df.fillna(UNKNOWN, ["edu", "eco"])


def with_socio_codes(people: DataFrame, socio: DataFrame | None) -> DataFrame:
    """Add ``edu`` and ``eco`` to a table with few rows per id. Without ``socio``, both are -1."""
    if socio is None:
        return people.withColumns({"edu": lit(UNKNOWN), "eco": lit(UNKNOWN)})
    return fill_missing_codes(people.join(get_latest_codes(socio), "id", "left"))
