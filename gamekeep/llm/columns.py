"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLANK_PATTERN = r"[\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z and nothing else. Pure ASCII text takes the quick built-in path."""
    return F.when(F.octet_length(c) == F.char_length(c), F.lower(c)).otherwise(
        F.translate(c, _UPPER, _UPPER.lower())
    )


def word_count(text: Column) -> Column:
    """Words of the whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_columns(df: DataFrame, packed: str, **columns: Column) -> DataFrame:
    """Unpack the struct column ``packed`` and add ``columns``, replacing fields of the same name."""
    fields = [f.name for f in df.schema[packed].dataType.fields]
    taken = {c.lower() for c in columns}
    # Two steps, so that no unpacked field can stand in for a column that an expression uses.
    df = df.select(F.col(packed).alias("old"), F.struct(*[c.alias(n) for n, c in columns.items()]).alias("new"))
    return df.select(*[F.col("old")[f].alias(f) for f in fields if f.lower() not in taken], "new.*")


def pack(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that working columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])
