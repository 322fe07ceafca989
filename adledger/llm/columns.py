"""Column expressions for words and lines. Whitespace is the ASCII space and U+0009 to U+000D."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: str | Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Split text on whitespace into an array of non-empty words."""
    return array_remove(
        split(regexp_replace(empty_if_null(text), r"[\x09-\x0D]", " "), " "), ""
    )


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return size(words(text)).cast("long")


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Null or empty text yields one empty line."""
    return split(empty_if_null(text), "\n")


def folded(text: Column) -> Column:
    """Trim surrounding whitespace and lowercase ASCII letters."""
    return translate(btrim(text, lit(whitespace)), ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def index_sequence(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or null (which explodes to no rows) if count <= 0."""
    return when(count > 0, sequence(lit(0), count - 1))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while any(existing.endswith(name) for existing in existing_names):
        name += "_"
    return name


def with_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it once. Columns of the same name are replaced."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, fields)
    columns = {
        field: col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(columns).drop(temp_col)
