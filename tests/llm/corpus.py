"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from adledger.operators.frames import create_small_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "ÉCOLE école İstanbul ΣΊΣΥΦΟΣ straße",
    "no\xa0break em\x85next\x1cfile\u3000wide",
    "😀👍🏽 \U00020000 日本語のテキスト e\u0301",
    "nul\x00byte \ufffd \u2581marked\u2581 <s> <0x41> <|endoftext|>",
    "  it's spaced ,\r\n\r\n   isn't   it ?   ",
)

# Names the operators use for intermediate or output columns, plus some that need quoting.
COLLIDING_COLUMNS = (
    *"row key keys node root number place piece version digest tokens rows size count".split(),
    *"_fields _lost _plan _place _number _spliced _winners _verdict _domain _key_doc_id".split(),
    *("_right__key_digest", "level0", "axis0", "a.b", "odd name"),
)

_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema))


def make_numbered_docs(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def collect_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> list:
    """Collect a column's values, sorted by ``id_column``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[id_column])]


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``COLLIDING_COLUMNS`` with its own name as a literal value."""
    return docs.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    """Assert that ``df`` is non-empty and the columns from ``with_colliding_columns`` are intact."""
    rows = df.collect()
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    assert len(set(df.columns)) == len(df.columns)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, sorted by the first column."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).sort_by(columns[0])
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.translate(_ASCII_LOWERCASE_MAP)


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    """Generate a reproducible text of random lowercase words."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aebicodufy")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digit_to_letter)
        for _ in range(n_words)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
