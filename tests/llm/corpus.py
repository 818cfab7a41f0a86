"""Synthetic documents and shared assertions for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an el in or us".split()
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "Two words",
    "12 34 56",
    "😀 𝒳y z \x00 ÉÀ ß",
    "x" * 100_000,
]
# Names that collide with the operators' temporary columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "Row",
    "found",
    "marks",
    "slots",
    "rare",
    "leads",
    "digest",
    "_salt",
    "label",
    "point",
    "a.b",
    "c`d",
)


def words(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate random text in nine-word sentences."""
    tokens = words(seed, num_words, syllables)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    tokens = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows: Iterable[Sequence[object]]) -> DataFrame:
    """Create a documents DataFrame from rows of ID and text, with optional language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in full_rows], SCHEMA
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each set to the sentinel value "mine"."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    """Assert that `rows` is non-empty and every row still has the sentinel value in all `CONFLICTING_COLUMNS`."""
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python UDFs, cross joins or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "MapInArrow", "Cartesian", "NestedLoop")
    )
