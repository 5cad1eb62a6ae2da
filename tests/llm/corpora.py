"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.operators.reshape import create_local_frame

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMNS = (
    "_key _cut _epoch _language _features _raw _score _row_key _salt row_key set_key root size "
    "score weight count label fold features prediction language findings fingerprint term number "
    "tie"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words; texts from different seeds overlap only by chance."""
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(
    text: str, positions: Iterable[int], replacement: str = "other"
) -> str:
    """Return the text with the words at the given positions replaced."""
    words = text.split()
    for position in positions:
        words[position] = replacement
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and duplicate rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, generate_text(9004, 120_000)),
        (9005, "x" * 5000),
        (9006, "İ ß ǅ Σς é \U0001f600   漢字 \x00"),
        (9007, generate_text(9007, 30)),
        (9007, generate_text(9007, 30)),
        (9008, generate_text(9008, 30)),
        (9008, generate_text(9009, 30)),
        (-(2**63), "least id"),
        (2**63 - 1, "greatest id"),
        (None, generate_text(9010, 30)),
        (None, None),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' own columns."""
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def make_corpus(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any extra string columns, then the colliding columns."""
    schema = ", ".join(
        ["doc_id long", *(f"{name} string" for name in ("text", *extra_columns))]
    )
    return with_colliding_columns(create_local_frame(spark, rows, schema).coalesce(3))


def uses_python_execution(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow", "ExistingRDD"))
