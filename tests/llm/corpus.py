"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za é ñü 日".split()

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "score spans key size row range label draw data summary identity items closest id count "
    "class_id set_id start group first trip vector width shard document variant leader"
).split()


def generate_sentence(words: int, seed: int) -> str:
    """Generate a sentence of random synthetic words."""
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return f"{' '.join(tokens).capitalize()}."


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts, with sequential ``doc_id`` values starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


LONG_TEXT = "\n".join(generate_sentence(1000, seed) for seed in range(100, 160))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "\0 😀 12"),
    (5, generate_sentence(60, 5)),
    (5, generate_sentence(60, 5)),
    (-(2**62), generate_sentence(60, 6)),
    (7, generate_sentence(60, 6)),
    (None, generate_sentence(60, 6)),
    (None, None),
    (8, LONG_TEXT),
]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit("other")))


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blanks, duplicates, a very long text and colliding columns."""
    return with_colliding_columns(
        table(spark, "doc_id long, text string", EDGE_CASE_ROWS).coalesce(2)
    )
