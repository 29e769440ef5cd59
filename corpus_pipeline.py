"""Preprocessing pipeline that turns raw documents into training tokens.

The pipeline filters out toxic documents, near-duplicates and documents containing benchmark items,
in that order, then masks PII and tokenises the text. Each stage takes the Spark session, the
previous stage's output and the table directory. All stages but the last preserve the input columns.
Every stage handles empty tables, nulls, duplicate rows, extra columns and text of any length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tallyboard.llm import contamination, personal, similar, tokens, toxicity
from tallyboard.sources.scratch import materialize
from tallyboard.sources.tables import read_table, read_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on labelled documents. Treat null text as empty."""
    model = toxicity.fit_toxicity(*read_tables(spark, sf_dir, "documents", "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no id or no words are always kept."""
    return similar.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item. Rows with null text are kept."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every row and recompute ``n_chars``. Null text stays null."""
    masked_df = personal.mask_pii(docs, personal.fit_pii_model(docs))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and whether they round-trip. Null text yields no tokens."""
    round_trip = tokens.round_trip(tokens.BytePairCodec.from_ranks()).alias("trip")
    return docs.select("doc_id", "text", round_trip).select(
        "doc_id",
        "trip.ids",
        size("trip.ids").cast("long").alias("n_tokens"),
        (col("trip.decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "lossless"
        ),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", tokenise),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
