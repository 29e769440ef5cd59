"""Reports that run each operator on a full table at a given location and summarise its output.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from tallyboard.llm import (
    contamination,
    language,
    neighbours,
    personal,
    quality,
    repeats,
    shards,
    similar,
    tokens,
    toxicity,
)
from tallyboard.llm.training import in_fold
from tallyboard.sources.tables import Location, read_table, read_tables


def predicted_languages(spark: SparkSession, location: Location) -> DataFrame:
    """Predict each document's language. ``held_out`` marks the 20% excluded from training."""
    docs = read_table(spark, location, "documents")
    is_holdout = in_fold("doc_id", 0, 5)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.where(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, location: Location) -> DataFrame:
    """Score each document's toxicity. ``held_out`` marks the 25% excluded from training."""
    docs, labels = read_tables(spark, location, "documents", "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~_is_label_holdout()))
    return _with_predictions(docs, toxicity.toxicity_score(model), toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, location: Location) -> DataFrame:
    """Score each document's quality. ``held_out`` marks the 25% excluded from training."""
    docs, labels = read_tables(spark, location, "documents", "labels")
    model = quality.fit_quality(docs, labels.where(~_is_label_holdout()))
    return _with_predictions(docs, quality.quality_score(model), quality.THRESHOLD)


def personal_data(spark: SparkSession, location: Location) -> DataFrame:
    """Return each document's PII spans, with per-type counts and a hash of the regex matches."""
    docs = read_table(spark, location, "documents")
    spans = personal.detect_pii_spans(personal.fit_pii_model(docs))
    regex_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(pii_type: str) -> Column:
        return size(F.filter(regex_spans, lambda span: span["kind"] == pii_type)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return docs.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *(
            count_matches(pii_type).alias(f"n_{pii_type}")
            for pii_type in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, location: Location) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return similar.cluster_near_duplicates(read_table(spark, location, "documents"))


def balanced_shards(
    spark: SparkSession, location: Location, count: int = 40
) -> DataFrame:
    """Assign documents to contiguous shards of roughly equal byte size, with a text checksum.

    Assignments depend on all document sizes, so ``grown_shard``, which would be derived from the
    document id alone, is always null.
    """
    sizes = read_table(spark, location, "documents").select(
        "doc_id",
        shards.stored_size().alias("size"),
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    assignments = shards.assign_shards(sizes, count, col("size"))
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def repeated_strings(
    spark: SparkSession, location: Location, length: int = 100
) -> DataFrame:
    """Return substring deduplication counts per document, with a hash of the remaining text."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, location, "documents"), length
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, location: Location) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and closest item."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    benchmark = read_table(spark, location, "benchmark")
    return contamination.flag_contaminated(docs, benchmark).drop("text")


def nearest_embeddings(
    spark: SparkSession, location: Location, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose id is divisible by ``query_every``."""
    vectors = read_table(spark, location, "embeddings")
    queries = vectors.where(col("vec_id") % query_every == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), queries, k
    )


def token_round_trips(
    spark: SparkSession, location: Location, ranks: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    round_trip = tokens.round_trip(tokens.BytePairCodec.from_ranks(ranks)).alias("trip")
    round_trips = read_table(spark, location, "documents").select("doc_id", round_trip)
    return round_trips.select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def _is_label_holdout() -> Column:
    return in_fold("doc_id", 2, 4)


def _with_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_label_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
