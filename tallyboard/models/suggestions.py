"""Suggest work item types and assignees for triage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from tallyboard.functions.numbers import sum_or_zero
from tallyboard.functions.times import DateLike
from tallyboard.models.features import is_created_before
from tallyboard.operators.joins import join_on_keys
from tallyboard.operators.latest import latest
from tallyboard.periods import SCORE_FROM
from tallyboard.sources.scratch import materialize
from tallyboard.sources.tables import Location, read_table
from tallyboard.workitem import UPDATE_ORDER, UPDATES_TABLE

# Word-type counts are sparse, so the usual Laplace smoothing of 1 would dominate a small training set.
WORD_SMOOTHING = 0.01

NUM_SUGGESTIONS = 3


def suggest_types(items_df: DataFrame, score_from: DateLike) -> DataFrame:
    """Return a ``suggested_type`` for each row that is untyped or not created before ``score_from``.

    Trains Naive Bayes on the names and full descriptions of the remaining rows. Tokens are
    deduplicated per document, so a pasted log cannot outweigh the name. Counts stay in DataFrames,
    so there is no limit on vocabulary size or the number of types. Candidate types must share a
    token with the document; if none does, the most frequent type is used.
    """
    is_training = (
        is_created_before(score_from) & isnotnull("workitemtypeid")
    ).eqNullSafe(True)
    name_tokens = transform(
        _tokenize("name"), lambda token: concat(lit("name:"), token)
    )
    tokens = array_distinct(concat(name_tokens, _tokenize("description")))
    # Append a null token to every row so the same aggregation also counts rows per type.
    token = explode(array_append(tokens, lit(None).cast("string"))).alias("word")
    train_tokens_df = items_df.where(is_training).select(
        token, col("workitemtypeid").alias("type")
    )
    counts_df = materialize(
        train_tokens_df.groupBy("word", "type").count(), "word_counts"
    )
    type_totals_df = counts_df.groupBy("type").agg(
        sum_or_zero(when(isnull("word"), col("count"))).alias("rows"),
        sum_or_zero(when(isnotnull("word"), col("count"))).alias("words"),
    )
    (vocab_size,) = counts_df.agg(count_distinct("word")).first()

    scoring_df = items_df.where(~is_training).withColumn(
        "text", sha2(array_join(tokens, " "), 256)
    )
    tokens_df = scoring_df.select("text", explode(tokens).alias("word")).distinct()
    vocab_df = counts_df.select("word").distinct()
    tokens_df = materialize(
        join_on_keys(tokens_df, vocab_df, ["word"], "semi"), "words"
    )
    # Decimal sums are order-independent, so equal scores tie exactly.
    gain = F.sum(log1p(col("count") / WORD_SMOOTHING).cast("decimal(8, 6)")).alias(
        "gain"
    )
    candidates_df = (
        join_on_keys(tokens_df, counts_df, ["word"], salted=True)
        .groupBy("text", "type")
        .agg(gain)
    )
    candidates_df = join_on_keys(
        join_on_keys(candidates_df, type_totals_df, ["type"]),
        tokens_df.groupBy("text").count(),
        ["text"],
    )
    unseen_log_prob = log(WORD_SMOOTHING / (col("words") + WORD_SMOOTHING * vocab_size))
    log_score = log("rows") + col("count") * unseen_log_prob + col("gain")
    predictions_df = candidates_df.groupBy("text").agg(
        F.min(struct(-log_score, "type"))["type"].alias("best")
    )

    most_frequent_type = type_totals_df.agg(
        F.min(struct(-col("rows"), "type"))["type"]
    ).scalar()
    item_hashes_df = scoring_df.select("id", "workitemtypeid", "text")
    return join_on_keys(
        item_hashes_df, predictions_df, ["text"], "left", salted=True
    ).select(
        "id",
        "workitemtypeid",
        coalesce("best", most_frequent_type).alias("suggested_type"),
    )


def suggest_item_type(
    spark: SparkSession, location: Location, score_from: DateLike = SCORE_FROM
) -> DataFrame:
    """Suggest a type for each new or untyped item based on its name and description."""
    return suggest_types(read_table(spark, location, "workitem"), score_from)


def suggest_assignees(updates_df: DataFrame, score_from: DateLike) -> DataFrame:
    """Rank the top three assignees for each item created on or after ``score_from``.

    Assignees are ranked by their number of earlier items in the same project. Remaining slots fall
    back to the tenant ranking, then the global one. Each ranking is truncated to three before the
    join to items, which is safe because lower-ranked entries could never be suggested.
    """
    scope_keys = ["tenantid", "projectid"]
    value_cols = [*scope_keys, "assignee", "createddate"]
    items_df = latest(updates_df, ["id"], UPDATE_ORDER, value_cols).select(
        "id", *value_cols
    )
    items_df = materialize(items_df, "items")
    is_before_cutoff = is_created_before(score_from)
    assignments_df = items_df.where(is_before_cutoff & isnotnull("assignee"))
    counts_df = assignments_df.groupBy(*scope_keys, "assignee").agg(
        count("*").alias("items")
    )
    assignments_df = materialize(counts_df, "held")

    scoring_df = items_df.where(~is_before_cutoff).select("id", *scope_keys)
    scopes_df = scoring_df.select(*scope_keys).distinct()
    scopes_df = join_on_keys(
        scopes_df,
        _get_top_assignees(assignments_df, "projectid", "of_project"),
        ["projectid"],
        "left",
    )
    scopes_df = join_on_keys(
        scopes_df,
        _get_top_assignees(assignments_df, "tenantid", "of_tenant"),
        ["tenantid"],
        "left",
    )
    global_ranking = (
        _get_top_assignees(assignments_df.withColumn("all", lit(0)), "all", "of_all")
        .drop("all")
        .scalar()
    )
    rankings = [
        coalesce(ranking, array())
        for ranking in ("of_project", "of_tenant", global_ranking)
    ]
    top_assignees = F.slice(array_distinct(concat(*rankings)), 1, NUM_SUGGESTIONS)
    return (
        join_on_keys(
            scoring_df,
            scopes_df.select(*scope_keys, top_assignees.alias("best")),
            scope_keys,
            salted=True,
        )
        .select("id", posexplode("best").alias("place", "suggested_assignee"))
        .withColumn("place", col("place") + 1)
    )


def suggest_assignee(
    spark: SparkSession, location: Location, score_from: DateLike = SCORE_FROM
) -> DataFrame:
    """Suggest three likely assignees for each new work item."""
    return suggest_assignees(read_table(spark, location, UPDATES_TABLE), score_from)


def _tokenize(col_name: str) -> Column:
    text = lower(coalesce(col_name, lit("")))
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def _get_top_assignees(
    counts_df: DataFrame, scope_key: str, output_col: str
) -> DataFrame:
    """Return an array of the top assignees by item count per ``scope_key``, breaking ties by name."""
    rank_window = Window.partitionBy(scope_key).orderBy(desc("items"), "assignee")
    ranked_assignees = sort_array(collect_list(struct("place", "assignee")))
    return (
        counts_df.groupBy(scope_key, "assignee")
        .agg(F.sum("items").alias("items"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= NUM_SUGGESTIONS)
        .groupBy(scope_key)
        .agg(ranked_assignees["assignee"].alias(output_col))
    )
