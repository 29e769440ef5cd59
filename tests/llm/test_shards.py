"""Tests for balanced sharding, using a global running sum as the reference."""

import zlib
from importlib import resources

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tallyboard import read_table
from tallyboard.llm import queries, shards
from tests.helpers import assert_matches_sql, assert_rows, settings, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_sentence,
)


def test_report_matches_reference_sql_across_range_partitions(spark, samples):
    folder = samples / "sf0.01"
    sql = (resources.files("tallyboard.llm") / "sql" / "shard_places.sql").read_text()
    conf = {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"}
    with settings(spark, conf):
        report_df = queries.balanced_shards(spark, folder)
        assert_matches_sql(
            report_df.select("doc_id", "size", "shard", "slot"), sql, folder
        )
        report_pdf = report_df.toPandas().set_index("doc_id")
    totals = report_pdf.groupby("shard")["size"].sum()
    assert (
        len(totals) == 40
        and (totals - totals.mean()).abs().max() <= report_pdf["size"].max()
    )
    texts = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    assert report_pdf.text_crc32.to_dict() == {
        key: zlib.crc32(text.encode()) for key, text in texts
    }


def test_edge_case_rows_preserve_columns_and_get_contiguous_slots(spark):
    docs_df = create_edge_case_documents(spark)
    sharded_df = shards.assign_shards(docs_df, 3)
    assert_rows(sharded_df.drop("shard", "slot"), docs_df.drop("shard"))
    expected = [*((0, slot) for slot in range(len(EDGE_CASE_ROWS) - 1)), (1, 0)]
    assert_rows(sharded_df.select("shard", "slot"), expected)
    assert shards.assign_shards(documents(spark, []), 3).isEmpty()


def test_handles_large_null_and_negative_sizes(spark):
    sizes_df = table(spark, "doc_id long, n long", enumerate([2**59, None, 2**59, -1]))
    sharded_df = shards.assign_shards(sizes_df, 1000, col("n"))
    assert_rows(sharded_df.select("doc_id", "shard"), enumerate([250, 500, 750, 999]))


def test_writes_one_sorted_file_per_shard(spark, tmp_path):
    texts = [generate_sentence(10 + i % 7, i) for i in range(100)]
    shards.write_shards(
        documents(spark, texts).repartition(3), str(tmp_path / "out"), 4
    )
    files = sorted((tmp_path / "out").glob("shard=*/*.parquet"))
    assert len(files) == 4
    assert [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ] == texts
