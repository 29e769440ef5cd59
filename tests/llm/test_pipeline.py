"""Tests for each corpus pipeline stage on targeted cases, edge cases and empty input."""

import corpus_pipeline
from tallyboard import read_table
from tallyboard.llm import tokens
from tallyboard.sources.scratch import materialize
from tests.helpers import assert_rows, write_parquet_file
from tests.llm.corpus import EDGE_CASE_ROWS, generate_sentence, with_colliding_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(
    folder, texts: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    rows = [
        (key, text, None, "test", None if text is None else len(text))
        for key, text in texts
    ]
    write_parquet_file(folder / "documents.parquet", DOCUMENT_SCHEMA, rows)
    write_parquet_file(folder / "labels.parquet", "doc_id long, toxic int", labels)
    write_parquet_file(
        folder / "benchmark.parquet", "item_id long, text string", benchmark_items
    )
    return str(folder)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    # The toxic term and the email address are synthetic.
    toxic_ids = range(100, 130)
    labelled_rows = [
        (key, generate_sentence(25, 9 * key) + " qwxyck" * (key in toxic_ids))
        for key in range(100, 190)
    ]
    benchmark_text = generate_sentence(30, 1)
    original_text = generate_sentence(200, 2)
    injected_rows = [
        (200, original_text),
        (201, f"{original_text} Again."),
        (202, f"{generate_sentence(40, 3)} {benchmark_text}"),
        (203, "Mail ann@example.org now"),
    ]
    labels = [(key, int(key in toxic_ids)) for key, _ in labelled_rows]
    expected = [*EDGE_CASE_ROWS, *labelled_rows, *injected_rows]
    folder = write_corpus(tmp_path, expected, labels, [(0, benchmark_text)])
    docs_df = with_colliding_columns(read_table(spark, folder, "documents"))

    *filters, (_, mask), (_, tokenise) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, (toxic_ids, (5, 7, 201), (202,)), strict=True
    ):
        for key in dropped_ids:
            expected.remove((key, dict(expected)[key]))
        filtered_df = materialize(stage(spark, docs_df, folder), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert_rows(filtered_df.select("doc_id", "text"), expected)
        docs_df = filtered_df

    expected[-1] = 203, "Mail [EMAIL] now"
    masked_df = materialize(mask(spark, docs_df, folder), "masked")
    assert (
        masked_df.dtypes == docs_df.dtypes
        and masked_df.where("n_chars != length(text)").isEmpty()
    )
    decoded_text = tokens.decode_to_text(tokens.BytePairCodec.from_ranks())
    result_df = tokenise(spark, masked_df, folder).select(
        "doc_id", decoded_text, "lossless"
    )
    assert_rows(result_df, [(key, text or "", True) for key, text in expected])


def test_empty_input_produces_empty_output(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [], [], []))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "lossless"]
        and result_df.isEmpty()
    )
