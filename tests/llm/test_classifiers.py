"""Tests for the language, toxicity and quality models: held-out accuracy, math and edge cases."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tallyboard.llm import (
    characters,
    copies,
    language,
    quality,
    queries,
    toxicity,
    training,
)
from tallyboard.llm.arrays import Ragged
from tests.helpers import assert_rows, table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_sentence,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"

# Each entry is (report, label table, label column, held-out fold, number of folds).
REPORTS = {
    "languages": (queries.predicted_languages, "documents", "lang", 0, 5),
    "toxicity": (queries.toxicity_scores, "labels", "toxic", 2, 4),
    "quality": (queries.quality_scores, "labels", "quality", 2, 4),
}


def held_out(spark, folder, name: str) -> pd.DataFrame:
    report, label_table, label_col, _, _ = REPORTS[name]
    labels = pd.read_parquet(
        folder / f"{label_table}.parquet", columns=["doc_id", label_col]
    )
    predictions = report(spark, folder).toPandas()
    assert predictions.score.between(0, 1).all() and predictions.doc_id.is_unique
    return predictions.query("held_out").merge(labels)


def test_language_accuracy_on_held_out_set(spark, samples):
    predictions = held_out(spark, samples / "sf0.01", "languages")
    assert (predictions.lang_pred == predictions.lang).mean() >= 0.98


def test_toxicity_accuracy_on_held_out_set(spark, samples):
    positive_rate = (
        held_out(spark, samples / "sf0.1", "toxicity").groupby("toxic").predicted.mean()
    )
    assert positive_rate[1] >= 0.85 and positive_rate[0] <= 0.01


def test_quality_accuracy_on_held_out_set(spark, samples):
    positive_rate = (
        held_out(spark, samples / "sf0.01", "quality")
        .groupby("quality")
        .predicted.mean()
    )
    assert positive_rate[1] >= 0.97 and positive_rate[0] <= 0.05


@pytest.mark.parametrize("name", REPORTS)
def test_held_out_labels_do_not_leak_into_scores(spark, samples, tmp_path, name):
    report, label_table, label_col, fold, num_folds = REPORTS[name]
    for table_name in ("documents", "labels"):
        pdf = pd.read_parquet(samples / "sf0.001" / f"{table_name}.parquet")
        if table_name == label_table:
            is_held_out = pdf.doc_id.map(
                lambda key: zlib.crc32(str(key).encode()) % num_folds == fold
            )
            pdf.loc[is_held_out, label_col] = pdf[label_col].value_counts().idxmin()
        pdf[::-1].to_parquet(tmp_path / f"{table_name}.parquet")
    before, after = (
        report(spark, folder).orderBy("doc_id").toPandas()
        for folder in (samples / "sf0.001", tmp_path)
    )
    pd.testing.assert_frame_equal(before, after, atol=1e-7)


def test_sample_size_is_capped_per_label(spark):
    docs = documents(spark, ["text"] * 400)
    labels = table(
        spark, "doc_id long, kind int", [(n, int(n < 3)) for n in range(500)] * 2
    )
    sample = training.sample_per_label(
        docs.union(docs), labels, "kind", 10, "doc_id", "text"
    )
    assert_rows(sample.rows.groupBy("label").count(), [(0, 10), (1, 3)])
    assert (sample.taken, sample.available) == ({0: 10, 1: 3}, {0: 397, 1: 3})


def test_kernel_counts_shared_ngrams_of_all_orders(monkeypatch):
    monkeypatch.setattr(characters, "BLOCK_CHARACTERS", 5)
    texts = ["Abab, abc!", "CABé", ""]
    normalized = [" abab abc ", " cabé ", " "]
    ngram_sets = [
        {t[i : i + n] for n in language.NGRAM_ORDERS for i in range(len(t) - n + 1)}
        for t in normalized
    ]
    hashes = characters.hash_ngram_sets(
        characters.normalize_texts(texts), language.NGRAM_ORDERS, language.HASH_BITS
    )
    expected = [
        [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets] for a in ngram_sets
    ]
    assert np.allclose(language.presence_kernel(hashes, hashes), expected)


@pytest.mark.parametrize("block", [7, 1000])
def test_ngram_is_counted_once_per_context_and_block(monkeypatch, block):
    monkeypatch.setattr(characters, "BLOCK_CHARACTERS", block)
    monkeypatch.setattr(characters, "CONTEXT_CHARACTERS", 4)
    texts = ["abcab" * 6, "", "a", "abx aby abx abé"]
    orders = (2, 3)

    def hash_ngram(ngram: str) -> int:
        return characters.hash_ngram_sets(
            characters.code_points([ngram]), [len(ngram)], 16
        ).values[0]

    def count_occurrences(mask=None) -> Counter:
        chunks = characters.iter_ngram_occurrences(
            characters.code_points(texts), orders, 16, mask
        )
        return Counter(pair for chunk in chunks for pair in zip(*chunk))

    contexts = {
        (
            doc_id,
            pos // block,
            (text + text[-1] * 3)[pos : pos + 4],
            text[pos : pos + order],
        )
        for doc_id, text in enumerate(texts)
        for order in orders
        for pos in range(len(text) - order + 1)
    }
    expected = Counter((doc_id, hash_ngram(ngram)) for doc_id, _, _, ngram in contexts)
    assert count_occurrences() == expected
    expected_masked = {
        key: count for key, count in expected.items() if key[1] == hash_ngram("ab")
    }
    assert count_occurrences(np.arange(2**16) == hash_ngram("ab")) == expected_masked


def test_learns_toxic_stem_from_two_texts_with_many_variants(spark):
    def generate_toxic_text(seed: int) -> str:
        # The toxic stem is synthetic.
        return generate_sentence(60, seed) + "".join(
            f" qwxy{word}" for word in generate_sentence(8, 999 + seed).split()
        )

    texts = [
        generate_toxic_text(0),
        generate_toxic_text(1),
        *(generate_sentence(70, n) for n in range(2, 20)),
    ]
    labels = table(spark, LABEL_SCHEMA, [(n, 1, int(n < 2)) for n in range(20)])
    model = toxicity.fit_toxicity(documents(spark, texts), labels)
    toxic_score, clean_score = model.scores(
        [generate_toxic_text(50), LONG_TEXT]
    ).to_pylist()
    assert clean_score < toxicity.THRESHOLD <= toxic_score


@pytest.mark.parametrize("near", [False, True], ids=["exact", "near"])
def test_toxic_duplicates_do_not_make_their_benign_text_score_as_toxic(spark, near):
    # The toxic word is synthetic.
    texts = [generate_sentence(70, n) + " qwxyck" * (n < 30) for n in range(1000)]
    words = generate_sentence(600, 5000).split()
    texts += [
        " ".join([*words[: n * near], *words[n * near + 1 :], "qwxyck"])
        for n in range(12)
    ]
    texts += texts[-12:] * 10 + [generate_sentence(3000, n) for n in range(2000, 2300)]
    label_rows = [(n, 1, int("qwxyck" in text)) for n, text in enumerate(texts)]
    model = toxicity.fit_toxicity(
        documents(spark, texts), table(spark, LABEL_SCHEMA, label_rows)
    )
    toxic_score, clean_score = model.scores(
        [f"{generate_sentence(70, 7000)} qwxyck", " ".join(words)]
    ).to_pylist()
    assert clean_score < toxicity.THRESHOLD <= toxic_score
    assert np.count_nonzero(model.features) < len(words)


def test_deduplicates_within_each_label_before_sampling(spark):
    near_duplicates = [f"{generate_sentence(200, 0)} {n}" for n in range(100)]
    shared_prefix_texts = [
        f"{generate_sentence(10, 1)} {generate_sentence(60, n)}" for n in range(2, 42)
    ]
    texts = [
        *near_duplicates,
        *near_duplicates,
        "ab",
        "cd",
        *shared_prefix_texts,
        near_duplicates[0],
    ]
    labels = table(
        spark, "doc_id long, kind int", [(n, int(n < 202)) for n in range(len(texts))]
    )
    docs = documents(spark, texts)
    sample = copies.sample_deduplicated(docs, labels, "kind", 10, "doc_id", "text")
    assert (sample.taken, sample.available) == ({0: 10, 1: 3}, {0: 41, 1: 3})


def test_uses_all_informative_ngrams(spark):
    # The toxic words are synthetic. The rare one has the weakest evidence.
    common_words = " ".join(f"q{zlib.crc32(bytes(n)):x}" for n in range(200))
    texts = [f"{generate_sentence(500, n)} {common_words}" for n in range(20)]
    texts += [f"{generate_sentence(20, n)} qwxyck" for n in range(20, 32)]
    texts += [generate_sentence(1000, n) for n in range(32, 300)]
    labels = table(spark, LABEL_SCHEMA, [(n, 1, int(n < 32)) for n in range(300)])
    model = toxicity.fit_toxicity(documents(spark, texts), labels)
    toxic_score, clean_score = model.scores(
        [f"{generate_sentence(20, 900)} qwxyck", generate_sentence(20, 900)]
    ).to_pylist()
    assert (
        np.count_nonzero(model.features) > 5000
        and clean_score < toxicity.THRESHOLD <= toxic_score
    )


def test_forward_backward_matches_brute_force():
    log_odds = np.random.default_rng(0).normal(size=6)
    coupling = 0.7
    lines = Ragged.of_lengths(np.ones(6), [1, 0, 3, 2])
    labellings = np.array(list(itertools.product((0, 1), repeat=6)))
    agreements = sum(
        labellings[:, line] == labellings[:, line + 1] for line in (1, 2, 4)
    )
    weights = np.exp(labellings @ log_odds + coupling * agreements)
    marginals, expected_agreements, log_normalizer = quality.forward_backward(
        log_odds, coupling, lines
    )
    assert np.allclose(marginals, weights @ labellings / weights.sum())
    assert expected_agreements == pytest.approx(weights @ agreements / weights.sum())
    assert log_normalizer == pytest.approx(np.log(weights.sum()))


def test_quality_score_is_fraction_of_text_in_good_lines(spark):
    def generate_corrupt_line(seed: int) -> str:
        # Synthetic text, deliberately corrupted.
        return generate_sentence(30, seed).replace(" ", "### ")

    good_texts = [
        f"{generate_sentence(8, n)}\n{generate_sentence(30, -n)}\n\n{generate_sentence(3, n)}"
        for n in range(30)
    ]
    bad_texts = [
        f"{generate_sentence(8, n)}\n{generate_corrupt_line(n)}\n{generate_corrupt_line(-n)}\n{generate_sentence(4, n)}"
        for n in range(30)
    ]
    # The last text has a contradictory label, but exceeds the line limit for training.
    texts = [
        *good_texts,
        *bad_texts,
        "\n".join(map(generate_corrupt_line, range(1000))),
    ]
    labels = table(
        spark, LABEL_SCHEMA, [(n, int(n not in range(30, 60)), 0) for n in range(61)]
    )
    model = quality.fit_quality(documents(spark, texts), labels, most_lines=1000)
    clean = generate_sentence(50, 99)
    corrupt = generate_corrupt_line(99)
    scores = model.scores([clean, corrupt, f"{clean}\n{corrupt}", ""]).to_pylist()
    assert scores == pytest.approx(
        [1, 0, len(clean) / len(clean + corrupt), 0], abs=0.02
    )


def test_detects_toxic_word_at_end_of_long_text(spark):
    # The toxic word is synthetic.
    texts = [generate_sentence(20, n) + " qwxyck" * (n % 3 == 0) for n in range(90)]
    labels = table(spark, LABEL_SCHEMA, [(n, 1, int(n % 3 == 0)) for n in range(90)])
    model = toxicity.fit_toxicity(documents(spark, texts), labels)
    docs = documents(spark, [LONG_TEXT, f"{LONG_TEXT} QWXYCK!", None, ""])
    assert_rows(toxicity.drop_toxic(docs, model).select("doc_id"), [(0,), (2,), (3,)])


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(5, 1, 0)],
        [(1, 0, 1), (2, 0, 1), (None, 1, 1), (4, None, None), *[(5, 1, 0)] * 2],
    ],
    ids=["none", "one kind", "odd"],
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, labels):
    docs = create_edge_case_documents(spark)
    labels = with_colliding_columns(table(spark, LABEL_SCHEMA, labels))
    toxicity_col = toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels))
    quality_col = quality.quality_score(quality.fit_quality(docs, labels))
    rows = docs.select("text", toxicity_col, quality_col).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(rows)) == len(
        {text for _, text in EDGE_CASE_ROWS}
    )
    assert all(0 <= score <= 1 for row in rows for score in row[1:])


def test_language_is_undetermined_without_letters_or_training_data(spark):
    docs = create_edge_case_documents(spark).withColumn(
        "lang", when(col("doc_id") < 8, "xx")
    )
    predictions = language.identify_languages(docs, language.fit_languages(docs))
    assert predictions.columns == [*docs.columns, "lang_pred"]
    expected = [
        (doc_id, "xx" if text and len(text) > 9 else "und")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(predictions.select("doc_id", "lang_pred"), expected)
    untrained_predictions = language.identify_languages(
        docs, language.fit_languages(docs.limit(0))
    )
    assert_rows(
        untrained_predictions.select("lang_pred", "score").distinct(), [("und", 0.0)]
    )
