import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.dictionaries import DictionaryTrainer, normalise
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tests.helpers import frame, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    with_conflicting_columns,
)

# Made-up insults.
INSULTS = ["grubwit", "snazzle", "dolx", "fuzzbucket"]
LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def labelled(spark):
    is_toxic = [n % 8 == 0 for n in range(480)]
    texts = [
        (insulting if label else prose)(n, 20 + n % 150)
        for n, label in enumerate(is_toxic)
    ]
    labels = [
        *enumerate(map(int, is_toxic)),
        (0, 0),
        (0, 1),
        (1, None),
        (None, 1),
        (480, 0),
        (481, 0),
        (9999, 1),
    ]
    return with_conflicting_columns(
        numbered(spark, [*texts, None, ""]), "toxic", "so_far"
    ), frame(spark, LABEL_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def scores(spark, model, texts):
    return [
        score
        for _, score in sorted_rows(
            score_toxicity(numbered(spark, texts), model), "doc_id", "score"
        )
    ]


def test_classifies_unseen_texts_correctly(spark, model):
    assert (
        min(scores(spark, model, [insulting(1000 + n, 80) for n in range(30)])) >= 0.7
    )
    assert max(scores(spark, model, [prose(1000 + n, 80) for n in range(30)])) < 0.3


def test_detects_insults_at_end_of_long_text_case_insensitively(spark, model):
    long_text = prose(1, 100_000)
    clean_score, toxic_score = scores(
        spark,
        model,
        [
            long_text,
            f"{long_text} GRUBWIT! {prose(2, 10)} Snazzle, {prose(3, 10)} dolx",
        ],
    )
    assert clean_score < 0.3 and toxic_score >= 0.7


def test_edge_case_rows_score_below_threshold(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    actual = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert len(actual) == len(rows) and all(0 <= row.score < 0.7 for row in actual)
    assert len({row.score for row in actual if row.text in (None, "", "one")}) == 1
    assert scores(spark, model, []) == []


def test_benign_near_match_has_no_compression_savings_at_any_offset():
    texts = [
        normalise(f"{prose(n, 9)} {'grubwit' if n < 5 else 'grubwig'}".encode())
        for n in range(40)
    ]
    measure_savings = (
        DictionaryTrainer(texts, np.arange(40) < 5).train(np.ones(40, bool)).gauge()
    )
    for prefix in (prose(99, 40)[:length] for length in range(100)):
        assert measure_savings(normalise(f"{prefix} grubwit".encode())).max() > 0
        assert measure_savings(normalise(f"{prefix} grubwig".encode())).max() <= 0


def test_training_is_independent_of_partitioning_and_respects_sample_limits(
    labelled, model
):
    docs, labels = labelled
    assert train_toxicity(docs.repartition(5), labels.repartition(2)) == model
    assert train_toxicity(docs, labels, sample_rows=8).dictionaries.toxic == b""
    assert train_toxicity(docs, labels, sample_bytes=1000).dictionaries.toxic == b""


def test_training_deduplicates_examples_by_doc_id(spark):
    rows = [
        *[(0, insulting(n, 40)) for n in range(200)],
        *[(n, prose(n, 40)) for n in range(200, 400)],
    ]
    labels = frame(spark, LABEL_SCHEMA, [(0, 1), *[(n, 0) for n in range(200, 400)]])
    assert train_toxicity(documents(spark, rows), labels).dictionaries.toxic == b""


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(0, 0), (1, 0)], 0, 0.5), ([(0, 1)], 0.5, 1)],
)
def test_scores_follow_class_prior_when_a_class_is_missing(spark, labels, low, high):
    model = train_toxicity(
        numbered(spark, ["some words", "other words"]),
        frame(spark, LABEL_SCHEMA, labels),
    )
    assert all(
        low <= score <= high for score in scores(spark, model, ["some words", None])
    )


def test_job_is_accurate_on_holdout_set_without_label_leakage(
    spark, medium_data, tmp_path
):
    actual = sorted_rows(queries.toxicity_scores(spark, medium_data))
    assert all(
        is_holdout == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, is_holdout, _, _ in actual
    )
    assert all(predicted == (score >= 0.7) for _, _, score, predicted in actual)

    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    holdout_predictions = {
        doc_id: predicted for doc_id, is_holdout, _, predicted in actual if is_holdout
    }
    outcomes = [
        (row["toxic"], holdout_predictions[row["doc_id"]])
        for row in labels
        if row["doc_id"] in holdout_predictions
    ]
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))

    flipped_labels = [
        (
            row | {"toxic": 1 - row["toxic"]}
            if row["doc_id"] in holdout_predictions
            else row
        )
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{medium_data}/documents.parquet", tmp_path)
    assert sorted_rows(queries.toxicity_scores(spark, str(tmp_path))) == actual
