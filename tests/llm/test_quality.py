"""Test the label model against known accuracies and the quality scorer on held-out documents."""

import base64
import math
import random
from collections import Counter

import numpy as np
import pytest

from basketcast.llm import jobs
from basketcast.llm.quality import (
    QualityModel,
    drop_low_quality,
    extract_hashed_features,
)
from basketcast.llm.weak_labels import BAD, GOOD, LABELLERS, LabelModel, Text, votes_on
from basketcast.session import derived_session
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    generate_text,
    read_table_rows,
    table,
)

# Synthetic test data: two kinds of low-quality text, and valid prose in a script without spaces.
NUMBERS = " ".join(map(str, random.Random(0).sample(range(10**6), 300)))
BLOB = base64.b32encode(random.Random(0).randbytes(3000)).decode().lower()
JAPANESE = "朝早く起きて、近くの市場へ野菜を買いに行きました。帰り道では友人に会い、少し話をしました。"


def reference_em(votes):
    """Estimate the fraction of good texts and each labeller's per-class accuracy using EM."""
    good_share, accuracies = 0.8, {
        GOOD: [0.99] * len(votes[0]),
        BAD: [0.4] * len(votes[0]),
    }

    def likelihood(row, label):
        non_abstentions = [
            (vote, accuracy) for vote, accuracy in zip(row, accuracies[label]) if vote
        ]
        return math.prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in non_abstentions
        )

    for _ in range(300):
        odds = [
            good_share * likelihood(row, GOOD) / (1 - good_share) / likelihood(row, BAD)
            for row in votes
        ]
        weights = {GOOD: [x / (1 + x) for x in odds], BAD: [1 / (1 + x) for x in odds]}
        good_share = (sum(weights[GOOD]) + 20 * 0.8) / (len(votes) + 20)
        for label, prior in ((GOOD, 0.99), (BAD, 0.4)):
            accuracies[label] = [
                (
                    sum(w for w, vote in zip(weights[label], column) if vote == label)
                    + 20 * prior
                )
                / (sum(w for w, vote in zip(weights[label], column) if vote) + 20)
                for column in zip(*votes)
            ]
    return [good_share, *accuracies[GOOD], *accuracies[BAD]]


@pytest.mark.parametrize(
    ("name", "text"),
    {
        "words with symbols": junk(0),
        "words without letters": NUMBERS,
        "oddly shaped words": "aB1c " * 10,
        "words in capitals": generate_text(0, 40).upper(),
        "doubled marks": junk(1),
        "no punctuation": "one two three " * 30,
        "stuttered words": "so so it it is is",
        "repeated word triples": "One, two, three. " * 10,
        "one dominant word": " the ".join(generate_text(0, 40).split()),
        "mostly digits": NUMBERS,
        "unbroken ASCII": BLOB,
        "hardly any different characters": "ああ" * 100,
    }.items(),
    ids=lambda value: value[:20],
)
def test_labeller_flags_target_defect_but_not_valid_prose(name, text):
    (labeller,) = [labeller for labeller in LABELLERS if labeller.name == name]
    votes = [
        labeller.vote(Text(sample.encode()))
        for sample in (text, generate_text(0, 200), JAPANESE)
    ]
    assert [vote == BAD for vote in votes] == [True, False, False]


def test_fit_matches_reference_with_small_arrow_batches(spark):
    raw_texts = [
        junk(seed) if seed % 5 == 0 else generate_text(seed, 5 + seed)
        for seed in range(60)
    ]
    session = derived_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    )
    documents_df = make_documents(session, raw_texts)
    model = QualityModel.fit(documents_df)

    hashed_rows = documents_df.selectExpr(
        "xxhash64(doc_id, text, 0) AS draw", "text"
    ).collect()
    texts = [Text(row.text.encode()) for row in sorted(hashed_rows)]
    label_model = model.labels
    fitted_params = [
        label_model.good_share,
        *label_model.accuracy_on_good,
        *label_model.accuracy_on_bad,
    ]
    assert fitted_params == pytest.approx(
        reference_em(list(map(votes_on, texts))), abs=1e-6
    )

    weights = Counter({0: -8, 1: -8, 2: -8})
    for text in texts * 10:
        features = dict(zip(*extract_hashed_features(text)))
        prediction = 1 / (
            1 + math.exp(-sum(weights[index] * x for index, x in features.items()))
        )
        error = label_model.posterior(np.array(votes_on(text))) - prediction
        weights.update({index: 0.5 * error * x for index, x in features.items()})
    assert model.weights[list(weights)] == pytest.approx(
        list(weights.values()), abs=1e-9
    )


def test_em_recovers_accuracies_without_labels_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.6, 0.55])
    accuracy_on_bad = np.array([0.5, 0.9, 0.7, 0.6, 0.5])
    is_good = rng.random(100_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good[:, None], accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    model_predictions = model.posterior(votes) > 0.5
    majority_predictions = votes.sum(axis=1) >= 0
    assert (model_predictions == is_good).mean() > (
        majority_predictions == is_good
    ).mean() + 0.05


def test_accuracy_on_held_out_documents(spark, medium_shop):
    documents_df = spark.read.parquet(f"{medium_shop}/documents.parquet")
    labels_df = spark.read.parquet(f"{medium_shop}/labels.parquet")
    model = QualityModel.fit(documents_df.join(labels_df, "doc_id", "left_anti"))
    scored_rows = (
        model.score(documents_df.join(labels_df, "doc_id"))
        .select("quality", "quality_score")
        .collect()
    )
    assert (
        np.mean([score >= 0.5 for quality, score in scored_rows if quality == 1])
        >= 0.99
    )
    assert (
        np.mean([score < 0.5 for quality, score in scored_rows if quality == 0]) >= 0.95
    )

    out_of_distribution_df = make_documents(
        spark, [NUMBERS, "x" * 5000, BLOB, JAPANESE]
    )
    assert [
        row.text for row in drop_low_quality(out_of_distribution_df, model).collect()
    ] == [JAPANESE]


def test_filter_trained_on_sample_scores_full_texts_and_edge_cases(spark):
    texts = [
        junk(seed) if seed % 7 == 0 else generate_text(seed, 3 + seed % 150)
        for seed in range(600)
    ]
    model = QualityModel.fit(
        make_documents(spark, texts + EDGE_CASE_TEXTS), training_rows=400
    )
    clean_rows = [(1, generate_text(1001, 80), None)] * 2 + [
        (None, generate_text(1002, 30_000), "a")
    ]
    text_with_junk_suffix = generate_text(1003, 300) + "".join(
        junk(seed) for seed in range(0, 400, 4)
    )
    low_quality_texts = [
        *EDGE_CASE_TEXTS[:3],
        text_with_junk_suffix,
        *map(junk, range(1000, 1004)),
    ]
    documents_df = table(
        spark,
        clean_rows + [(2, text, "a") for text in low_quality_texts],
        DOCUMENTS_SCHEMA,
    )
    filtered_df = drop_low_quality(documents_df, model)
    assert filtered_df.schema == documents_df.schema
    assert Counter(row[:3] for row in filtered_df.collect()) == Counter(clean_rows)
    scored_rows = model.score(make_documents(spark, EDGE_CASE_TEXTS)).collect()
    assert all(0 <= row.quality_score <= 1 for row in scored_rows)


@pytest.mark.parametrize(
    ("texts", "kept"),
    [([], 0), ([None, " "], 0), ([generate_text(seed, 60) for seed in range(20)], 20)],
)
def test_filter_handles_empty_blank_and_single_class_corpora(spark, texts, kept):
    assert drop_low_quality(make_documents(spark, texts)).count() == kept


def test_classify_quality_job_meets_accuracy_threshold(spark, small_shop):
    keep_by_doc = dict(
        jobs.classify_quality(spark, small_shop).select("doc_id", "keep").collect()
    )
    assert len(keep_by_doc) == len(read_table_rows(small_shop, "documents"))
    labels = read_table_rows(small_shop, "labels")
    assert (
        np.mean([keep_by_doc[row["doc_id"]] == row["quality"] for row in labels])
        >= 0.97
    )
