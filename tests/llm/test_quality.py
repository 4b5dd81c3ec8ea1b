"""Test the weakly supervised quality classifier against labels that are not used in training."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from mixprep.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLERS,
    RIDGE_PENALTY,
    fit_label_model,
    fit_quality_classifier,
)
from mixprep.llm.queries import document_quality, read_corpus
from mixprep.llm.text_profile import (
    CAPITAL,
    PUNCTUATION,
    SYMBOL,
    TextProfile,
    character_kinds,
)
from tests.llm.corpora import (
    create_documents_df,
    get_physical_plan,
    generate_text,
    create_malformed_documents_df,
    write_corpus,
)
from tests.support import rows_of, read_table_rows


def mix_hash(key):
    multiplier, modulus = 0x9E3779B97F4A7C15, 2**64
    mixed = (key + 1) * multiplier % modulus
    return (mixed ^ mixed >> 32) * multiplier % modulus


def reference_features(text, char_kinds):
    """Return word features hashed into ``2**18`` buckets and divided by word count, plus a bias of 1."""
    words = [word.decode() for word in text.encode().split()]
    bigrams = list(zip([None, *words], words))
    word_counts = Counter(words)
    bigram_counts = Counter(bigrams)
    features = Counter({2**18: 1})
    for prev_word, word in bigrams:
        word_hash = sum(mix_hash(i << 21 | ord(char)) for i, char in enumerate(word))
        shape = sum({char_kinds[ord(char)] for char in word})
        ending = ord(word[-1]) if char_kinds[ord(word[-1])] >= PUNCTUATION else 0
        count = word_counts[word]
        frequency_bin = (
            math.floor(math.log2(count / len(words))) if count > 2 else count
        )
        keys = (
            word_hash,
            ending << 8 | shape,
            frequency_bin,
            min(bigram_counts[prev_word, word], 8),
        )
        for family, key in enumerate(keys):
            features[mix_hash(key << 2 | family) >> 46] += 1 / len(words)
    return features


def reference_posteriors(votes):
    """Estimate each text's probability of being good with unvectorised expectation-maximisation."""
    posteriors = [0.5 ** row.count(BAD) for row in votes]
    for _ in range(200):
        odds = [(sum(posteriors) + 2) / (len(posteriors) - sum(posteriors) + 1)] * len(
            posteriors
        )
        for labeller_votes in zip(*votes):
            good_counts, bad_counts = Counter(), Counter()
            for vote, posterior in zip(labeller_votes, posteriors):
                good_counts[vote] += posterior
                bad_counts[vote] += 1 - posterior
            acc_on_good = (good_counts[GOOD] + 2) / (
                good_counts[GOOD] + good_counts[BAD] + 3
            )
            acc_on_bad = (bad_counts[BAD] + 2) / (
                bad_counts[GOOD] + bad_counts[BAD] + 3
            )
            likelihood_ratios = {
                ABSTAIN: 1,
                GOOD: acc_on_good / (1 - acc_on_bad),
                BAD: (1 - acc_on_good) / acc_on_bad,
            }
            odds = [
                text_odds * likelihood_ratios[vote]
                for text_odds, vote in zip(odds, labeller_votes)
            ]
        posteriors = [text_odds / (1 + text_odds) for text_odds in odds]
    return np.array(posteriors)


def reference_scores(features, targets):
    """Return logistic regression scores, solving for the margins with Newton's method on the Gram matrix."""
    feature_matrix = pd.DataFrame(features).fillna(0).to_numpy()
    kernel = feature_matrix @ feature_matrix.T / (RIDGE_PENALTY * len(targets))
    margins = np.zeros(len(targets))
    for _ in range(60):
        scores = 1 / (1 + np.exp(-margins))
        jacobian = np.eye(len(targets)) + kernel * scores * (1 - scores)
        margins -= np.linalg.solve(jacobian, margins + kernel @ (scores - targets)) / 2
    return scores


def test_scores_match_reference_label_model_and_scorer(spark, sample_dir, tmp_path):
    documents = read_table_rows(sample_dir, "documents")[:150]
    texts = list({row["text"] for row in documents if (row["text"] or "").strip()})
    profile = TextProfile(pa.array(texts), character_kinds())
    char_kinds = character_kinds().tolist()
    votes = np.column_stack(
        [labeller.votes(profile) for labeller in LABELLERS]
    ).tolist()
    scores = reference_scores(
        [reference_features(text, char_kinds) for text in texts],
        reference_posteriors(votes),
    )
    expected = {
        row["doc_id"]: dict(zip(texts, scores)).get(row["text"], 0) for row in documents
    }
    result_df = document_quality(
        spark, write_corpus(tmp_path, documents=documents)
    ).drop("kept")
    assert dict(result_df.collect()) == pytest.approx(expected, abs=1e-3)
    assert min(scores) < 0.1 and max(scores) > 0.9


@pytest.mark.parametrize("text", [None, "buy " * 30], ids=["null", "one junk text"])
def test_duplicate_texts_do_not_skew_classifier(spark, sample_dir, text):
    documents_df = read_corpus(spark, sample_dir).select("doc_id", "text")
    duplicates_df = spark.range(-1_000_000, 0).select("id", lit(text).cast("string"))
    expected_df = fit_quality_classifier(
        documents_df.union(duplicates_df.limit(1))
    ).classify(documents_df)
    filtered_df = corpus_pipeline.keep_good_quality(
        spark, documents_df.union(duplicates_df), sample_dir
    )
    kept_ids = {row.doc_id for row in filtered_df.select("doc_id").collect()}
    assert kept_ids == {row.doc_id for row in expected_df.where("kept").collect()}
    labels = read_table_rows(sample_dir, "labels")
    assert (
        np.mean([(row["doc_id"] in kept_ids) == row["quality"] for row in labels])
        >= 0.98
    )


def test_training_sample_ignores_blank_and_duplicate_rows(spark):
    rng = random.Random(7)
    texts = [generate_text(rng, 30) for _ in range(200)]
    padded_texts = texts * 3 + [None, "", " \n"] * 2_000 + texts[:1] * 5_000
    sampled_weights, padded_weights, full_weights = (
        fit_quality_classifier(
            create_documents_df(spark, corpus), max_training_texts=limit
        ).weights
        for corpus, limit in [(texts, 50), (padded_texts, 50), (texts, 200)]
    )
    assert np.allclose(padded_weights, sampled_weights)
    assert (
        0.25 < np.count_nonzero(sampled_weights) / np.count_nonzero(full_weights) < 0.5
    )


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng, num_texts = np.random.default_rng(1), 200_000
    acc_on_good = np.array([0.95, 0.9, 0.8, 0.99, 0.55])
    acc_on_bad = np.array([0.7, 0.9, 0.85, 0.4, 0.5])
    is_good = rng.random((num_texts, 1)) < 0.75
    is_correct = rng.random((num_texts, 5)) < np.where(is_good, acc_on_good, acc_on_bad)
    votes = np.where(
        rng.random((num_texts, 5)) < 0.3,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.75, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(acc_on_good, abs=0.015)
    assert model.accuracy_on_bad == pytest.approx(acc_on_bad, abs=0.015)


def test_text_profile_metrics():
    profile = TextProfile(
        pa.array([" a a\na a ", "", "AB!! | ça va"]), character_kinds()
    )
    assert profile.words.tolist() == [4, 0, 4]
    assert profile.character_share(CAPITAL | SYMBOL) == pytest.approx([0, 0, 3 / 9])
    assert profile.noisy_word_share().tolist() == [0, 0, 0.5]
    assert profile.letterless_word_share().tolist() == [0, 0, 0.25]
    assert profile.top_word_share().tolist() == [1, 0, 0.25]
    assert profile.stutter_share().tolist() == [0.75, 0, 0]
    assert profile.repeated_pair_share().tolist() == [0.5, 0, 0]
    assert profile.monotony().tolist() == [2, 0, 0.5]


def test_scores_all_documents_and_rejects_blank_texts(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }
    rows = rows_of(document_quality(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert 0 <= row["quality_score"] <= 1 and row["kept"] == (
            row["quality_score"] >= 0.5
        )
        assert (texts[row["doc_id"]] or "").strip() or row["quality_score"] == 0


def test_predictions_agree_with_manual_labels(spark, sample_dir):
    kept_by_id = {
        row.doc_id: row.kept for row in document_quality(spark, sample_dir).collect()
    }
    labels = read_table_rows(sample_dir, "labels")
    bad_kept, good_kept = (
        [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == q]
        for q in (0, 1)
    )
    assert np.mean(good_kept) >= 0.99 and np.mean(bad_kept) <= 0.05


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(2)
    documents_df = create_documents_df(
        spark, [generate_text(rng, rng.choice([1, 8, 60, 900])) for _ in range(200)]
    )
    result_df = fit_quality_classifier(documents_df, max_training_texts=100).classify(
        documents_df
    )
    assert all(row.kept for row in result_df.collect())
    assert "Exchange" not in get_physical_plan(result_df)


def test_scores_all_malformed_rows(spark):
    documents_df = create_malformed_documents_df(spark)
    actual = (
        fit_quality_classifier(documents_df)
        .classify(documents_df)
        .select("kept")
        .collect()
    )
    assert sorted(kept for (kept,) in actual) == [False] + [True] * 5
