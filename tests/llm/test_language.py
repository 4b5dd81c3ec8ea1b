"""Test language identification: Kneser-Ney smoothing, held-out accuracy and rejection."""

import math
import random
import unicodedata
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from mixprep.llm.kneser_ney import (
    ALPHABET_SIZE,
    estimate_models,
    compute_ngram_probabilities,
)
from mixprep.llm.language import (
    NgramExtractor,
    fit_language_identifier,
    split_training_sample,
)
from mixprep.llm.queries import document_languages
from tests.llm.corpora import (
    create_documents_df,
    get_physical_plan,
    generate_text,
    create_malformed_documents_df,
    write_corpus,
)
from tests.support import rows_of, read_table_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def reference_kneser_ney(counts):
    """Return a function mapping an n-gram to the conditional probability of its last character."""
    if "" in counts:
        return lambda gram: 1 / ALPHABET_SIZE
    lower_order = reference_kneser_ney(Counter(ngram[1:] for ngram in counts))
    counts_by_context = defaultdict(list)
    for ngram, n in counts.items():
        counts_by_context[ngram[:-1]].append(n)
    n1, n2 = (1 + list(counts.values()).count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)

    @cache
    def probability(gram):
        if not (context_counts := counts_by_context[gram[:-1]]):
            return lower_order(gram[1:])
        discounted_count = max(counts[gram] - discount, 0)
        return (
            discounted_count + discount * len(context_counts) * lower_order(gram[1:])
        ) / sum(context_counts)

    return probability


def reference_ngrams(text):
    if not any(map(str.isalpha, text or "")):
        return []
    letters = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text
    )
    padded = "   " + " ".join("".join(letters).split()) + " "
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def is_held_out_by_text_hash(text):
    return int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True) % 10 == 0


def trigram_model(spark):
    text = generate_text(random.Random(1), 150)
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    counts_df = spark.createDataFrame(
        [("aa", *item) for item in counts.items()], ["lang", "gram", "n"]
    )
    return counts, estimate_models(counts_df, 3)["aa"]


def to_code_points(grams):
    return np.array([[ord(char) for char in gram] for gram in grams], np.uint32)


def test_probabilities_match_reference_kneser_ney(spark):
    counts, model = trigram_model(spark)
    grams = [*counts, "kaq", "qka", "qqa", "qqq", "aaa"]
    expected = list(map(reference_kneser_ney(counts), grams))
    assert compute_ngram_probabilities([model], to_code_points(grams))[
        0
    ] == pytest.approx(expected, rel=1e-9)


def test_probabilities_sum_to_one(spark):
    grams = np.repeat(to_code_points(["ka "]), ALPHABET_SIZE, axis=0)
    grams[:, 2] = np.arange(ALPHABET_SIZE)
    assert compute_ngram_probabilities(
        [trigram_model(spark)[1]], grams
    ).sum() == pytest.approx(1)


def test_large_alphabet_model_retains_all_training_ngrams(spark):
    rng = random.Random(4)
    alphabet = [chr(0x4E00 + i) for i in range(3_000)]
    texts = ["".join(rng.choices(alphabet, k=5_000)) for _ in range(200)]
    training_df = spark.createDataFrame(
        [(text, "zz") for text in texts], ["text", "lang"]
    )
    (model,) = fit_language_identifier(training_df).models.values()
    grams = {
        gram
        for text in texts
        if not is_held_out_by_text_hash(text)
        for gram in reference_ngrams(text)
    }
    expected = [len({gram[-order:] for gram in grams}) for order in (1, 2, 3, 4)]
    assert [len(level.hashes) for level in model.weights] == expected and sum(
        expected
    ) > 2_500_000


def test_training_sample_is_bounded_untruncated_and_stratified_by_language(spark):
    rng = random.Random(5)
    rows = [(generate_text(rng, 40), "common") for _ in range(3_000)] + [
        (generate_text(rng, 2_500), "common")
    ] * 9
    rows += [(generate_text(rng, 40), "rare") for _ in range(20)] + [
        (generate_text(rng, 9_000), "one long text")
    ]
    rows += [(str(number), "rare") for number in range(5_000)] + rows[:1] * 5_000
    held_out_text = next(
        text
        for text in (generate_text(rng, 5) for _ in range(999))
        if is_held_out_by_text_hash(text)
    )
    rows += [
        (held_out_text, "one text, set aside"),
        (None, "no text"),
        ("no label", None),
    ]
    splits = split_training_sample(
        spark.createDataFrame(rows, ["text", "lang"]), max_bytes=80_000
    )
    sample, held_out = ([(row.text, row.lang) for row in df.collect()] for df in splits)

    assert len(set(sample)) == len(sample) and set(sample) <= set(rows) - set(held_out)
    assert (
        18_000 < sum(len(text) for text, lang in sample if lang == "common") <= 20_000
    )
    rare = {row for row in rows if row[1] == "rare" and row[0][0].isalpha()}
    assert (
        rare - set(sample)
        == {row for row in rare if is_held_out_by_text_hash(row[0])}
        == rare & set(held_out)
    )
    assert sorted(lang for _, lang in sample if "one" in lang) == [
        "one long text",
        rows[-3][1],
    ]


def test_cross_entropies_match_reference_models(spark, odd_corpus_dir):
    documents = read_table_rows(odd_corpus_dir, "documents")
    counts = defaultdict(Counter)
    for lang, text in {
        (d["lang"], d["text"]) for d in documents if not is_held_out(d["doc_id"])
    }:
        if lang and reference_ngrams(text) and not is_held_out_by_text_hash(text):
            counts[lang].update(reference_ngrams(text))
    models = {
        lang: reference_kneser_ney(lang_counts) for lang, lang_counts in counts.items()
    }
    actual = {
        row.doc_id: row for row in document_languages(spark, odd_corpus_dir).collect()
    }
    for document in documents:
        row, grams = actual[document["doc_id"]], reference_ngrams(document["text"])
        entropies = [
            (-sum(math.log2(model(gram)) for gram in grams) / len(grams), lang)
            for lang, model in models.items()
            if grams
        ]
        bits, lang = min(entropies, default=(None, "und"))
        assert (row.bits_per_char, row.lang_pred) == (
            bits and pytest.approx(bits, 1e-9),
            lang,
        )


@pytest.mark.parametrize("at_once", [1, 3, 100])
def test_ngrams_cross_window_boundaries_but_not_text_boundaries(at_once):
    ngrams_by_text = [[], [], [], []]
    texts = pa.array([" Ab, 1 É", "", "7!", "c"])
    for grams, indices, offsets in NgramExtractor().ngrams(texts, 3, at_once):
        assert len(indices) <= at_once
        for text_ngrams, chunk in zip(
            ngrams_by_text, np.split(grams[indices], offsets[1:-1])
        ):
            text_ngrams.extend("".join(map(chr, gram)) for gram in chunk)
    assert ngrams_by_text == [
        ["  a", " ab", "ab ", "b é", " é "],
        [],
        [],
        ["  c", " c "],
    ]


def test_identifies_language_of_held_out_documents(spark, corpus_dir):
    documents = {row["doc_id"]: row for row in read_table_rows(corpus_dir, "documents")}
    training_langs = {
        row["lang"] for row in documents.values() if not is_held_out(row["doc_id"])
    }
    rows = rows_of(document_languages(spark, corpus_dir))
    is_correct = []
    assert sorted(row["doc_id"] for row in rows) == sorted(documents)
    for row in rows:
        document = documents[row["doc_id"]]
        assert row["held_out"] == is_held_out(row["doc_id"]) and 0 <= row["score"] <= 1
        if not any(map(str.isalpha, document["text"] or "")):
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
            continue
        assert row["lang_pred"] in training_langs - {None}
        if row["held_out"] and document["lang"]:
            is_correct.append(row["lang_pred"] == document["lang"])
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_excludes_held_out_documents_from_training(spark, tmp_path):
    rng = random.Random(2)
    langs = [
        "cc" if is_held_out(doc_id) else ["aa", "bb"][doc_id % 2]
        for doc_id in range(60)
    ]
    rows = [
        dict(doc_id=i, text=generate_text(rng, 50, lang), lang=lang)
        for i, lang in enumerate(langs)
    ]
    actual = document_languages(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert {row.lang_pred for row in actual} == {"aa", "bb"}


def test_rejects_only_unknown_languages_and_gibberish(spark):
    rng = random.Random(3)
    training_rows = [
        (generate_text(rng, rng.randint(5, 200), lang), lang)
        for lang in ["aa", "bb"] * 150
    ]
    identifier = fit_language_identifier(
        spark.createDataFrame(training_rows, ["text", "lang"])
    )
    known_texts = [
        generate_text(rng, rng.randint(5, 200), lang) for lang in ["aa", "bb"] * 50
    ]
    # Synthetic noise generated for this test.
    unknown_texts = [
        generate_text(rng, 30, "cc"),
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz  ", k=300)),
    ]
    result_df = identifier.identify(
        create_documents_df(spark, known_texts + unknown_texts)
    )
    assert [row.rejected for row in sorted(result_df.collect())] == [False] * 100 + [
        True
    ] * 2
    assert "Exchange" not in get_physical_plan(result_df)


def test_breaks_ties_alphabetically_and_splits_confidence(spark):
    training_df = spark.createDataFrame(
        [("same words", lang) for lang in "cab"], ["text", "lang"]
    )
    row = fit_language_identifier(training_df).identify(training_df).first()
    assert (row.lang_pred, row.score, row.rejected) == ("a", pytest.approx(1 / 3), True)


def test_preserves_malformed_rows_and_predicts_und_without_training_data(spark):
    documents_df = create_malformed_documents_df(spark)
    for training_df, num_identified in [(documents_df, 5), (documents_df.limit(0), 0)]:
        actual = (
            fit_language_identifier(training_df)
            .identify(documents_df)
            .select("lang_pred")
            .collect()
        )
        assert sorted(lang for (lang,) in actual) == ["aa"] * num_identified + [
            "und"
        ] * (6 - num_identified)
