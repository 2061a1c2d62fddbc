import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside import runtime
from quayside.llm.quality import (
    fit_quality_model,
    fit_isotonic_regression,
    score_quality,
    compute_text_statistics,
)
from quayside.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    jensen_shannon_distance,
    build_language_references,
)
from tests.llm.support import documents, sort_rows, generate_text, split_words
from tests.support import NO_BROADCAST_CONF, count_shuffled_rows

LABELS_SCHEMA = "doc_id long, quality int"
DOCS_WITH_LANGUAGE_SCHEMA = "doc_id long, text string, lang string"
STOP_WORDS_BY_LANGUAGE = {
    "en": "the of and to a in".split(),
    "de": "der die und das zu mit".split(),
}


def generate_sentences(seed, lang="en", words=200):
    rng = random.Random(seed)
    rare_words = (
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 9)))
        for _ in range(words)
    )
    punctuated_words = (word + "." * (i % 9 == 0) for i, word in enumerate(rare_words))
    return " ".join(
        rng.choice(STOP_WORDS_BY_LANGUAGE[lang]) if rng.random() < 0.4 else word
        for word in punctuated_words
    )


def generate_corrupted_text(seed):
    """Generate text corrupted by inserted symbols, uppercasing or repetition, depending on the seed."""
    words = generate_sentences(seed).split()
    return ["### ".join(words), " ".join(words).upper(), " ".join(words[:4] * 50)][
        seed % 3
    ]


def test_classifier_detects_unseen_corrupted_text_and_scores_edge_case_rows(spark):
    rows = [
        (
            doc_id,
            (
                generate_sentences(doc_id)
                if doc_id % 4
                else generate_corrupted_text(doc_id)
            ),
        )
        for doc_id in range(400)
    ]
    edge_cases = [
        (500, None),
        (501, ""),
        (None, generate_sentences(1)),
        (502, generate_sentences(2, words=200_000)),
        rows[1],
        (503, "😀"),
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (999, 0),
    ]
    result = score_quality(
        documents(spark, rows + edge_cases), documents(spark, labels, LABELS_SCHEMA)
    ).collect()
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(rows + edge_cases)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    assert all(
        (scores[doc_id] >= 0.3) == (doc_id % 4 > 0) for doc_id in range(200, 400)
    )
    assert scores[500] == pytest.approx(scores[501]) and scores[None] == pytest.approx(
        scores[1]
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_classifier_returns_constant_score_with_fewer_than_two_classes(
    spark, labels, score
):
    docs_df = documents(
        spark, [(1, generate_sentences(1)), (2, generate_corrupted_text(2)), (3, None)]
    )
    assert {
        row.score
        for row in score_quality(
            docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
        ).collect()
    } == {score}


def test_distributed_fit_matches_local_ridge_regression(spark):
    docs_df = documents(
        spark,
        [
            (
                doc_id,
                (
                    generate_sentences(doc_id)
                    if doc_id % 2
                    else generate_corrupted_text(doc_id)
                ),
            )
            for doc_id in range(90)
        ],
    )
    training_df = (
        compute_text_statistics(docs_df)
        .withColumn("label", (F.col("doc_id") % 2).cast("double"))
        .repartition(5)
    )
    model = fit_quality_model(training_df, n_features=32, penalty=0.5)
    table = training_df.toArrow()
    [(_, features)] = model.features.blocks(table["statistics"].combine_chunks())
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(33), features.T @ table["label"].to_numpy()
    )
    assert model.weights == pytest.approx(expected)


def test_isotonic_regression_pools_adjacent_violators():
    knots, values = fit_isotonic_regression(
        np.arange(5.0), np.array([0, 1, 0, 0.5, 1]), np.array([1, 1, 3, 2, 1])
    )
    assert (knots.tolist(), values.tolist()) == ([0, 1.75, 3, 4], [0, 0.25, 0.5, 1])


def compute_expected_quality_metrics(text):
    words = [word.decode() for word in split_words(text)]
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_rules_compute_exact_metrics_and_reject_outliers_per_language(spark):
    clean_rows = [
        (doc_id, generate_sentences(doc_id, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 20)
    ]
    edge_cases = [
        (50, None, "en"),
        (51, "", None),
        (None, " \t", "de"),
        (52, "a a a a", "en"),
        clean_rows[0],
        (53, "a b", "en"),
    ]
    edge_cases += [
        (54, "x\n \n \nx\nx\r\ny 😀 <#>\n\nx", "en"),
        (55, generate_text(1, 150_000, 60), "xx"),
    ]
    edge_cases += [
        (56, generate_sentences(3, words=49), "en"),
        (57, generate_sentences(3, words=50), "en"),
        (58, generate_corrupted_text(0), None),
    ]
    outliers = [
        (60, generate_corrupted_text(0), "en"),
        (61, generate_corrupted_text(1), "en"),
        (62, generate_sentences(4, "de"), "en"),
    ]
    result = apply_quality_rules(
        documents(spark, clean_rows + edge_cases + outliers, DOCS_WITH_LANGUAGE_SCHEMA)
    ).collect()
    expected = [
        (doc_id, *compute_expected_quality_metrics(text))
        for doc_id, text, _ in clean_rows + edge_cases + outliers
    ]
    assert sort_rows(row[:7] for row in result) == sort_rows(expected)
    assert {row.doc_id for row in result if row.kept} == {*range(40), 57}
    assert {row.doc_id for row in result if not row.kept and not row.base_failed} == {
        58,
        60,
        61,
        62,
    }


def test_references_hold_per_language_distributions(spark, no_broadcasts):
    rows = [
        (doc_id, generate_sentences(doc_id, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 10)
    ]
    references_df = build_language_references(
        documents(spark, rows, DOCS_WITH_LANGUAGE_SCHEMA)
    )
    for row in references_df.collect():
        assert set(row.common_words[:6]) == set(STOP_WORDS_BY_LANGUAGE[row.lang])
        assert (sum(row.word_shares), sum(row.character_shares)) == pytest.approx(
            (1, 1), abs=1e-5
        )
    unseen_df = documents(
        spark,
        [(1, generate_sentences(99), "en"), (2, generate_sentences(99), "de")],
        DOCS_WITH_LANGUAGE_SCHEMA,
    )
    assert {
        row.doc_id
        for row in apply_quality_rules(unseen_df, references=references_df).collect()
        if row.kept
    } == {1}


def test_common_words_have_no_length_limit(spark):
    # Synthetic language whose most frequent words are 7 to 300 letters long.
    long_stop_words = dict(
        zip(
            STOP_WORDS_BY_LANGUAGE["en"],
            [
                "kuitenk",
                "jälkeenpäin",
                "esimerkiksi",
                "ainoastaan",
                "toisaalta",
                "yz" * 150,
            ],
        )
    )
    base_texts = [generate_sentences(seed, words=200 + seed) for seed in range(20)]
    texts = [
        " ".join(long_stop_words.get(word, word) for word in text.split())
        for text in base_texts
    ] + [generate_sentences(20)]
    docs_df = documents(
        spark,
        [(doc_id, text, "xx") for doc_id, text in enumerate(texts)],
        DOCS_WITH_LANGUAGE_SCHEMA,
    )
    frequencies = Counter()
    for words in map(str.split, texts):
        frequencies.update(
            {
                word: n / len(words) / len(texts)
                for word, n in Counter(words).items()
                if word.isalpha()
            }
        )
    expected = sorted(frequencies, key=lambda word: (-frequencies[word], word))[:16]

    [reference] = build_language_references(docs_df).collect()
    assert reference.common_words == expected and set(expected[:6]) == set(
        long_stop_words.values()
    )
    assert reference.word_shares[:-1] == pytest.approx(
        [frequencies[word] for word in expected], abs=1e-5
    )
    assert {
        row.doc_id for row in apply_quality_rules(docs_df).collect() if row.kept
    } == set(range(20))


@pytest.mark.parametrize("suffix", ["", "kaankin"], ids=["short", "long"])
def test_rare_words_are_not_shuffled(spark, monkeypatch, suffix):
    # Synthetic language with 20 frequent words (some with the suffix) and 60,000 words that occur once.
    rng = random.Random(0)
    frequent_words = [
        letter + suffix * (i < 4) for i, letter in enumerate("abcdefghijklmnopqrst")
    ]
    rare_words_per_doc = (
        ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(2000)]
        for _ in range(30)
    )
    rows = [
        (doc_id, " ".join(words + frequent_words * 30), "xx")
        for doc_id, words in enumerate(rare_words_per_doc)
    ]
    original_copy_into = runtime._copy_into
    shuffled_row_counts = []

    def copy_into_spy(directory, df, session):
        shuffled_row_counts.append(count_shuffled_rows(df.select("*")))
        return original_copy_into(directory, df, session)

    monkeypatch.setattr(runtime, "_copy_into", copy_into_spy)
    [reference] = build_language_references(
        documents(spark, rows, DOCS_WITH_LANGUAGE_SCHEMA)
    ).collect()
    assert reference.common_words == frequent_words[:16]
    assert 0 < sum(shuffled_row_counts) < 10_000


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_common_words_with_ties_and_edge_case_rows(spark, settings):
    # Synthetic cases: a long word tied with a short one, too few short words, no short words, and no letters.
    texts = {
        "tie": "b b zz aaaaaa",
        "few": "a a longer",
        None: "longest longer longer",
        "digits": "1 22 333333",
    }
    rows = [(1, text, lang) for lang, text in texts.items()] * 2 + [
        (None, None, "tie"),
        (2, "", None),
        (3, " ", "x"),
    ]
    rules = QualityRules(
        common_words=2, min_reference_documents=1, min_reference_chars=1
    )
    with runtime.session_settings(spark, settings):
        references = build_language_references(
            documents(spark, rows, DOCS_WITH_LANGUAGE_SCHEMA), rules
        ).collect()
    expected_frequencies = pytest.approx([2 / 3, 1 / 3, 0], abs=1e-6)
    assert {row.lang: (row.common_words, row.word_shares) for row in references} == {
        "tie": (["b", "aaaaaa"], [0.5, 0.25, 0.25]),
        "few": (["a", "longer"], expected_frequencies),
        "": (["longer", "longest"], expected_frequencies),
        "digits": (None, None),
        "x": (None, None),
    }


def test_rare_and_unseen_languages_fall_back_to_corpus_reference(spark, no_broadcasts):
    clean_df = documents(
        spark,
        [(doc_id, generate_sentences(doc_id), "en") for doc_id in range(12)],
        DOCS_WITH_LANGUAGE_SCHEMA,
    )
    rows = [
        (20, generate_sentences(1, "de"), "de"),
        (21, generate_corrupted_text(0), "de"),
        (22, generate_corrupted_text(1), None),
        (23, generate_sentences(2), None),
    ]
    rare_lang_df = documents(spark, rows, DOCS_WITH_LANGUAGE_SCHEMA)
    references_df = build_language_references(clean_df)
    for evaluated_df in (
        apply_quality_rules(clean_df.union(rare_lang_df)),
        apply_quality_rules(rare_lang_df, references=references_df),
    ):
        result = [row for row in evaluated_df.collect() if row.doc_id >= 20]
        assert {row.doc_id for row in result if row.kept} == {20, 23}
        assert not any(
            row.base_failed or row.character_distance is None for row in result
        )


@pytest.mark.parametrize("letters", [3, 10], ids=["short", "long"])
def test_rejects_corrupted_text_when_no_language_has_a_reference(spark, letters):
    # Synthetic texts, one of which is deliberately corrupted by uppercasing.
    texts = [
        " ".join(word[:letters] for word in generate_sentences(seed, words=70).split())
        for seed in range(4)
    ]
    rows = [
        (doc_id, text if doc_id else text.upper(), "en")
        for doc_id, text in enumerate(texts)
    ]
    result = apply_quality_rules(
        documents(spark, rows, DOCS_WITH_LANGUAGE_SCHEMA)
    ).collect()
    assert {row.doc_id for row in result if row.kept} == {1, 2, 3} and not any(
        row.base_failed for row in result
    )


def test_jensen_shannon_distance(spark):
    pairs = [
        ([2.0, 2.0], [0.5, 0.5]),
        ([3.0, 0.0], [0.0, 1.0]),
        ([4.0, 0.0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(
            jensen_shannon_distance(F.lit(counts), F.lit(frequencies))
            for counts, frequencies in pairs
        )
    )
    assert distances_df.first() == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)))
    )


def test_empty_tables(spark):
    assert apply_quality_rules(
        documents(spark, [], DOCS_WITH_LANGUAGE_SCHEMA)
    ).isEmpty()
    assert score_quality(
        documents(spark, []), documents(spark, [], LABELS_SCHEMA)
    ).isEmpty()
