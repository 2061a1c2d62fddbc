import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from quayside.llm.segmentation import decode, encode, nth_best
from quayside.llm.vocabulary import DEFAULT_MODEL, SCORE_UNITS, load_vocabulary
from tests.llm.support import documents, generate_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces ",
    "tab\tand\nbreak\r\n",
    "▁ mark",
    "<s></s><unk><0x41>",
    "\0",
]
EDGE_CASE_TEXTS += [
    "😀𝔘 é é ﬁ",
    "!!!!!!! !!!!!!!",
    "汉字" * 80,
    "a" * 300,
    " " * 200,
    "the the the the the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def compute_n_best_scores(vocabulary, text, n_best):
    """Compute the n-best segmentation scores by tracking the top scores at each text position, ignoring word boundaries."""
    text = f" {text}" if text else ""
    best_scores = [[0]]
    for stop in range(1, len(text) + 1):
        scores = []
        for start in range(max(stop - 16, 0), stop):
            token_id = vocabulary.pieces.get(text[start:stop])
            if token_id is not None or start == stop - 1:
                token_score = (
                    vocabulary.unknown_score
                    if token_id is None
                    else vocabulary.scores[token_id]
                )
                scores += [
                    prefix_score + token_score for prefix_score in best_scores[start]
                ]
        best_scores.append(sorted(scores, reverse=True)[:n_best])
    return [score / SCORE_UNITS for score in best_scores[-1]]


def score_token_ids(vocabulary, ids):
    byte_values = {
        token_id: value for value, token_id in enumerate(vocabulary.byte_ids.tolist())
    }
    unknown_chars = bytes(
        byte_values[token_id] for token_id in ids if token_id in byte_values
    ).decode()
    known_score = sum(
        vocabulary.scores[token_id] for token_id in ids if token_id not in byte_values
    )
    return (known_score + len(unknown_chars) * vocabulary.unknown_score) / SCORE_UNITS


@pytest.mark.parametrize("n_best", [1, 4, 12])
def test_n_best_segmentations_are_optimal_distinct_and_lossless(
    spark, vocabulary, n_best
):
    rng = random.Random(1)
    syllables = ["the", "in", "ter", "na", "tion", "al", "é", " ", " ", ".", "\n", "A"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(syllables, k=rng.randrange(80))) for _ in range(60)
    ]
    encoded_df = encode(documents(spark, list(enumerate(texts))), vocabulary, n_best)
    ranked_df = encoded_df.withColumn(
        "ranked", F.array_compact(F.array(*map(nth_best, range(1, n_best + 2))))
    )
    model = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    rows = ranked_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, scores = texts[row.doc_id] or "", [
            row.score,
            *(alternative.score for alternative in row.alternatives),
        ]
        assert (
            scores
            == compute_n_best_scores(vocabulary, text, n_best)
            == [score_token_ids(vocabulary, ids) for ids in row.ranked]
        )
        assert len(set(map(tuple, row.ranked))) == len(scores)
        assert row.round_trip and all(
            model.decode(ids) == text for ids in row.ranked if ids
        )


def test_long_and_duplicate_rows_round_trip(spark, vocabulary):
    rows = [
        (1, generate_text(1, 200_000)),
        (2, "ab" * 50_000),
        (None, "same text"),
        (3, "same text"),
        (3, "same text"),
    ]
    result = (
        encode(documents(spark, rows), vocabulary)
        .withColumn("text", decode("ids", vocabulary))
        .collect()
    )
    assert sorted(row.text for row in result) == sorted(text for _, text in rows)
    assert len({str(row[1:]) for row in result if row.text == "same text"}) == 1


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.pieces[" word"]
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    rows = [
        (None,),
        ([],),
        ([1, word_id, word_id, 2],),
        ([None, -1, 10**6, lead_byte_id],),
    ]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        decode("ids", vocabulary)
    )
    assert [text for (text,) in decoded_df.collect()] == ["", "", "word word", "�" * 4]


def test_empty_table(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).isEmpty()
