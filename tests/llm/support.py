"""Helpers for building small test corpora. All text is synthetic."""

import random

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "version",
    "start",
    "stop",
    "seed",
    "spans",
    "label",
    "kept",
    "score",
    "words",
    "size",
    "count",
    "ids",
)


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text, num_edits, seed):
    """Return ``text`` with random words replaced or deleted."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], [f"x{rng.randrange(3)}"]])
    return " ".join(words)


def documents(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame from ``rows``, with extra columns to expose name collisions in the operators."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.selectExpr(
        "*", *(f"'clash' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text):
    return (text or "").encode().split()


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
