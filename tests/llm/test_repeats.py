import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm.batches import raw_values
from quayside.llm.copied_passages import find_copied_passages, remove_copied_passages
from quayside.llm.corpus import select_keyed_texts
from quayside.llm.fragments import find_shared_fragments
from quayside.llm.repeated_bytes import remove_repeated_bytes, find_repeat_groups
from quayside.llm.suffix_arrays import iter_lcp_intervals
from quayside.llm.winnowing import Winnowing
from tests.llm.support import (
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    split_words,
)


def remove_repeated_bytes_reference(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    texts_with_id = [data for doc_id, data in texts if doc_id is not None]
    counts = Counter(
        data[start : start + min_length]
        for data in texts_with_id
        for start in range(len(data) - min_length + 1)
    )
    for doc_id, data in texts:
        spans = []
        for start in range(len(data) - min_length + 1):
            if doc_id is not None and counts[data[start : start + min_length]] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + min_length))
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        yield doc_id, len(data), spans, b"".join(
            data[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )


def remove_copied_words_reference(rows, min_words):
    texts = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_doc_id_by_ngram = {}
    for doc_id, words in sorted(doc for doc in texts if doc[0] is not None):
        for start in range(len(words) - min_words + 1):
            min_doc_id_by_ngram.setdefault(
                b" ".join(words[start : start + min_words]), doc_id
            )
    for doc_id, words in texts:
        removed_indices = set()
        for start in range(len(words) - min_words + 1):
            if (
                doc_id is not None
                and min_doc_id_by_ngram[b" ".join(words[start : start + min_words])]
                < doc_id
            ):
                removed_indices.update(range(start, start + min_words))
        retained_bytes = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), retained_bytes.decode()


def find_maximal_repeats_reference(rows, min_length):
    """Find maximal repeats by extending each repeated window byte by byte while all its occurrences match."""
    window_index = defaultdict(list)
    for doc_id, data in (
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ):
        for start in range(len(data) - min_length + 1):
            window_index[data[start : start + min_length]].append((doc_id, start, data))

    def all_match_at(occurrences, offset):
        byte_values = {
            data[start + offset] if 0 <= start + offset < len(data) else None
            for _, start, data in occurrences
        }
        return len(byte_values) == 1 and None not in byte_values

    groups = set()
    for occurrences in (
        occurrences for occurrences in window_index.values() if len(occurrences) > 1
    ):
        (_, start, data), left_extent, right_extent = occurrences[0], 0, min_length
        if all_match_at(occurrences, -1) and len(
            window_index[data[start - 1 : start - 1 + min_length]]
        ) == len(occurrences):
            continue
        while all_match_at(occurrences, -left_extent - 1):
            left_extent += 1
        while all_match_at(occurrences, right_extent):
            right_extent += 1
        groups.add(
            (
                left_extent + right_extent,
                len(occurrences),
                *sorted(
                    (doc_id, start - left_extent) for doc_id, start, _ in occurrences
                ),
            )
        )
    return sorted(groups)


def collect_repeat_groups(spark, rows, min_length, **options):
    groups = defaultdict(list)
    for row in find_repeat_groups(
        documents(spark, rows), min_length, **options
    ).collect():
        groups[row.group_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    return sorted(
        (length, count, *sorted(occurrences))
        for (_, length, count), occurrences in groups.items()
    )


def assert_byte_dedup_matches_reference(spark, rows, min_length, **options):
    result = remove_repeated_bytes(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        remove_repeated_bytes_reference(rows, min_length)
    )
    return result


def assert_word_dedup_matches_reference(spark, rows, min_words, **options):
    result = remove_copied_passages(
        documents(spark, rows), min_words, **options
    ).collect()
    assert sort_rows(result) == sort_rows(
        remove_copied_words_reference(rows, min_words)
    )


def make_edge_case_rows():
    passage = generate_text(1, 50)
    base_text = generate_text(2, 400)
    long_text = generate_text(3, 120_000)
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "short"),
            (5, "short"),
            (None, base_text),
            (6, "a" * 3000),
            (7, "ab " * 900),
        ],
        *[
            (10, f"{generate_text(4, 30)} {passage}"),
            (-11, passage.replace(" ", "\t\n")),
            (12, f"{passage} {generate_text(5, 9)}"),
        ],
        *[
            (13, passage.rpartition(" ")[0]),
            (14, passage[:199]),
            (15, passage[:200]),
            (16, passage.upper()),
        ],
        *[(20 + i, apply_random_edits(base_text, i, i)) for i in range(8)],
        *[
            (30, generate_text(6, 80)),
            (30, generate_text(6, 80)),
            (31, generate_text(7, 80)),
            (31, f"{generate_text(8, 9)} {generate_text(6, 70)}"),
        ],
        *[
            (40, long_text),
            (41, long_text[300_000:600_000]),
            (42, f"{generate_text(9, 60)} and {generate_text(9, 60)}"),
        ],
        *[(50, f"é{generate_text(10, 60)}é"), (51, f"©{generate_text(10, 60)}è")],
    ]


def make_seed_collision_rows(random_seed):
    """Generate texts from a two-letter alphabet so that almost every winnowing seed is shared by many distinct fragments."""
    rng = random.Random(random_seed)
    return [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in rng.sample(range(999), 120)
    ]


def test_byte_dedup_handles_edge_case_rows(spark):
    texts = {
        row.doc_id: row.text
        for row in assert_byte_dedup_matches_reference(
            spark, make_edge_case_rows(), 200
        )
    }
    assert (texts[50], texts[51], texts[42]) == ("", "", " and ")


def test_word_dedup_handles_edge_case_rows(spark):
    assert_word_dedup_matches_reference(spark, make_edge_case_rows(), 50)


@pytest.mark.parametrize("bucket_size", [2048, 3])
def test_dedup_handles_seed_collisions_across_bucket_sizes(
    spark, no_broadcasts, bucket_size
):
    assert_byte_dedup_matches_reference(
        spark, make_seed_collision_rows(1), 27, bucket_size=bucket_size
    )
    assert_word_dedup_matches_reference(
        spark, make_seed_collision_rows(2), 14, bucket_size=bucket_size
    )


def test_empty_table(spark):
    assert_byte_dedup_matches_reference(spark, [], 200)
    assert_word_dedup_matches_reference(spark, [], 50)
    assert collect_repeat_groups(spark, [], 200) == []


def test_bucket_size_is_bounded_when_all_documents_share_a_passage(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {generate_text(-1, 60)} {generate_text(-2 - doc_id, 40)}",
        )
        for doc_id in range(2, 200)
    ]
    texts_df = select_keyed_texts(documents(spark, rows))
    fragments = find_shared_fragments(
        texts_df, Winnowing(raw_values, 1, 200, 80), F.count("*") > 1, bucket_size=10
    )
    assert (
        max(size for _, size in fragments.distinct.groupBy("seed").count().collect())
        <= 10
    )


def test_duplicate_documents_add_occurrences_but_no_distinct_fragments(spark):
    texts_df = select_keyed_texts(
        documents(spark, [(i // 2, generate_text(1, 300)) for i in range(100)])
    )
    distinct_df, occurrences_df = find_shared_fragments(
        texts_df, Winnowing(raw_values, 1, 200, 80), F.count("*") > 1, bucket_size=10
    )
    assert occurrences_df.count() == 100 * distinct_df.count() > 0


def test_repeat_groups_are_maximal_and_list_every_occurrence(spark):
    inner = generate_text(1, 200)
    other = generate_text(3, 70)
    outer = f"{generate_text(4, 50)}-{inner}+{generate_text(2, 100)}"
    rows = [(1, f"A{outer}B"), (2, f"CC{outer}D"), (3, f"{inner}E{other}F{other}")]
    inner_offset = outer.index(inner)
    assert collect_repeat_groups(spark, rows, 200) == [
        (len(other), 2, (3, len(inner) + 1), (3, len(inner) + len(other) + 2)),
        (len(inner), 3, (1, inner_offset + 1), (2, inner_offset + 2), (3, 0)),
        (len(outer), 2, (1, 1), (2, 2)),
    ]


def test_repeat_groups_handle_edge_case_rows(spark):
    assert collect_repeat_groups(
        spark, make_edge_case_rows(), 200
    ) == find_maximal_repeats_reference(make_edge_case_rows(), 200)


@pytest.mark.parametrize("bucket_size", [2048, 3])
def test_repeat_groups_handle_seed_collisions_across_bucket_sizes(
    spark, no_broadcasts, bucket_size
):
    rows = make_seed_collision_rows(3)
    assert collect_repeat_groups(
        spark, rows, 21, bucket_size=bucket_size
    ) == find_maximal_repeats_reference(rows, 21)


def test_copied_passages_are_maximal_and_identify_source_document(spark):
    passage = generate_text(1, 300)
    rows = [(7, f"a b {passage} c"), (8, f"d {passage}"), (9, f"{passage} e f")]
    passages_df = find_copied_passages(documents(spark, rows)).drop("version")
    assert sort_rows(passages_df.collect()) == [(8, 1, 301, 7, 2), (9, 0, 300, 7, 2)]


@given(
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=4),
    st.integers(1, 12),
    st.integers(0, 9),
)
def test_each_window_maps_to_one_fragment_and_equal_windows_share_an_anchor(
    texts, seed_length, extra_length
):
    window_size = seed_length + extra_length
    anchors_by_window = defaultdict(set)
    covered_windows = []
    digest_fragment_pairs = set()
    for row, key, digest, start, seed_offset, length in zip(
        *Winnowing(raw_values, 1, window_size, seed_length).anchors(pa.array(texts))
    ):
        digest_fragment_pairs.add(
            (digest, (seed_offset, texts[row][start : start + length]))
        )
        for offset in range(length - window_size + 1):
            covered_windows.append((row, start + offset))
            anchors_by_window[
                texts[row][start + offset : start + offset + window_size]
            ].add((key, seed_offset - offset))
    assert covered_windows == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - window_size + 1)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())
    assert (
        len(digest_fragment_pairs)
        == len(dict(digest_fragment_pairs))
        == len({fragment for _, fragment in digest_fragment_pairs})
    )


def test_lcp_intervals_are_yielded_in_post_order():
    assert list(iter_lcp_intervals([b"a", b"ana", b"anana", b"na", b"nana"])) == [
        *[(5, 2, 3), (3, 1, 3), (1, 0, 3)],
        *[(4, 4, 5), (2, 3, 5), (0, 0, 5)],
    ]
