import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from landfall.llm import queries
from landfall.llm.substring_dedup import (
    decode_deduplicated_text,
    remove_duplicate_substrings,
)
from landfall.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def brute_force_dedup(texts, window):
    seen, results = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            kept_bytes,
        )
    return results


def collect_dedup_results(df):
    return {
        row.doc_id: (row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in df.collect()
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    strategies.lists(
        strategies.sampled_from([b"\0", b"a", b"b", b"ab", b"abaab", b"\xff"]),
        max_size=60,
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts):
    data = b"".join(parts)
    text = np.frombuffer(data, np.uint8)
    suffixes = sorted(data[start:] for start in range(len(data)))
    order = suffix_array(text)
    assert [data[start:] for start in order] == suffixes
    expected_lcp = [
        len(commonprefix(pair))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]
    assert permuted_lcp_array(text, order)[order].tolist() == expected_lcp


def test_duplicates_must_match_100_bytes_without_crossing_document_boundaries(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=400))
    rows = make_edge_case_rows() + [
        (1, passage),
        (2, f"<{passage[:99]}>{passage[200:300]}<"),
        (3, passage[:60]),
        (4, passage[60:120]),
        (5, "ha " * 700),
        (6, "x" * 101),
        (7, generate_text("long", 30_000)[5_000:150_000]),
    ]
    actual = collect_dedup_results(
        remove_duplicate_substrings(make_documents_df(spark, rows))
    )
    assert actual == brute_force_dedup(deduplicate_by_id(rows), 100)
    assert [actual[doc_id][1] for doc_id in (1, 2, 3, 4, 6)] == [
        [],
        [(101, 201)],
        [],
        [],
        [(1, 101)],
    ]


@pytest.mark.parametrize("window", [1, 12, 30])
def test_splitting_skewed_anchors_preserves_results(spark, window):
    rng = random.Random(window)
    rows = [
        (
            i,
            "".join(
                rng.choices(
                    ["a", "b", "é", "a passage that most documents share"],
                    [9, 9, 2, 1],
                    k=30,
                )
            ),
        )
        for i in range(60)
    ]
    rows += [(100 + i, rows[0][1]) for i in range(30)]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), window, runs_per_group=16
    )
    assert collect_dedup_results(result_df) == brute_force_dedup(
        deduplicate_by_id(rows), window
    )


def test_partial_utf8_sequence_decodes_to_replacement_character(spark):
    deduplicated_df = remove_duplicate_substrings(
        make_documents_df(spark, [(1, "abcdé"), (2, "abcdè!")]), window=4
    )
    assert sorted(decode_deduplicated_text(deduplicated_df).collect()) == [
        (1, "abcdé"),
        (2, "�!"),
    ]


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_dedup(
        deduplicate_by_id(read_stored_rows(medium_dir, "documents", "doc_id", "text")),
        100,
    )
    assert sorted(queries.suffix_array_dedup(spark, medium_dir).collect()) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in expected.items()
    ]
