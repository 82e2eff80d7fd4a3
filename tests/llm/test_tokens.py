import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from landfall.llm import queries, tokens
from landfall.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack,
    plan_best_fit,
)
from landfall.llm.token_counts import (
    length_histogram,
    length_profile,
    quantiles,
    truncated_totals,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    collect_sorted_tuples,
)

load_tokenizer = cache(Tokenizer.from_file)
FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "́",
    "'s",
    "Σ",
    "<|endoftext|>",
    "word",
    ".",
    ",",
    "İ",
    "Éß",
]


def reference_token_ids(text, encoder=None):
    return (
        load_tokenizer((encoder or queries.word_encoder()).path)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def reference_chunks(rows, capacity):
    docs_with_eos = [(row[0], [*reference_token_ids(row[1]), 0]) for row in rows]
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(ids[start : start + capacity]),
            ids[start : start + capacity],
        )
        for doc_id, ids in docs_with_eos
        for start in range(0, len(ids), capacity)
    ]


def best_fit_bin_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def contiguous_bin_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@settings(deadline=None, database=None, max_examples=300)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS) | strategies.text()),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(parts):
    texts = ["".join(fragments) for fragments in parts]
    assert encode_texts(queries.word_encoder(), texts) == [
        reference_token_ids(text) for text in texts
    ]


def test_latin_letter_pairs_match_reference_tokenizer():
    texts = [
        " ".join(first + second for second in tokens.LATIN_LETTERS)
        for first in tokens.LATIN_LETTERS
    ]
    assert encode_texts(queries.word_encoder(), texts) == [
        reference_token_ids(text) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    for text in [generate_text(seed, 100) for seed in range(4)]:
        assert encode_texts(queries.word_encoder(), [text]) == [
            reference_token_ids(text)
        ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    encoder = tokens.Encoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    texts = ["", " a  b\n", "é"]
    assert encode_texts(encoder, texts) == [
        reference_token_ids(text, encoder) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 41), rng.randint(1, 30)), k=400)
    plan = plan_best_fit(Counter(lengths), 40)
    placements = [
        (
            first_sequence + rank // per_sequence,
            first_offset + rank % per_sequence * length,
            length,
        )
        for length, _, count, first_sequence, per_sequence, first_offset in plan
        for rank in range(count)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert contiguous_bin_loads(placements) == best_fit_bin_loads(lengths, 40)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(
            plan_best_fit(
                {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_assembled_sequences_round_trip_edge_case_documents(spark):
    rows = make_edge_case_rows() + [(size, "a " * size) for size in (62, 63, 64, 127)]
    packed_df = pack(
        split_into_pieces(
            make_documents_df(spark, rows), queries.word_encoder(), 64, 0
        ),
        64,
    )
    actual = [
        (
            piece.doc_id,
            piece.piece,
            np.frombuffer(sequence.ids, "<u4", piece.length, 4 * piece.offset).tolist(),
        )
        for sequence in assemble_sequences(packed_df).collect()
        for piece in sequence.pieces
    ]
    expected = [
        (doc_id, piece, ids) for doc_id, piece, _, _, ids in reference_chunks(rows, 64)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert collect_sorted_tuples(
        pack(packed_df.withColumn("rank", packed_df.piece), 64), *packed_df.columns
    ) == collect_sorted_tuples(packed_df)
    with pytest.raises(ValueError, match="from 1 to 63"):
        pack(packed_df, 63)


def test_packing_query_matches_brute_force(spark, medium_dir):
    pieces = reference_chunks(
        read_stored_rows(medium_dir, "documents", "doc_id", "text"), 2048
    )
    expected = [(*piece, zlib.crc32(np.array(ids, "<u4"))) for *piece, ids in pieces]
    packed_df = queries.best_fit_packing(spark, medium_dir)
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected, key=repr)
    loads = contiguous_bin_loads(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    )
    assert loads == best_fit_bin_loads([piece[3] for piece in pieces], 2048)


def assert_profile_matches_lengths(profile_df, lengths):
    assert sorted(profile_df.select("length", "n_documents").collect()) == sorted(
        Counter(lengths.tolist()).items()
    )
    for row in profile_df.collect():
        longer_lengths = lengths[lengths > row.length]
        assert (row.documents_longer, row.tokens_longer) == (
            len(longer_lengths),
            longer_lengths.sum(),
        )
        assert (row.total_documents, row.total_tokens) == (len(lengths), lengths.sum())
        assert row.truncated_tokens == np.minimum(lengths, row.length).sum()
        assert row.quantile == pytest.approx((lengths <= row.length).mean())


def test_truncated_totals_and_quantiles_for_edge_case_documents(spark):
    lengths = np.array(
        [len(reference_token_ids(row[1])) for row in make_edge_case_rows()]
    )
    profile_df = length_profile(
        length_histogram(
            make_documents_df(spark, make_edge_case_rows()), queries.word_encoder()
        )
    )
    assert_profile_matches_lengths(profile_df, lengths)
    limits = [0, 1, 3, 50, 10**9]
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    assert sorted(truncated_totals(profile_df, limits).collect()) == [
        (limit, (lengths > limit).sum(), np.minimum(lengths, limit).sum())
        for limit in limits
    ]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert sorted(quantiles(profile_df, probabilities).collect()) == list(
        zip(probabilities, expected, strict=True)
    )


def test_token_counts_query_matches_brute_force(spark, small_dir):
    lengths = np.array(
        [
            len(reference_token_ids(text))
            for (text,) in read_stored_rows(small_dir, "documents", "text")
        ]
    )
    assert_profile_matches_lengths(queries.token_counts(spark, small_dir), lengths)
