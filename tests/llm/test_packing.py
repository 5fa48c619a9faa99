import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import generate_paragraphs, read_stored_texts, table
from wireloom.llm.packing import assemble_sequences, pack_documents
from wireloom.llm.packing_plan import (
    choose_patterns,
    find_exact_fit_combinations,
    solve_repeats,
)
from wireloom.llm.queries import default_tokenizer_file, packed_pieces
from wireloom.llm.tokenizing import BatchTokenizer

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　aé7'!語🙂",
    "  ",
    "the",
    "'s",
    " 'll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(default_tokenizer_file()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def batch_tokenizer():
    return BatchTokenizer(default_tokenizer_file().read_text(encoding="utf-8"))


def sequence_lengths(pieces):
    """Return each sequence's length, asserting that sequence IDs and offsets are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_per_word_encoding_matches_reference_tokenizer(batch_tokenizer, encode, texts):
    ((ids, sizes),) = batch_tokenizer.encode([pa.array(texts, pa.string())])
    assert sizes.tolist() == [len(encode(text)) for text in texts]
    assert ids.tolist() == [token for text in texts for token in encode(text)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_for_each_tokenizer(name):
    definition = default_tokenizer_file().with_name(name).read_text(encoding="utf-8")
    batched = BatchTokenizer(definition)
    reference = Tokenizer.from_str(definition)
    texts = [generate_paragraphs(1, 50), "", generate_paragraphs(2, 50)]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = batched.encode([pa.array([text]) for text in texts])
    assert [ids.tolist() for ids, _ in encoded] == expected


@pytest.mark.parametrize("seed", range(6))
def test_repeats_are_least_squares_optimal_and_patterns_cover_all_pieces(seed):
    rng = np.random.default_rng(seed)
    histogram = rng.integers(0, 10 ** (seed + 1), 49) * (rng.random(49) < 0.7)
    histogram[0] = 0
    combinations = find_exact_fit_combinations(histogram)
    candidate_lengths = [0, *np.flatnonzero(histogram).tolist()]
    assert sorted(map(tuple, combinations[:, ::-1].tolist())) == [
        triple
        for triple in itertools.combinations_with_replacement(candidate_lengths, 3)
        if sum(triple) == 48
    ]
    repeats = solve_repeats(combinations, histogram)
    matrix = np.array([np.bincount(row, minlength=49)[1:] for row in combinations])
    gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert repeats.min() >= 0 and gradient.max() < 0.2
    assert np.abs(gradient[repeats > 0]).max() < 1e-4

    packed_counts = np.zeros_like(histogram)
    for lengths, count in choose_patterns(histogram):
        assert sum(lengths) <= 48 and count > 0
        np.add.at(packed_counts, list(lengths), count)
    assert packed_counts.tolist() == histogram.tolist()


def test_solver_finds_perfect_packing_missed_by_best_fit():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 30]] = 1000, 2000
    assert choose_patterns(histogram) == [((40, 30, 30), 1000)]


def test_sample_is_packed_losslessly_with_low_padding(spark, sample_dir, encode):
    pieces = packed_pieces(spark, sample_dir).collect()
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and sum(lengths) > 0.995 * 1024 * len(lengths)
    tokens_by_doc = {
        n: np.array([*encode(text), 0], "<u4")
        for n, text in read_stored_texts(sample_dir).items()
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, encode):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_paragraphs(3, 40_000)),
        (4, " a" * 63),
        (None, "no id"),
    ]
    rows += [(n, generate_paragraphs(n, n)) for n in range(5, 60)]
    pieces_df = pack_documents(
        table(spark, rows), default_tokenizer_file(), 64, separator=50256
    )
    restored = defaultdict(dict)
    for sequence in assemble_sequences(pieces_df, 64, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 64
        )
        assert ids[sequence.n_tokens :] == [7] * sequence.n_padding
        for piece in sequence.segments:
            restored[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, text in rows:
        parts = sorted(restored[doc_id].items())
        assert [token for _, part in parts for token in part] == [*encode(text), 50256]


def test_unpackable_remainders_are_split_unless_padding_is_allowed(spark):
    repeated_df = table(spark, [(1, " a" * 39)] * 80)
    split_pieces = pack_documents(repeated_df, default_tokenizer_file(), 64).collect()
    unsplit_pieces = pack_documents(
        repeated_df, default_tokenizer_file(), 64, max_padding=64
    ).collect()
    assert sequence_lengths(split_pieces) == [64] * 50
    assert sequence_lengths(unsplit_pieces) == [40] * 80


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(table(spark, []), default_tokenizer_file()).collect() == []
