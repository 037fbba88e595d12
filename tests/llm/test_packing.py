import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerloom.llm.bin_evolution import Island
from ledgerloom.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from ledgerloom.llm.queries import packed_pieces, read_table
from ledgerloom.llm.tokenizer import load_tokenizer, pack_ids
from ledgerloom.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    get_tokenizer_path,
    to_sorted_tuples,
)

# These lengths exactly fill 18 bins of capacity 100, but best-fit decreasing needs 22.
ADVERSARIAL_LENGTHS = [51] * 12 + [27] * 12 + [26] * 12 + [23] * 24


def compute_expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity),
        ]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, pack_ids(
                token_ids[start:end]
            )


def get_contiguous_sequence_lengths(packed_df):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, generate_text(n, 3 * n)) for n in range(30)] + [
        (40, "a" + " a" * 30),
        *EDGE_CASE_ROWS,
    ]
    chunks_df = tokenize_and_split(
        documents(spark, rows), load_tokenizer(spark), capacity=32
    )
    packed_df = pack_pieces(chunks_df, 32, EvolutionConfig(shard_pieces=15))
    assert max(get_contiguous_sequence_lengths(packed_df)) <= 32
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    recovered_chunks = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert to_sorted_tuples(recovered_chunks) == to_sorted_tuples(
        list(compute_expected_chunks(rows, 32))
    )


def test_island_model_beats_best_fit_decreasing_and_is_deterministic(spark):
    island = Island(np.array(ADVERSARIAL_LENGTHS), 100, np.random.default_rng(0))
    assert island.cost(island.founders(1)[0])[0] == 22
    chunks_df = create_local_dataframe(
        spark, list(enumerate(ADVERSARIAL_LENGTHS)), "_item long, length long"
    )
    first_df, second_df = (pack_pieces(chunks_df, 100) for _ in range(2))
    assert len(get_contiguous_sequence_lengths(first_df)) <= 19
    assert to_sorted_tuples(first_df) == to_sorted_tuples(second_df)


def test_offspring_are_valid_packings_and_inherit_a_donor_bin():
    rng = np.random.default_rng(1)
    lengths = rng.integers(20, 60, 300)
    island = Island(lengths, 100, rng)
    recipient, donor = island.founders(2)

    def get_bins(packing):
        return {
            tuple(np.flatnonzero(packing == bin_id))
            for bin_id in range(packing.max() + 1)
        }

    for _ in range(30):
        child = island.crossover(recipient, donor)
        assert get_bins(child) & get_bins(donor)
        recipient = island.mutate(child)
        for packing in (child, recipient):
            bin_loads = np.bincount(packing, lengths)
            assert 0 < bin_loads.min() <= bin_loads.max() <= 100


def test_invalid_lengths_get_null_offset(spark):
    rows = [(None, "old"), (0, "old"), (11, "old"), (10, "old")]
    packed_df = pack_pieces(
        create_local_dataframe(spark, rows, "length long, offset string"), 10
    )
    assert to_sorted_tuples(packed_df, "length", "offset") == [
        (0, None),
        (10, 0),
        (11, None),
        (None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), load_tokenizer(spark))
        ).count()
        == 0
    )


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, small_dir):
    rows = to_sorted_tuples(read_table(spark, small_dir, "documents"), "doc_id", "text")
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_expected_chunks(rows, 2048)
    ]
    packed_df = packed_pieces(spark, small_dir)
    assert to_sorted_tuples(packed_df, *packed_df.columns[:5]) == to_sorted_tuples(
        expected
    )
    sequence_lengths = get_contiguous_sequence_lengths(packed_df)
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= -(-sum(sequence_lengths) // 2048) + 1
    )
