import io
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from airledger.llm.packing import assemble_sequences, pack_documents, place_pieces
from airledger.llm.packing_plan import (
    enumerate_combinations,
    plan_layouts,
    solve_repeats,
)
from airledger.llm.queries import packed_pieces, read_corpus_table, stored_token_ids
from airledger.llm.seekable import CorruptShardError, ShardReader, ShardWriter
from airledger.llm.token_shards import read_token_shards, write_token_shards
from airledger.llm.tokens import CachingEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    long_text,
    generate_text,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\v'.,<|>=aZ9é世😀Σ\u00a0\u2003\u0301\x1f",
    "'s",
    "<|endoftext|>",
]

_tokenizer = cache(Tokenizer.from_str)
_get_encoder = cache(CachingEncoder)


def reference_token_ids(vocabulary, text: str | None) -> bytes:
    ids = (
        _tokenizer(vocabulary.definition)
        .encode(text or "", add_special_tokens=False)
        .ids
    )
    return np.array([*ids, vocabulary.end_id], "<u4").tobytes()


def assert_contiguous(pieces: list, window: int) -> int:
    """Assert that pieces are contiguous and fit the window, and return the sequence count."""
    sequence_lengths = {}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return len(sequence_lengths)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    word_vocabulary, byte_vocabulary, texts
):
    for vocabulary in (word_vocabulary, byte_vocabulary):
        actual = _get_encoder(vocabulary).encode(pa.array(["sliced off", *texts])[1:])
        assert actual == [reference_token_ids(vocabulary, text) for text in texts]


def test_full_cache_does_not_change_token_ids(monkeypatch, byte_vocabulary):
    monkeypatch.setattr("airledger.llm.tokens.CACHE_BYTES", 5000)
    encoder = CachingEncoder(byte_vocabulary)
    for text in (generate_text(seed % 7, 100) for seed in range(30)):
        assert encoder.encode(pa.array([text])) == [
            reference_token_ids(byte_vocabulary, text)
        ]


def test_combinations_fill_the_window_exactly():
    assert sorted(enumerate_combinations(5, 3).tolist()) == [
        [2, 2, 1],
        [3, 1, 1],
        [3, 2, 0],
        [4, 1, 0],
        [5, 0, 0],
    ]


def test_least_squares_satisfies_feasible_demand():
    combinations = enumerate_combinations(32, 3)
    repeats = np.random.default_rng(0).integers(0, 50, len(combinations))
    demand = np.bincount(combinations.ravel(), np.repeat(repeats, 3))
    selected_combinations, solved_repeats = solve_repeats(combinations, demand)
    assert (solved_repeats > 0).all()
    allocated = np.bincount(
        selected_combinations.ravel(), np.repeat(solved_repeats, 3), len(demand)
    )
    assert allocated[1:] == pytest.approx(demand[1:], abs=0.01)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 10**9)),
    st.sampled_from([7, 25, 100]),
)
def test_layouts_assign_each_piece_exactly_once(counts, bins):
    histogram = np.array([counts.get(length, 0) for length in range(101)])
    for runs, count in plan_layouts(histogram.copy(), bins=bins):
        assert (
            count > 0 and 0 < sum(length * repeats for length, repeats in runs) <= 100
        )
        for length, repeats in runs:
            histogram[length] -= repeats * count
    assert not histogram.any()


@cache
def fewest_sequences(lengths: tuple[int, ...], window: int, room: int = 0) -> int:
    """Return the minimum number of sequences by exhaustively searching all piece orderings."""
    return min(
        (
            (
                fewest_sequences(lengths[:i] + lengths[i + 1 :], window, room - length)
                if length <= room
                else 1
                + fewest_sequences(
                    lengths[:i] + lengths[i + 1 :], window, window - length
                )
            )
            for i, length in enumerate(lengths)
        ),
        default=0,
    )


def test_small_plans_are_within_one_sequence_of_optimal():
    optimality_gaps = []
    for lengths in np.sort(np.random.default_rng(0).integers(1, 13, (100, 10))):
        layouts = plan_layouts(np.bincount(lengths, minlength=17))
        optimum = fewest_sequences(tuple(lengths.tolist()), 16)
        optimality_gaps.append(sum(layout.count for layout in layouts) - optimum)
    assert set(optimality_gaps) <= {0, 1} and np.mean(optimality_gaps) <= 0.1


def test_power_of_two_length_sequence_is_not_padded(spark):
    rows = [(n, 0, n, length, bytes(4 * length)) for n, length in enumerate([3, 4])]
    schema = (
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary"
    )
    sequences_df = assemble_sequences(spark.createDataFrame(rows, schema), 9, window=8)
    assert [len(row.ids) // 4 for row in sorted(sequences_df.collect())] == [8, 4]


def test_packs_entire_corpus_with_low_padding_overhead(
    spark, ordinary_tables, word_vocabulary
):
    pieces = packed_pieces(spark, ordinary_tables).collect()
    rows = read_corpus_table(spark, ordinary_tables).collect()
    ids_by_doc = {
        row.doc_id: reference_token_ids(word_vocabulary, row.text) for row in rows
    }
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids) // 4
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[4 * piece.start :][: 4 * piece.length]
        )
    total_tokens = sum(map(len, ids_by_doc.values())) // 4
    assert sum(piece.length for piece in pieces) == total_tokens
    assert assert_contiguous(pieces, 4096) * 4096 < 1.01 * total_tokens


def test_edge_case_and_duplicate_documents_round_trip_through_packing(
    spark, word_vocabulary
):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 3000), *["a hot length"] * 500]
    docs_df = make_documents_df(spark, texts, [None, *range(1, 8), *[8] * 500])
    packed_df = pack_documents(
        add_conflicting_columns(docs_df), word_vocabulary, window=64
    )
    pieces = packed_df.collect()
    assert_contiguous(pieces, 64)
    padded_df = assemble_sequences(packed_df, 9, 64, pad_all=True)
    sequences = {row.sequence_id: row.ids for row in padded_df.collect()}
    assert {len(ids) for ids in sequences.values()} == {4 * 64}
    reconstructed = {}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        reconstructed[piece.doc_id] = reconstructed.get(piece.doc_id, b"") + ids
    expected = {
        row.doc_id: reference_token_ids(word_vocabulary, row.text)
        for row in docs_df.collect()
    }
    assert reconstructed == expected | {8: expected[8] * 500}
    assert pack_documents(docs_df.limit(0), word_vocabulary).count() == 0


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        place_pieces(spark.createDataFrame([(3,), (9,)], "length bigint"), window=8)


def test_corpus_round_trips_through_shards(spark, small_tables, byte_vocabulary):
    rows = read_corpus_table(spark, small_tables).orderBy("doc_id").collect()
    ids = [reference_token_ids(byte_vocabulary, row.text) for row in rows]
    starts = accumulate((len(token_ids) // 4 for token_ids in ids), initial=0)
    expected = [
        (r.doc_id, start, len(x) // 4, zlib.crc32(x))
        for r, start, x in zip(rows, starts, ids)
    ]
    assert (
        sorted(map(tuple, stored_token_ids(spark, small_tables).collect())) == expected
    )


def test_multi_shard_reads_handle_edge_cases_and_filter_by_doc_id(
    spark, tmp_path, byte_vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 200) for seed in range(40)),
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(46, 0, -1), -5, -5]
    docs_df = add_conflicting_columns(make_documents_df(spark, texts, doc_ids))
    assert (
        write_token_shards(
            docs_df, str(tmp_path), byte_vocabulary, shard_bytes=4000
        ).count()
        > 4
    )
    (tmp_path / "shards" / "00000000-000000-left-by-a-lost-task.zst").write_bytes(
        b"half a file"
    )

    actual = read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    expected = sorted(
        zip(doc_ids, texts), key=lambda row: -99 if row[0] is None else row[0]
    )
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, reference_token_ids(byte_vocabulary, text))
        for doc_id, text in expected
    ]
    assert [row.start for row in actual[1:]] == list(
        accumulate(row.n_tokens for row in actual[:-1])
    )
    filtered = (
        read_token_shards(spark, str(tmp_path), [20, -5, 999])
        .orderBy("start")
        .collect()
    )
    assert filtered == [row for row in actual if row.doc_id in (20, -5)]


def test_long_text_round_trips_through_shards(spark, tmp_path, byte_vocabulary):
    write_token_shards(
        make_documents_df(spark, [long_text()]), str(tmp_path), byte_vocabulary
    )
    (row,) = read_token_shards(spark, str(tmp_path)).collect()
    assert row.ids == reference_token_ids(byte_vocabulary, long_text())


def test_write_task_retry_does_not_lose_or_duplicate_documents(
    spark, tmp_path, monkeypatch, byte_vocabulary
):
    class FailOnceWriter(ShardWriter):
        def add(self, doc_id, ids):
            super().add(doc_id, ids)
            if doc_id == 17 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")

    monkeypatch.setattr("airledger.llm.token_shards.ShardWriter", FailOnceWriter)
    texts = [generate_text(seed, 100) for seed in range(30)]
    manifest_df = write_token_shards(
        make_documents_df(spark, texts), str(tmp_path), byte_vocabulary, 1000
    )
    assert len(list((tmp_path / "shards").iterdir())) > manifest_df.count()
    actual = read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.ids for row in actual] == [
        reference_token_ids(byte_vocabulary, text) for text in texts
    ]


def test_empty_input_writes_empty_dataset(spark, tmp_path, byte_vocabulary):
    assert (
        write_token_shards(
            make_documents_df(spark, []), str(tmp_path), byte_vocabulary
        ).count()
        == 0
    )
    assert read_token_shards(spark, str(tmp_path)).count() == 0


def _make_shard(largest_id: int) -> bytes:
    buffer = io.BytesIO()
    writer = ShardWriter(buffer, largest_id)
    for doc_id in range(3):
        writer.add(doc_id, np.array([doc_id, 7, largest_id]))
    writer.finish()
    return buffer.getvalue()


@pytest.mark.parametrize("largest_id, kind", [(50_000, "<u2"), (200_000, "<u4")])
def test_shard_is_valid_zstandard_stream(largest_id, kind):
    stream = zstandard.ZstdDecompressor().stream_reader(
        _make_shard(largest_id), read_across_frames=True
    )
    expected = [token_id for doc_id in range(3) for token_id in (doc_id, 7, largest_id)]
    assert np.frombuffer(stream.read(), kind).tolist() == expected


def test_corruption_is_detected_and_isolated_to_its_frame():
    # Deliberately corrupt the shard: flip one bit in the first frame, then truncate the file.
    corrupted = bytearray(_make_shard(50_000))
    corrupted[10] ^= 1
    reader = ShardReader(io.BytesIO(corrupted))
    assert reader.ids(2).tolist() == [2, 7, 50_000]
    with pytest.raises(CorruptShardError):
        reader.ids(0)
    for truncated in (corrupted[:-1], corrupted[1:], b""):
        with pytest.raises(CorruptShardError):
            ShardReader(io.BytesIO(truncated))
