"""Test tokenization, sequence packing and the token store against reference tokenization of whole texts."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from spendlens.llm import token_store, tokens
from spendlens.llm.grammar import compress
from spendlens.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    repack_underfilled_sequences,
)
from spendlens.llm.queries import best_fit_packing, token_id_output
from spendlens.llm.token_store import read_token_store, write_token_store
from spendlens.llm.tokens import DEFAULT_TOKENIZER, BroadcastTokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_table_tuples,
    with_edge_case_rows,
)
from tests.test_restarts import stopped_at

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000aZé×ŉ冬😀'sl1.,\"(#<|",
    "<|endoftext|>",
    "'ll",
    "the",
]


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def ids_of(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*ids_of(text), 0]
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids_to_bytes(ids[start:end]),
                )
            )
    return pieces


def sequence_lengths(pieces) -> list[int]:
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == length_by_sequence[piece.sequence_id]
        length_by_sequence[piece.sequence_id] += piece.length
    return list(length_by_sequence.values())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(6)
    return with_edge_case_rows(
        [
            *(generate_text(rng, rng.randrange(40)) for _ in range(200)),
            " the" * 63,
            generate_text(rng, 30_000),
        ]
    )


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def named_tokenizer(request, spark):
    return request.param, BroadcastTokenizer(spark, get_tokenizer_path(request.param))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        max_size=5,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(named_tokenizer, texts):
    name, tokenizer = named_tokenizer
    texts = [*texts, *EDGE_CASE_TEXTS[1:]] if len(texts) == 1 else texts
    ids, offsets = tokenizer.encode(
        pa.array([text.encode() for text in texts], pa.binary()), end_id=2
    )
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        [*ids_of(text, name), 2] for text in texts
    ]


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_best_fit_packer_matches_linear_search(sizes, max_open_bins):
    packer, free_spaces = BestFitPacker(20, max_open_bins), []
    for size in sizes:
        space = min((space for space in free_spaces if space >= size), default=20)
        if space < 20:
            free_spaces.remove(space)
        elif len(free_spaces) == max_open_bins and size < 20:
            free_spaces.remove(min(free_spaces))
        free_spaces += [space - size] * (space > size)
        assert packer.place(size)[1] == 20 - space
        assert packer.open == len(free_spaces) <= max_open_bins


@pytest.mark.parametrize("open_bins", [1, 16])
def test_packed_sequences_contain_each_token_exactly_once(spark, rows, open_bins):
    packed_df = pack_documents(
        documents(spark, rows), capacity=64, end_id=0, open_bins=open_bins
    )
    pieces = packed_df.collect()
    assert sort_rows((*piece[:4], bytes(piece.ids)) for piece in pieces) == sort_rows(
        expected_pieces(rows, 64)
    )
    assert max(sequence_lengths(pieces)) == 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_repacking_reduces_padding_from_small_partitions(spark, rows):
    packed_df = pack_documents(
        documents(spark, rows).repartition(24), capacity=64, end_id=0
    )
    pieces = repack_underfilled_sequences(packed_df, capacity=64).collect()
    assert sort_rows((*piece[:4], bytes(piece.ids)) for piece in pieces) == sort_rows(
        expected_pieces(rows, 64)
    )
    lengths = sequence_lengths(pieces)
    min_sequences = -(-sum(lengths) // 64)
    assert max(lengths) == 64
    assert (
        4 * (len(lengths) - min_sequences)
        < len(sequence_lengths(packed_df.collect())) - min_sequences
    )


def make_packed_pieces(spark, sequences: list[list[int]]):
    """Build pieces of the given lengths, with extra columns whose names collide with repacking's internal ones."""
    pieces = [
        (sequence_id, offset, length, None, sequence_id)
        for sequence_id, lengths in enumerate(sequences)
        for offset, length in zip(accumulate(lengths, initial=0), lengths)
    ]
    return spark.createDataFrame(
        pieces,
        "sequence_id bigint, offset bigint, length bigint, loose string, row int",
    )


@pytest.mark.parametrize("sequences", [[], [[100]], [[45, 27, 27], [45, 27, 27]]])
def test_repacking_is_noop_when_best_fit_cannot_improve(spark, sequences):
    pieces_df = make_packed_pieces(spark, sequences)
    assert sort_rows(
        repack_underfilled_sequences(pieces_df, 100).collect()
    ) == sort_rows(pieces_df.collect())


def test_repacking_pools_are_disjoint_and_independent_of_row_order(spark):
    pieces_df = make_packed_pieces(spark, [[1 + i % 60] for i in range(600)])
    first, second = (
        repack_underfilled_sequences(df, 100, open_bins=50).collect()
        for df in (pieces_df, pieces_df.orderBy("length"))
    )
    assert sort_rows(first) == sort_rows(second)
    assert sorted(piece.row for piece in first) == list(range(600))
    lengths = sequence_lengths(first)
    assert max(lengths) <= 100 and sum(lengths) >= 0.9 * 100 * len(lengths)


def test_sample_corpus_packs_with_minimal_padding(spark, sample_dir):
    pieces = best_fit_packing(spark, sample_dir).collect()
    expected = expected_pieces(
        read_table_tuples(sample_dir, "documents", "doc_id", "text"), 2048
    )
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) >= 0.995 * 2048 * len(lengths)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 40)),
        max_size=8,
    ),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(runs, data):
    ids = np.array(
        [token for phrase, repeat_count in runs for token in phrase * repeat_count],
        np.uint32,
    )
    grammar = compress(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()
    assert max_pair_frequency(grammar.symbols) < 5


def max_pair_frequency(symbols: np.ndarray) -> int:
    counts, last_index = Counter(), {}
    for i, pair in enumerate(pairwise(symbols.tolist())):
        if last_index.get(pair) != i - 1:
            counts[pair], last_index[pair] = counts[pair] + 1, i
    return max(counts.values(), default=0)


def test_symbols_widen_on_uint16_overflow_and_compress_fully():
    ids = np.tile(np.random.default_rng(8).permutation(50_000), 5).astype(np.uint32)
    grammar = compress(ids)
    assert (
        grammar.symbols.itemsize == 4
        and len(grammar.symbols) == 5
        and grammar.lengths.max() == 50_000
    )
    assert (grammar.expand(0, len(ids)) == ids).all()


@pytest.mark.parametrize("vocabulary", [500, 70_000])
def test_repeated_phrases_compress_to_nested_rules_for_any_vocabulary_size(vocabulary):
    ids = np.concatenate(
        [
            np.arange(vocabulary),
            np.tile(np.random.default_rng(7).integers(0, 500, 64), 4000),
        ]
    )
    grammar = compress(ids.astype(np.uint32))
    assert (grammar.expand(0, len(ids)) == ids).all()
    assert len(grammar.symbols) < vocabulary + 20_000 and grammar.lengths.max() > 8


def test_token_store_supports_ordered_full_and_range_reads(
    spark, configure, rows, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    path = str(tmp_path / "store")
    write_token_store(documents(spark, rows), path, end_id=2, shard_bytes=700)

    def read_docs(*bounds: int) -> list:
        return read_token_store(spark, path, *bounds).orderBy("start").collect()

    stored_docs = read_docs()
    expected = [
        (doc_id, token_ids_to_bytes([*ids_of(text), 2])) for doc_id, text in rows
    ]
    assert sort_rows((doc.doc_id, bytes(doc.ids)) for doc in stored_docs) == sort_rows(
        expected
    )
    assert [doc.doc_id for doc in stored_docs] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [doc.start for doc in stored_docs] == list(
        accumulate((len(doc.ids) // 4 for doc in stored_docs), initial=0)
    )[:-1]
    token_bytes = b"".join(doc.ids for doc in stored_docs)
    for start, stop in [(5, 5), (777, 3001), (50_000, 50_001)]:
        assert (
            b"".join(doc.ids for doc in read_docs(start, stop))
            == token_bytes[4 * start : 4 * stop]
        )


def test_partially_written_store_is_unreadable_and_overwritten_on_rerun(
    spark, tmp_path
):
    path = str(tmp_path / "store")
    write_token_store(documents(spark, [(1, "old"), (2, "older")]), path, end_id=2)
    with stopped_at(token_store, "_shards", lambda *_: True):
        write_token_store(documents(spark, [(3, "stopped")]), path, end_id=2)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_token_store(spark, path)
    write_token_store(documents(spark, [(4, "new")]), path, end_id=2)
    assert [
        (doc.doc_id, doc.start) for doc in read_token_store(spark, path).collect()
    ] == [(4, 0)]


def test_sample_corpus_round_trips_in_under_two_bytes_per_token(
    spark, sample_dir, output_dir
):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_tuples(sample_dir, "documents", "doc_id", "text")
    ):
        ids = [*ids_of(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(token_ids_to_bytes(ids))))
        start += len(ids)
    assert sort_rows(
        token_id_output(spark, sample_dir, output_dir).collect()
    ) == sort_rows(expected)
    assert (
        sum(path.stat().st_size for path in output_dir.rglob("*.parquet")) < 1.6 * start
    )


@pytest.mark.parametrize("room", [0, 7, 10_000])
def test_token_ids_are_independent_of_cache_size(spark, monkeypatch, room):
    monkeypatch.setattr(tokens, "_REMEMBERED_CHUNKS", room)
    tokenizer = BroadcastTokenizer(spark)
    rng = Random(room)
    for size in (0, 5, 40, 0, 40, 400):
        texts = [
            "".join(rng.choices([*EDGE_CASE_FRAGMENTS, " word", "x" * 60], k=size))
            for _ in range(3)
        ]
        ids, offsets = tokenizer.encode(
            pa.array([text.encode() for text in texts], pa.binary())
        )
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
            map(ids_of, texts)
        )
