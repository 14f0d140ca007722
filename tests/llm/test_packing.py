"""Test that sequence packing preserves token IDs and follows deficit round-robin order."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallywing.llm.packing import assemble_sequences, pack_documents
from tallywing.llm.queries import TOKENIZER_FILE, packed_pieces
from tallywing.llm.round_robin import DeficitRoundRobin
from tallywing.llm.tokens import Encoder
from tests.llm.support import corpus, generate_text, read_document_texts


def get_tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_texts(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return {
        n: [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        for n, t in texts.items()
    }


def get_contiguous_lengths(pieces, group_col, offset_col):
    """Return the total length per group, asserting that its pieces have no gaps or overlaps."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[group_col]].append(piece)
    for group in groups.values():
        assert [p[offset_col] for p in group] == [
            0,
            *accumulate(p["length"] for p in group[:-1]),
        ]
    return {
        key: sum(piece["length"] for piece in group) for key, group in groups.items()
    }


def test_packs_each_token_once_and_fills_all_but_last_sequence(result_of, folder):
    pieces = result_of(packed_pieces, folder)
    ids_by_doc = encode_texts(read_document_texts(folder))
    assert get_contiguous_lengths(pieces, "doc_id", "start") == {
        n: len(ids) for n, ids in ids_by_doc.items()
    }
    for piece in pieces:
        ids = ids_by_doc[piece["doc_id"]]
        packed = np.array(
            ids[piece["start"] : piece["start"] + piece["length"]], "<u4"
        ).tobytes()
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            zlib.crc32(packed),
            len(ids),
        )
    total = sum(map(len, ids_by_doc.values()))
    assert get_contiguous_lengths(pieces, "sequence_id", "offset") == {
        sequence_id: min(4096, total - start)
        for sequence_id, start in enumerate(range(0, total, 4096))
    }


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    encoder = Encoder(Path(get_tokenizer_path()).read_text("utf-8"))
    fragments = [
        *"  \t\n\r\x0b\xa0\x85\x1c\x00'sStaAÉ1..,<|>İΣßﬁ😀\u0301\u0958\u1100\u1161",
        "'ll",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    for _ in range(2):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)
        ]
        packed = encoder.encode(pa.array(texts)).to_pylist()
        actual = [[*np.frombuffer(ids, "<u4"), 2] for ids in packed]
        assert actual == list(encode_texts(dict(enumerate(texts))).values())


def test_closed_form_matches_iterative_deficit_round_robin():
    totals, quanta = [70, 27, 63], [3.5, 1.375, 3.125]
    remaining = list(totals)
    deficits = [0, 0, 0]
    expected = []
    for _ in range(19):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= 1:
                expected.append((queue, totals[queue] - remaining[queue]))
                remaining[queue], deficits[queue] = (
                    remaining[queue] - 1,
                    deficits[queue] - 1,
                )
    scheduler = DeficitRoundRobin(np.array(totals), np.array(quanta), window=8)
    assert scheduler.position_of(*np.array(expected).T).tolist() == list(
        range(len(expected))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(1, 40)), min_size=1, max_size=12),
    st.lists(st.sampled_from([1e-12, 0.01, 0.3, 1.0]), min_size=4, max_size=4),
    st.integers(1, 16),
)
def test_each_token_gets_unique_position_for_any_weights(docs, weights, window):
    totals, doc_offsets = np.zeros(4, np.int64), []
    for queue, length in docs:
        doc_offsets.append(totals[queue])
        totals[queue] += length
    queues, lengths = np.array(docs).T
    scheduler = DeficitRoundRobin(totals, np.array(weights), window)
    assigned_positions = []
    for doc, start, length, position in zip(
        *scheduler.cut(queues, np.array(doc_offsets), lengths)
    ):
        token_offsets = doc_offsets[doc] + start + np.arange(length)
        positions = scheduler.position_of(
            np.full(length, queues[doc]), token_offsets
        ).tolist()
        assert positions == list(range(position, position + length))
        assert positions[0] // window == positions[-1] // window
        assigned_positions += positions
    assert sorted(assigned_positions) == list(range(totals.sum()))


def test_sequences_match_target_mix_regardless_of_partitioning(spark):
    texts = [generate_text(n, 20 + n % 50) for n in range(300)]
    sources = ["web", "books", "news"] * 100
    targets = {"web": 0.6, "books": 0.3}
    single_partition_df, multi_partition_df = (
        pack_documents(
            corpus(spark, texts, n, source=sources),
            get_tokenizer_path(),
            2,
            256,
            targets,
        )
        for n in (1, 7)
    )
    pieces = sorted(single_partition_df.collect())
    assert pieces == sorted(multi_partition_df.collect())
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.sequence_id, piece.source] += piece.length
    last_web_id, last_books_id = (
        max(n for n, name in token_counts if name == source) for source in targets
    )
    assert 50 < last_web_id < last_books_id - 10
    for sequence_id in range(last_web_id):
        for source, share in (targets | {"news": 0.1}).items():
            assert abs(token_counts[sequence_id, source] - 256 * share) < 3
    for sequence_id in range(last_web_id + 2, last_books_id):
        assert abs(token_counts[sequence_id, "books"] - 256 * 0.75) < 3


@pytest.mark.parametrize("targets", [None, {"site0": 0.25, "absent": 0.1}])
def test_many_sources_are_mixed_proportionally_in_every_sequence(spark, targets):
    sources = [None, *[f"site{n}" for n in range(199)]] * 2
    texts = [generate_text(n, 40 + n % 100) for n in range(len(sources))]
    docs_df = corpus(spark, texts, source=sources)
    pieces = (
        pack_documents(docs_df, get_tokenizer_path(), 2, 4096, targets)
        .toArrow()
        .to_pylist()
    )
    ids_by_doc = encode_texts(dict(enumerate(texts)))
    assert get_contiguous_lengths(pieces, "doc_id", "start") == {
        n: len(ids) for n, ids in ids_by_doc.items()
    }
    sequence_lengths = get_contiguous_lengths(pieces, "sequence_id", "offset")
    assert {sequence_lengths[i] for i in range(len(sequence_lengths) - 1)} == {4096}
    token_counts = defaultdict(Counter)
    for piece in pieces:
        if piece["source"] not in (targets or {}):
            token_counts[piece["sequence_id"]][piece["source"]] += piece["length"]
    totals = sum(token_counts.values(), Counter())
    for source_counts in token_counts.values():
        for source, total in totals.items():
            assert (
                abs(
                    source_counts[source]
                    - source_counts.total() * total / totals.total()
                )
                < 3
            )


def test_assembled_sequences_match_whitespace_preserving_tokenizer(spark):
    texts = ["two  spaces\n\nand a break " * 9]
    tokenizer_file = "byte_bpe_50k.json"
    pieces_df = pack_documents(
        corpus(spark, texts), get_tokenizer_path(tokenizer_file), 2, window=30
    )
    sequences = sorted(assemble_sequences(pieces_df, window=30, pad_id=7).collect())
    [expected_ids] = encode_texts({0: texts[0]}, tokenizer_file).values()
    actual_ids = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    ).tolist()
    assert actual_ids == expected_ids + [7] * (-len(expected_ids) % 30)
