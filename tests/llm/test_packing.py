import os
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapline.llm import packing
from tapline.llm.tokens import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows, table

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\x85aé1.東🙂",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
    "<|end",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_token_ids(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(both_encoders, texts):
    assert_same_token_ids(both_encoders, texts)


def test_encoder_handles_long_words_and_whitespace_runs(both_encoders):
    assert_same_token_ids(both_encoders, ["a" + " " * 1_200_000 + "b", "x" * 50_000])


def test_partition_balanced_uses_largest_differencing():
    # Textbook Karmarkar-Karp example: differencing yields 16/14, while greedy largest-first yields 17/13.
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(packing.partition_balanced(sizes, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(packing.partition_balanced(sizes, 3), sizes)) == [
        8,
        11,
        11,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=80))
def test_bins_are_non_empty_and_within_capacity(lengths):
    loads = np.bincount(packing.assign_bins(np.array(lengths), 20), lengths)
    assert 0 < loads.min() and loads.max() <= 20


def test_bin_count_is_near_optimal():
    assert packing.assign_bins(np.full(30, 7), 20).max() + 1 == 15
    lengths = np.random.default_rng(0).integers(1, 700, 4000)
    assert (packing.assign_bins(lengths, 1024).max() + 1) * 1024 < 1.04 * lengths.sum()


def test_packed_sequences_contain_every_token_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, seed % 70) for seed in range(300)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "nameless")]
    pieces_df = packing.tokenize_and_split(
        make_documents_df(spark, rows), tokenizer_path(), 128, end_id=0
    )
    packed_df = packing.pack_pieces(pieces_df, 128, batch_pieces=400)
    sequences = {
        row[0]: row[1:]
        for row in collect_rows(packing.build_padded_sequences(packed_df, 128, 9))
    }
    sorted_pieces = sorted(
        packed_df.toArrow().to_pylist(), key=lambda p: (p["sequence_id"], p["offset"])
    )

    for sequence_id, group in groupby(
        sorted_pieces, lambda piece: piece["sequence_id"]
    ):
        group, (ids, lengths) = list(group), sequences[sequence_id]
        assert [piece["offset"] for piece in group] == list(
            accumulate(lengths[:-1], initial=0)
        )
        assert ids == b"".join(piece["ids"] for piece in group) + b"\x09\0\0\0" * (
            128 - sum(lengths)
        )
    assert 128 * len(sequences) < 1.03 * sum(piece["length"] for piece in sorted_pieces)

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 128):
            piece_ids = ids[start : start + 128]
            expected.append(
                (doc_id, start, len(piece_ids), piece_ids.tobytes(), len(ids))
            )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert_same_rows(
        packing.pack_pieces(pieces_df.repartition(5), 128, batch_pieces=400), packed_df
    )


def test_heavily_duplicated_piece_does_not_skew_batches(spark, no_task_reads_more_than):
    doc_id_expr = "if(id % 2 = 0, id, NULL) AS doc_id"
    pieces_df = spark.range(20_000).selectExpr(
        doc_id_expr, "0L AS start", "4L AS length", "id AS tag"
    )
    with no_task_reads_more_than(3000):
        packed_pdf = packing.pack_pieces(pieces_df, 16, batch_pieces=200).toPandas()
    assert sorted(packed_pdf.tag) == list(range(20_000))
    assert (
        not packed_pdf.duplicated(["sequence_id", "offset"]).any()
        and packed_pdf.offset.max() == 12
    )
    assert packed_pdf.sequence_id.nunique() < 5100


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    pieces_df = packing.tokenize_and_split(
        make_documents_df(spark, []), tokenizer_path(), 8, end_id=0
    )
    assert collect_rows(packing.pack_pieces(pieces_df, 8)) == []
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.pack_pieces(
            table(spark, "doc_id long, start long, length long", [(1, 0, 9)]), 8
        )
