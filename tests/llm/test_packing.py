import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starvault.llm.packing import (
    split_into_powers_of_two,
    bucket_pieces,
    decompose,
    pack_documents,
    write_buckets,
)
from starvault.llm.recipe import EOS_TOKEN_ID, get_tokenizer_path
from starvault.llm.tokens import Encoder
from tests.llm.texts import create_documents_df, make_edge_case_rows, generate_text

ROWS = [*((i, generate_text(i, 7 * i)) for i in range(60)), *make_edge_case_rows()]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[Tokenizer, Encoder]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    encoder = Encoder(tokenizer, cached_words=20)
    assert encoder.by_word == request.param.startswith("word")
    return tokenizer, encoder


TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\x0b\x01\x1c\x85 ́Σİe'.,7s", "<|endoftext|>"]
) | st.text(max_size=3)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), max_size=4))
def test_cached_encoder_matches_tokenizer_ids(encoders, texts):
    tokenizer, encoder = encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode([text.encode() for text in texts])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pieces_follow_binary_decomposition_of_length():
    assert list(split_into_powers_of_two(4096 + 13, 2048)) == [
        (0, 2048),
        (2048, 2048),
        (4096, 8),
        (4104, 4),
        (4108, 1),
    ]


def test_each_token_appears_in_exactly_one_unpadded_sequence(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for doc_id, text in ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID],
            "<u4",
        )
        lengths = [2048] * (len(ids) // 2048) + [
            1 << bit for bit in range(10, -1, -1) if len(ids) >> bit & 1
        ]
        for end, length in zip(np.cumsum(lengths).tolist(), lengths):
            piece = ids[end - length : end].tobytes()
            expected[
                doc_id, end - length, length, zlib.crc32(piece), len(ids), piece
            ] += 1

    packed_df = pack_documents(
        create_documents_df(spark, ROWS), get_tokenizer_path(), EOS_TOKEN_ID
    )
    write_buckets(packed_df, f"{tmp_path}/buckets")
    actual = (
        spark.read.parquet(f"{tmp_path}/buckets")
        .select(packed_df.columns)
        .orderBy("sequence_id")
        .collect()
    )
    assert Counter(row[:6] for row in actual) == expected
    assert [(row.sequence_id, row.offset) for row in actual] == [
        (i, 0) for i in range(len(actual))
    ]
    assert [row.length for row in actual] == sorted(
        (row.length for row in actual), reverse=True
    )
    assert (tmp_path / "buckets" / "length=2048").is_dir()


def test_batches_are_full_and_do_not_depend_on_partitioning(spark):
    def collect_sequences(session, rows):
        pieces_df = decompose(
            create_documents_df(session, rows),
            get_tokenizer_path(),
            EOS_TOKEN_ID,
            max_length=64,
        )
        return sorted(bucket_pieces(pieces_df.drop("ids"), batch_tokens=256).collect())

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    sequences = collect_sequences(spark, ROWS[:60])
    assert sequences == collect_sequences(other_session, ROWS[59::-1])
    sizes = Counter((row.length, row.batch) for row in sequences)
    assert all(
        n * length == 256 or (length, batch + 1) not in sizes
        for (length, batch), n in sizes.items()
    )


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        decompose(
            create_documents_df(spark, []),
            get_tokenizer_path(),
            EOS_TOKEN_ID,
            max_length=1000,
        )
