import itertools
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyarrow.fs import FileSystem
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tastegraph.llm import queries
from tastegraph.llm.token_ids import TokenizerFile, tokenizer_path
from tastegraph.llm.token_records import (
    to_arrow_uri,
    frame,
    read_token_records,
    extract_payload,
    write_token_records,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, sample, table
from tests.support import get_data_dir, collect_sorted_rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    " ",
    "́",
    "'s",
    "'",
    "Σ",
    "İ",
    "1",
    "<|endoftext|>",
    "e",
]
EDGE_CASE_FRAGMENTS += ["<|ENDOFTEXT|>", "Word", "J", "\u030c", ".", ",", "?!"]


def encode_texts(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def by_word():
    return TokenizerFile.load(tokenizer_path(WORD_BPE), by_word=True)


def test_per_word_encoding_matches_full_text_encoding(by_word):
    encoder = by_word.encoder()

    @trials(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
                "".join
            ),
            min_size=1,
            max_size=3,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            [*map(len, expected)],
        )

    assert_encodings_match()
    with pytest.raises(ValueError, match="word by word"):
        TokenizerFile.load(tokenizer_path(BYTE_BPE), by_word=True)


def test_matches_reference_on_sample_corpus(spark):
    ids, texts = zip(*sorted(sample("documents", "doc_id", "text")))
    sequences = [
        np.array([*tokens, 1], "<u4") for tokens in encode_texts(WORD_BPE, texts)
    ]
    offsets = itertools.accumulate(map(len, sequences), initial=0)
    expected = list(zip(ids, offsets, map(len, sequences), map(zlib.crc32, sequences)))
    assert (
        collect_sorted_rows(queries.token_records(spark, get_data_dir("sf0.01")))
        == expected
    )


@pytest.mark.parametrize("name, end_id", [(WORD_BPE, 1), (BYTE_BPE, 70_000)])
def test_edge_case_rows_round_trip_across_shards_in_order_or_shuffled(
    spark, tmp_path, name, end_id
):
    rng = random.Random(9)
    output_dir = f"{tmp_path}/token records"
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_random_text(rng, rng.randrange(50)) for _ in range(200)),
            ],
            -5,
        )
    )
    rows += [(2**40, "again"), (2**40, "again"), (2**40, "later"), (None, "no id")]
    tokenizer = TokenizerFile.load(tokenizer_path(name), by_word=name == WORD_BPE)
    assert (
        write_token_records(
            table(spark, rows), output_dir, tokenizer, end_id, shard_text_bytes=20_000
        ).count()
        > 3
    )

    sequences = [
        [*tokens, end_id] for tokens in encode_texts(name, [text for _, text in rows])
    ]
    offsets = itertools.accumulate(map(len, sequences), initial=0)
    expected = list(
        zip((doc_id for doc_id, _ in rows), offsets, map(len, sequences), sequences)
    )
    reads = (
        read_token_records(spark, output_dir, seed).collect() for seed in (None, 1, 1)
    )
    ordered, shuffled, shuffled_again = ([*map(tuple, rows)] for rows in reads)
    assert ordered == expected
    assert (
        shuffled
        == shuffled_again
        != expected
        == sorted(shuffled, key=lambda row: row[1])
    )


def test_frame_matches_documented_layout_and_detects_corruption_or_truncation():
    def masked_crc32(data: bytes) -> int:
        bits = f"{zlib.crc32(data):032b}"
        return (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32

    record = frame(b"abc")
    assert record == struct.pack(
        "<QI3sI", 3, masked_crc32(record[:8]), b"abc", masked_crc32(b"abc")
    )
    for i in range(len(record)):
        # Deliberately truncate the record or flip a bit at this offset.
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :],
        ):
            with pytest.raises(ValueError, match="checksums"):
                extract_payload(memoryview(corrupted))


def test_handles_corrupt_incomplete_existing_and_empty_output_dirs(
    spark, tmp_path, by_word
):
    write_token_records(
        table(spark, [(1, "some words")]), f"{tmp_path}/one", by_word, 1
    )
    [shard] = (tmp_path / "one").glob("*.records")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="checksums"):
        read_token_records(spark, f"{tmp_path}/one").collect()
    with pytest.raises(FileExistsError):
        write_token_records(table(spark, []), f"{tmp_path}/one", by_word, 1)
    with pytest.raises(FileNotFoundError):
        read_token_records(spark, str(tmp_path))
    write_token_records(table(spark, []), f"{tmp_path}/none", by_word, 1)
    assert collect_sorted_rows(read_token_records(spark, f"{tmp_path}/none")) == []


def test_spark_uri_schemes_map_to_arrow_or_fail_fast(spark, by_word):
    # The buckets and hosts are fake. Setting the region stops Arrow from resolving it over the network.
    filesystem, path = FileSystem.from_uri(
        to_arrow_uri("s3a://corpus/token records") + "?region=eu-west-1"
    )
    assert (filesystem.type_name, path) == ("s3", "corpus/token records")
    assert to_arrow_uri("hdfs://names:8020/out") == "hdfs://names:8020/out"
    with pytest.raises(ValueError, match="cannot be kept on wasbs"):
        write_token_records(
            table(spark, [(1, "a")]), "wasbs://corpus@store/out", by_word, 1
        )
