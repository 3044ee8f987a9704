from __future__ import annotations

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from hailscope.llm import queries, tokenizing
from hailscope.llm.token_records import (
    frame_record,
    read_records,
    shuffle_index,
    unframed,
    write_records,
)
from hailscope.llm.tokenizing import TextEncoder
from tests.comparing import collect_sorted_tuples
from tests.llm.made_up import documents, sort_rows, make_edge_case_rows, read_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,!-s7é×漢🙂́",
    "  ",
    "\n\n",
    "'ll",
    "word",
]
TEXTS = (
    st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]), max_size=25).map(
        "".join
    )
    | st.text()
)


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(vocabulary, request):
    tokenizer_json = vocabulary.with_name(request.param).read_text()
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, max_size=6))
@example([f"\n\n<|endoftext|>{'x' * gap}\n\nword" for gap in range(20)])
def test_per_word_encoding_matches_full_text_encoding(both_encoders, texts):
    encoder, tokenizer = both_encoders
    with patch.object(tokenizing, "CACHE_BYTES", 20_000):
        encoded = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoded] == expected


def test_record_matches_documented_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return (crc // 2**15 + crc * 2**17 + 0xA282EAD8) % 2**32

    length_bytes = (3).to_bytes(8, "little")
    assert struct.unpack("<QI3sI", frame_record(b"abc")) == (
        3,
        masked_crc(length_bytes),
        b"abc",
        masked_crc(b"abc"),
    )


def test_detects_corrupted_or_truncated_records():
    record = frame_record(b"payload")
    assert unframed(record) == b"payload"
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(ValueError, match="damaged"):
                unframed(corrupted)


def test_token_record_export_matches_reference_tokenizer(
    spark, sample_tables, plain_ids
):
    token_offset, expected = 0, []
    for doc_id, text in sorted(read_rows(sample_tables, "documents", "doc_id", "text")):
        token_ids = plain_ids(text)
        expected.append(
            (
                doc_id,
                token_offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            )
        )
        token_offset += len(token_ids)
    assert (
        collect_sorted_tuples(queries.token_record_export(spark, sample_tables))
        == expected
    )


def test_edge_case_rows_round_trip_with_shuffled_index(
    spark, tmp_path, vocabulary, plain_ids, set_option
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    path = str(tmp_path / "out put")
    index_df = write_records(
        documents(spark, make_edge_case_rows()), path, str(vocabulary)
    )
    rows = read_records(shuffle_index(index_df, seed=1), path).collect()
    expected = sort_rows(
        (doc_id, plain_ids(text)) for doc_id, text, _ in make_edge_case_rows()
    )
    assert sort_rows((row.doc_id, row.tokens) for row in rows) == expected

    sorted_rows = sorted(rows, key=lambda row: row.start)
    assert sorted_rows != rows
    doc_ids = [row.doc_id for row in sorted_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    expected_offsets = accumulate(
        (len(row.tokens) for row in sorted_rows[:-1]), initial=0
    )
    assert [row.start for row in sorted_rows] == list(expected_offsets)
    files = sorted(Path(path, "records").iterdir())
    expected_records = (
        frame_record(np.array(row.tokens, "<u2").tobytes()) for row in sorted_rows
    )
    assert len(files) > 1
    assert b"".join(file.read_bytes() for file in files) == b"".join(expected_records)


def test_write_rejects_completed_output_and_read_rejects_truncated_file(
    spark, tmp_path, vocabulary
):
    docs_df = documents(spark, [(1, "some text")])
    index_df = write_records(docs_df, str(tmp_path), str(vocabulary))
    with pytest.raises(FileExistsError):
        write_records(docs_df, str(tmp_path), str(vocabulary))
    (file,) = (tmp_path / "records").iterdir()
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_records(index_df, str(tmp_path)).collect()


def test_empty_table_produces_empty_index(spark, tmp_path, vocabulary):
    index_df = write_records(documents(spark, []), str(tmp_path), str(vocabulary))
    assert collect_sorted_tuples(read_records(index_df, str(tmp_path))) == []
