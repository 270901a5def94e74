import json
import os
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedgauge.llm import jobs
from feedgauge.llm.token_files import TokenFile, read_token_files, write_token_files
from feedgauge.llm.tokens import (
    DEFAULT_VOCABULARY,
    Encoder,
    count_tokens,
    encode_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_row_multiset, documents, generate_text

FRAGMENTS = ["the", "'s", "ll", "  ", *"aÉé'7!漢 \n\t\x1c\x85\u00a0\u2003\u3000"]


def vocabulary(name=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def make_reference_encoder(vocabulary_json):
    tokenizer = Tokenizer.from_str(vocabulary_json)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return make_reference_encoder(vocabulary())


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    encoder = Encoder(vocabulary(name))
    reference_encoder = make_reference_encoder(vocabulary(name))
    edge_case_texts = st.lists(
        st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=20
    ).map("".join)

    @settings(deadline=None, max_examples=1000)
    @given(
        st.lists(
            st.none() | edge_case_texts | st.text(max_size=20), min_size=1, max_size=4
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == list(map(reference_encoder, texts))

    assert_matches_reference()


def test_preserves_token_ids_wider_than_16_bits():
    tokenizer_config = json.loads(vocabulary())
    tokenizer_config["model"]["vocab"]["a"] = 70_000
    assert Encoder(json.dumps(tokenizer_config)).encode(pa.array(["a"]))[
        0
    ].tolist() == [70_000]


def test_encodes_each_row_and_appends_end_id(spark, encode):
    rows = encode_documents(documents(spark, EDGE_CASE_ROWS), end_id=70_000).collect()
    expected = Counter(
        (doc_id, *encode(text), 70_000) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, *row.input_ids) for row in rows) == expected


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path, encode):
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, f"Stop! {generate_text(doc_id)}") for doc_id in range(50)],
    ]
    output_dir = str(tmp_path / "name with spaces")
    write_token_files(documents(spark, rows), output_dir, sequence_length=16)
    stored_rows = (
        read_token_files(spark, output_dir, with_ids=True).orderBy("start").collect()
    )
    assert Counter((row.doc_id, *row.input_ids) for row in stored_rows) == Counter(
        (doc_id, *encode(text), 0) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([len(row.input_ids) for row in stored_rows])[:-1],
    ]


def test_sequences_support_zero_copy_random_access(spark, tmp_path, encode):
    texts = [generate_text(seed, 600) for seed in range(5)]
    entry = write_token_files(
        documents(spark, enumerate(texts)), str(tmp_path), sequence_length=7
    ).first()
    token_file = TokenFile(f"{tmp_path}/{entry.file}")
    expected = [token_id for text in texts for token_id in [*encode(text), 0]]
    assert len(token_file) == entry.n_sequences == -(-len(expected) // 7) > 1024
    for index in (1030, 0, 1023, len(token_file) - 1):
        (ids, mask), (reread_ids, reread_mask) = token_file[index], token_file[index]
        assert len(ids) == len(mask) == 7
        assert (
            np.shares_memory(ids, reread_ids)
            and mask.buffers()[1].address == reread_mask.buffers()[1].address
        )
        assert ids[mask.to_pylist()].tolist() == expected[7 * index : 7 * index + 7]
    with pytest.raises(IndexError):
        token_file[len(token_file)]


def test_ignores_files_from_previous_runs_and_failed_tasks(spark, tmp_path):
    write_token_files(documents(spark, [(1, "old"), (2, "older")]), str(tmp_path))
    (tmp_path / "sequences" / "000000-0000-lost.arrow").write_bytes(
        b"ARROW1 made up: cut off by a lost executor"
    )
    write_token_files(documents(spark, [(3, None)]), str(tmp_path))
    assert to_row_multiset(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    ) == {(3, 0, 1): 1}


def test_replaces_invalid_utf8_bytes(spark, encode):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert count_tokens(invalid_utf8_df).first().n_tokens == len(encode("a\ufffdb")) + 1


def test_job_matches_reference_on_sample_across_multiple_files(
    spark, sample, encode, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected, start = Counter(), 0
    for row in jobs.read_documents(spark, sample).orderBy("doc_id").collect():
        ids = [*encode(row.text), 0]
        expected[
            row.doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        ] += 1
        start += len(ids)
    assert (
        to_row_multiset(jobs.token_output(session, sample, target=str(tmp_path)), "*")
        == expected
    )
    assert len(list(tmp_path.glob("tokens/sequences/*.arrow"))) > 1
