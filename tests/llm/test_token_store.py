"""Test wavelet files and the token store against plain arrays of token IDs."""

import io
import zlib
from unittest import mock

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from imageframe.llm import queries, wavelet
from imageframe.llm.ragged import Ragged
from imageframe.llm.token_store import TokenStore
from tests.checks import assert_rows_equal
from tests.llm import corpus


def encoded(ids):
    return wavelet.encode_wavelet_file(
        np.array([1]), Ragged.of_lengths(ids, [len(ids)])
    )


@given(
    values=st.lists(
        st.integers(0, 5) | st.integers(0, 200_000), min_size=1, max_size=60
    )
)
@mock.patch.object(wavelet, "PAGE_BITS", 16)
def test_access_rank_and_select_across_pages(values):
    ids = np.array(values, np.uint32)
    positions = np.arange(len(values) + 1)
    file = wavelet.WaveletFile(io.BytesIO(encoded(ids)))
    assert (
        file.decode().values.tolist() == file.access(positions[:-1]).tolist() == values
    )
    for token in (values[0], 3, 999_999):
        assert file.rank(token, positions).tolist() == [
            values[:pos].count(token) for pos in positions
        ]
        token_positions = file.select(token, np.arange(file.count(token)))
        assert token_positions.tolist() == np.flatnonzero(ids == token).tolist()


def test_skewed_ids_from_large_vocabulary_compress_smaller_than_raw_bit_planes():
    ids = np.append(
        np.random.default_rng(0).zipf(1.3, 600_000) % 70_000, np.arange(70_000)
    )
    file_bytes = encoded(ids)
    assert 8 * len(file_bytes) < 0.75 * 17 * len(ids)
    np.testing.assert_array_equal(
        wavelet.WaveletFile(io.BytesIO(file_bytes)).decode().values, ids
    )


def test_stored_token_ids(spark, corpus_dir, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(corpus.read_texts(corpus_dir).items()):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(queries.stored_token_ids(spark, corpus_dir), expected)


def test_sharded_store_matches_single_token_stream(spark, tmp_path, subwords, ids_of):
    texts = {7 * n % 100: corpus.generate_text(n, n) for n in range(100)}
    docs_df = spark.createDataFrame(corpus.make_documents_table(texts))
    TokenStore.write(docs_df, str(tmp_path), subwords, shard_text_bytes=5000)
    store = TokenStore(spark, str(tmp_path))
    assert store.manifest.count() == len(list(tmp_path.rglob("*.wavelet"))) > 8

    stream = [
        (token, n, pos)
        for n in sorted(texts)
        for pos, token in enumerate(ids_of(texts[n]))
    ]
    assert_rows_equal(
        store.between(700, 3000), [(pos, stream[pos][0]) for pos in range(700, 3000)]
    )
    token = ids_of("to")[0]
    occurrences = [
        (pos, *location)
        for pos, (token_id, *location) in enumerate(stream)
        if token_id == token
    ]
    assert_rows_equal(store.occurrences(token), occurrences)
    assert_rows_equal(
        store.counts([token, 2, 2, 0]), [(token, len(occurrences)), (2, 100), (0, 0)]
    )
