import random
from itertools import accumulate

import numpy as np
import pytest

from purchase_cadence.llm.perfect_hash import (
    hash_to_buckets,
    find_pilots,
    hash_to_slots,
)
from purchase_cadence.llm.token_store import TokenStore, write_token_store
from purchase_cadence.llm.tokenizing import resolve_tokenizer_path
from purchase_cadence.scaling.limits import settings
from tests.building import table
from tests.llm.corpora import (
    min_text_by_id,
    documents,
    edge_case_rows,
    random_text,
    token_ids,
)

VOCABULARY = "word_bpe_49k.json"
ROWS = [
    *edge_case_rows(),
    *(
        (doc_id, random_text(random.Random(doc_id), doc_id % 30))
        for doc_id in range(3000, 1000, -7)
    ),
]


@pytest.fixture(scope="module")
def expected():
    return {
        doc_id: token_ids(VOCABULARY, text, 1)
        for doc_id, text in min_text_by_id(ROWS).items()
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("store") / "token ids"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            documents(spark, ROWS),
            str(path),
            resolve_tokenizer_path(VOCABULARY),
            1,
            keys_per_index=50,
        )
    return path


@pytest.mark.parametrize("n_keys", [1, 2, 3, 17, 100_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    keys = np.arange(n_keys) * 2**40 - 5
    pilots = find_pilots(keys)
    assert (
        np.sort(hash_to_slots(keys, pilots[hash_to_buckets(keys, n_keys)], n_keys))
        == np.arange(n_keys)
    ).all()
    assert (find_pilots(keys[::-1]) == pilots).all()


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([4, 9, 4]))


def test_shards_contain_raw_token_ids_in_document_order(folder, expected):
    shards = sorted(folder.glob("*.ids"))
    assert len(shards) > 1
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(expected.values(), [])


def test_read_returns_all_indexed_documents(spark, folder, expected):
    rows = sorted(TokenStore.open(str(folder)).read(spark).collect())
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == list(expected.items())
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected.values()))
    )


def test_get_works_without_spark_and_returns_none_for_missing_ids(folder, expected):
    store = TokenStore.open(str(folder))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(store.get(doc_id) is None for doc_id in range(200, 900))


def test_fetch_skips_unknown_and_duplicate_ids(spark, folder):
    keys_df = table(
        spark, "wanted long", [(100,), (100,), (None,), (555,), (3000,), (3,)]
    )
    fetched_df = TokenStore.open(str(folder)).fetch(keys_df, "wanted")
    assert sorted(row.doc_id for row in fetched_df.collect()) == [3, 100, 3000]


def test_large_token_ids_are_stored_as_uint32(spark, tmp_path):
    store = write_token_store(
        documents(spark, [(5, "word")]),
        str(tmp_path),
        resolve_tokenizer_path(VOCABULARY),
        70_000,
    )
    assert (store.id_type, store.get(5).tolist()) == (
        "<u4",
        token_ids(VOCABULARY, "word", 70_000),
    )


def test_empty_store_has_no_documents_and_cannot_be_overwritten(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(VOCABULARY), 1
    )
    assert (
        store.read(spark).count(),
        store.fetch(spark.range(3), "id").count(),
        store.get(0),
    ) == (0, 0, None)
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, []), str(tmp_path), resolve_tokenizer_path(VOCABULARY), 1
        )
