"""Test the predefined queries and the corpus pipeline on sample and empty tables."""

import random
import zlib
from collections import Counter
from itertools import accumulate, cycle
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import models

import corpus_pipeline
from purchase_cadence.llm import queries
from purchase_cadence.llm.token_counts import SPACE_MARK
from purchase_cadence.llm.tokenizing import resolve_tokenizer_path
from purchase_cadence.llm.toxicity import score_toxicity
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    sql_rows,
)
from tests.llm.corpora import documents, edge_case_rows, token_ids, words
from tests.llm.test_curriculum import allocate_capped_budget, source_sizes
from tests.llm.test_decontamination import expected_rows
from tests.llm.test_language_model import unigram_rows
from tests.llm.test_licenses import expected_scan_row
from tests.llm.test_near_duplicates import expected_groups
from tests.llm.test_packing import count_valid_sequences, expected_pieces

SQL_BY_QUERY = {
    queries.embedding_near_duplicates: queries.EMBEDDING_NEAR_DUPLICATES_SQL,
    queries.near_duplicate_documents: queries.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
}
OTHER_QUERIES = [
    queries.stored_token_ids,
    queries.unigram_token_counts,
    queries.shuffled_shards,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.license_labels,
    queries.packed_sequences,
    queries.curriculum_mix,
    corpus_pipeline.run,
]


def read_rows(path, *columns):
    return sorted(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def rows(sample_dir):
    return read_rows(f"{sample_dir}/documents.parquet", "doc_id", "text")


@pytest.fixture(scope="module")
def toxic(sample_dir):
    return dict(read_rows(f"{sample_dir}/labels.parquet", "doc_id", "toxic"))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir),
        sql_rows(connect_duckdb(sample_dir), SQL_BY_QUERY[query]),
    )


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *OTHER_QUERIES])
def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path, query):
    for name in ("documents", "embeddings", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    result = query(spark, str(tmp_path))
    assert not any(
        node in get_physical_plan(result)
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert result.collect() == []


def test_stored_token_ids(spark, sample_dir, rows):
    encoded = [token_ids("word_bpe_49k.json", text, 1) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
    ]
    assert sorted(queries.stored_token_ids(spark, sample_dir).collect()) == expected


def test_unigram_counts_match_reference_tokenizer_with_same_vocabulary(
    spark, sample_dir, rows
):
    bpe = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    # The vocabulary starts with 3 control tokens and 256 byte tokens.
    byte_ids = range(3, 259)
    ranked_ids = sorted(range(259, len(bpe)), key=bpe.get_score, reverse=True)
    zipf = 1 / np.arange(1, len(ranked_ids) + 1)
    scores = [-1e9] * len(byte_ids) + np.log(zipf / zipf.sum()).tolist()
    unigram = models.Unigram(
        [("<unk>", -1e9), *zip(bpe.id_to_piece([*byte_ids, *ranked_ids]), scores)],
        0,
        True,
    )
    counts = [
        row.n_tokens
        for row in sorted(queries.unigram_token_counts(spark, sample_dir).collect())
    ]
    assert counts == [
        len(unigram.tokenize(f" {text}".replace(" ", SPACE_MARK))) for _, text in rows
    ]
    assert sum(counts) == pytest.approx(
        sum(len(bpe.encode(text)) for _, text in rows), rel=0.02
    )


def test_shuffled_shards(spark, sample_dir, rows):
    sharded = sorted(queries.shuffled_shards(spark, sample_dir).collect())
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in rows
    ]
    assert [row[:4] for row in sharded] == expected
    assert sorted(row[4:] for row in sharded) == sorted(
        (i % 40, i // 40, None) for i in range(len(rows))
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, rows
):
    result = queries.language_model_scores(spark, sample_dir)
    train_texts = {
        doc_id: text
        for doc_id, text in rows
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    expected = unigram_rows(rows, train_texts.values())
    held_out = result.where("held_out").collect()
    assert_same_rows(result.select(*expected[0]), expected)
    assert {row.doc_id for row in held_out} == dict(rows).keys() - train_texts.keys()
    assert held_out[0].train_tokens == sum(
        row["n_tokens"] for row in expected if row["doc_id"] in train_texts
    )
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )


def test_toxicity_on_held_out_labels(spark, sample_dir, toxic):
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    confusion = Counter(
        (toxic[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in toxic
    )
    assert confusion[1, 1] >= 2.5 * (confusion[1, 0] + confusion[0, 1])


def test_detects_held_out_toxic_texts_alone_and_after_100_000_clean_characters(
    spark, sample_dir
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    rng = random.Random(0)
    texts = dict(read_rows(f"{data_dir}/documents.parquet", "doc_id", "text"))
    held_out = ([], [])
    for doc_id, label in read_rows(f"{data_dir}/labels.parquet", "doc_id", "toxic"):
        if zlib.crc32(str(doc_id).encode()) % 4 == 2:
            held_out[label].append(texts[doc_id])
    clean_texts, toxic_texts = held_out
    long_clean_texts = [
        " ".join(rng.choices(clean_texts, k=200))[:100_000] for _ in toxic_texts
    ]
    groups = [
        toxic_texts,
        [*map(" ".join, zip(long_clean_texts, toxic_texts))],
        clean_texts,
        long_clean_texts,
    ]
    docs = documents(
        spark,
        [(group_id, text) for group_id, group in enumerate(groups) for text in group],
    )
    flagged = (
        score_toxicity(docs, queries.train_toxicity_model(spark, data_dir))
        .where("score >= 0.3")
        .collect()
    )
    flag_rates = np.bincount([row.doc_id for row in flagged], minlength=len(groups)) / [
        *map(len, groups)
    ]
    print("Flagged:", flag_rates)
    assert (flag_rates[:2] >= 0.9).all()
    assert (flag_rates[2:] <= [0.005, 0.1]).all()


def test_license_labels(spark, sample_dir, rows):
    assert_same_rows(
        queries.license_labels(spark, sample_dir),
        [expected_scan_row(*row) for row in rows],
    )


def test_packing_overhead_is_below_one_percent(spark, sample_dir, rows):
    packed = queries.packed_sequences(spark, sample_dir).collect()
    expected = [
        (*piece_key, len(ids), checksum(ids))
        for *piece_key, ids in expected_pieces(rows, 1024)
    ]
    assert sorted(row[:5] for row in packed) == expected
    assert (
        count_valid_sequences(packed, 1024)
        < 1.01 * sum(row.length for row in packed) / 1024
    )


def test_curriculum_mix(spark, sample_dir):
    doc_rows = read_rows(f"{sample_dir}/documents.parquet", "doc_id", "source", "text")
    doc_sizes = [
        (doc_id, source, len(words(text))) for doc_id, source, text in doc_rows
    ]
    sizes = source_sizes(doc_sizes)
    targets = allocate_capped_budget(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2]))), queries.MIX_BUDGET
    )
    mixed = sorted(queries.curriculum_mix(spark, sample_dir).collect())
    assert [row[:3] for row in mixed] == [
        (doc_id, size, sizes[source]) for doc_id, source, size in doc_sizes
    ]
    assert [row.target for row in mixed] == pytest.approx(
        [targets[source] for _, source, _ in doc_sizes], rel=1e-12
    )
    sampled_sizes = source_sizes(
        (doc_id, source, row.taken)
        for (doc_id, source, _), row in zip(doc_sizes, mixed)
    )
    assert sampled_sizes == pytest.approx(targets, abs=0.501)
    assert all(row.taken <= 2 * row.size for row in mixed)


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, sample_dir, toxic, tmp_path
):
    packed = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    nontoxic, deduped, clean = (
        read_rows(tmp_path / name, "doc_id", "text")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    benchmark = read_rows(f"{sample_dir}/benchmark.parquet", "item_id", "text")
    assert sum(
        is_toxic == (doc_id in dict(nontoxic)) for doc_id, is_toxic in toxic.items()
    ) < 0.05 * len(toxic)
    assert deduped == [
        row
        for row, (*_, is_retained) in zip(nontoxic, expected_groups(nontoxic, 80))
        if is_retained
    ]
    assert clean == [
        row
        for row, scan in zip(deduped, expected_rows(deduped, benchmark))
        if not scan["contaminated"]
    ]
    assert len(nontoxic) > len(deduped) > len(clean)
    actual = sorted(
        (*row[:3], tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in packed
    )
    assert actual == list(expected_pieces(clean, 1024))
    assert count_valid_sequences(packed, 1024) < len(packed)


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, sample_dir):
    docs = filtered_df = documents(spark, edge_case_rows())
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = spark.createDataFrame(
            stage(spark, filtered_df, sample_dir).toArrow()
        )
        assert filtered_df.dtypes == docs.dtypes
    dropped = Counter(doc_id for doc_id, _ in edge_case_rows()) - Counter(
        row.doc_id for row in filtered_df.collect()
    )
    assert dropped == {5: 1, 100: 1, 2**63 - 1: 1}
    assert (
        pack(spark, filtered_df, sample_dir).where("piece = 0").count()
        == filtered_df.count()
    )
