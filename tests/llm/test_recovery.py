"""Test that every operator returns the same result when shuffle output is lost during execution."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from purchase_cadence.llm import queries
from purchase_cadence.llm.periodic_runs import RunOptions, collapse_runs
from purchase_cadence.llm.whitening import fit_whitening
from purchase_cadence.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.losses import losing_shuffle_output

N_FILES = 3


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    """Write the sample text tables and synthetic embeddings (in clusters of five) as multi-file Parquet tables."""
    rng = np.random.default_rng(0)
    tables_dir = tmp_path_factory.mktemp("tables")
    vectors = np.repeat(rng.normal(size=(60, 16)), 5, axis=0) + rng.normal(
        0, 0.2, (300, 16)
    )
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    tables["embeddings"] = pa.table(
        {"vec_id": range(300), "embedding": vectors.tolist(), "label": [0] * 300}
    )
    for name, arrow_table in tables.items():
        (tables_dir / f"{name}.parquet").mkdir()
        for part in range(N_FILES):
            pq.write_table(
                arrow_table[part::N_FILES],
                tables_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(tables_dir)


def repeated_phrases(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    collapsed_df = collapse_runs(
        docs, RunOptions(min_words=2, min_repeats=2, spread_bytes=10_000)
    )
    return collapsed_df.withColumn("runs", F.to_json("runs"))


def whitened_embeddings(spark, data_dir):
    df = read_table(spark, data_dir, "embeddings")
    return fit_whitening(df).apply(df)


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_duplicates,
        queries.stored_token_ids,
        queries.near_duplicate_documents,
        queries.shuffled_shards,
        queries.language_model_scores,
        queries.toxicity_scores,
        queries.license_labels,
        queries.packed_sequences,
        queries.benchmark_contamination,
        queries.curriculum_mix,
        repeated_phrases,
        whitened_embeddings,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, data_dir, query):
    with losing_shuffle_output(spark):
        recovered_rows = [row.asDict() for row in query(spark, data_dir).collect()]
    assert_same_rows(query(spark, data_dir), recovered_rows)
