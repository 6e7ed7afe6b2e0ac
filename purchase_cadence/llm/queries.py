"""Queries that run the operators with production settings on a data directory. Each takes `(spark, data_dir)`.

The tables are `documents` (`doc_id`, `text`, `source`), `embeddings` (`vec_id`, `embedding`, `label`), `labels`
(`doc_id`, `toxic`) and `benchmark` (`item_id`, `text`). Vocabulary files are read from `TOKENIZER_DIR`.

Where possible, a query is followed by a brute-force reference implementation in DuckDB SQL, used by the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.llm.corpus import in_fold, select_texts, text_or_empty
from purchase_cadence.llm.curriculum import TokenBudget, build_curriculum, schedule
from purchase_cadence.llm.decontamination import find_contamination
from purchase_cadence.llm.embedding_duplicates import find_embedding_duplicates
from purchase_cadence.llm.language_model import fit_language_model
from purchase_cadence.llm.licenses import scan_licenses
from purchase_cadence.llm.near_duplicates import (
    SimilarityOptions,
    find_near_duplicate_groups,
)
from purchase_cadence.llm.packing import tokenize_into_pieces, pack_pieces
from purchase_cadence.llm.sharding import shuffle_into_shards
from purchase_cadence.llm.token_counts import UnigramVocabulary, count_tokens
from purchase_cadence.llm.token_store import write_token_store
from purchase_cadence.llm.tokenizing import resolve_tokenizer_path
from purchase_cadence.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from purchase_cadence.llm.words import UNSPACED_SCRIPT_CHAR, WORD
from purchase_cadence.scaling.ordering import with_row_index
from purchase_cadence.scaling.workspace import materialize, new_work_dir
from purchase_cadence.sources.tables import read_table

MIN_COSINE = 0.93
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
MIX_BUDGET = TokenBudget(share=1.5, max_epochs=2)
# Weights at the start and end of training, assigned to sources round-robin. They average 3, 1 and 2.
WEIGHT_RAMPS = ((2.5, 3.5), (1.5, 0.5), (2.0, 2.0))

_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_STRIP_PUNCTUATION_SQL = rf"regexp_replace(regexp_replace(lower(text), '[^\pL\pN\pM]', ' ', 'g'), '{UNSPACED_SCRIPT_CHAR}', ' \0 ', 'g')"


def _build_shingles_sql(table: str, key: str, text_expr: str, width: str = "5") -> str:
    """Build SQL that returns each row's distinct shingles and their count, `size`. `w` is the row's word list."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY {key}, width) AS size FROM (
        SELECT DISTINCT {key}, width,
               unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, greatest(len(w) - width, 0) + 2)]) s
        FROM (SELECT *, {width} AS width FROM (SELECT {key}, regexp_extract_all({text_expr}, '{WORD}') AS w FROM {table}))
        WHERE len(w) > 0))"""


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and near-duplicate group, and log the measured recall of the index."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    ).groups


# Expected result when the index has perfect recall.
EMBEDDING_NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= {MIN_COSINE}),
reach AS (SELECT vec_id AS node, vec_id AS root FROM embeddings UNION SELECT b, root FROM reach JOIN links ON a = node)
SELECT node AS vec_id, (SELECT count(*) FROM links WHERE a = node) AS n_links, min(root) AS component_id,
       node = min(root) AS kept
FROM reach GROUP BY node"""


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, then read back each one's offset, length and checksum via the index."""
    store_dir = output_dir or new_work_dir(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs, store_dir, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return store.read(spark).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, using a 32,000-piece vocabulary as a unigram model."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model"), ranked=True
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 85%."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityOptions(percent=85)
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE shingles AS {_build_shingles_sql("documents", "doc_id", _LOWERCASE_SQL)},
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM shingles a JOIN shingles b USING (s)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach AS (SELECT doc_id AS node, doc_id AS root FROM documents UNION SELECT b, root FROM reach JOIN links ON a = node)
SELECT node AS doc_id, (SELECT count(*) FROM shingles WHERE doc_id = node) AS n_shingles, min(root) AS component_id,
       node = min(root) AS kept
FROM reach GROUP BY node"""


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum.

    Shards are balanced by row count. Changing the number of shards reassigns most rows, so `grown_shard` is null.
    """
    texts = select_texts(read_table(spark, data_dir, "documents"), "doc_id", "text")
    size = F.octet_length("text").cast("long") + RECORD_OVERHEAD_BYTES
    records = texts.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(records, N_SHARDS).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", 7, 2)
    model = fit_language_model(docs, is_held_out)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels of 3/4 of the documents."""
    labels = read_table(spark, data_dir, "labels").where(~_label_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", predicted
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document mentions or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and split them into pieces that fit in a training sequence."""
    return tokenize_into_pieces(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
        capacity=SEQUENCE_TOKENS,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum in place of its token ids."""
    pieces = build_training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that each document contains."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH matches AS (
    SELECT doc_id, item_id, count(*) / item.size AS share
    FROM {_build_shingles_sql("documents", "doc_id", _STRIP_PUNCTUATION_SQL, "unnest([3, 4, 5])")}
    JOIN {_build_shingles_sql("benchmark", "item_id", _STRIP_PUNCTUATION_SQL, "if(len(w) IN (3, 4), len(w), 5)")} item
        USING (s, width)
    GROUP BY doc_id, item_id, item.size HAVING share >= 0.5)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       coalesce(list(item_id ORDER BY item_id) FILTER (share IS NOT NULL), []) AS item_ids,
       coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id"""


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mix that gradually shifts toward the highest-weighted sources."""
    word_count = F.regexp_count(text_or_empty("text"), F.lit(WORD)).alias("size")
    docs = materialize(
        read_table(spark, data_dir, "documents").select("doc_id", "source", word_count)
    )
    sources = with_row_index(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source")),
        "turn",
        start=0,
    )
    ramps = F.array(
        *(
            schedule((0, start_weight), (1, end_weight))
            for start_weight, end_weight in WEIGHT_RAMPS
        )
    )
    schedules = sources.withColumn(
        "schedule", F.get(ramps, (F.col("turn") % len(WEIGHT_RAMPS)).cast("int"))
    )
    curriculum_docs = build_curriculum(docs, schedules, MIX_BUDGET).documents
    return curriculum_docs.select(
        "doc_id", "size", "source_size", "target", "taken", "n_copies", "first_position"
    )


def _label_is_held_out() -> Column:
    return in_fold("doc_id", 4, 2)
