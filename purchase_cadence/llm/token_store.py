"""Store token ids in raw binary shards, with a minimal perfect hash index for constant-time document lookups.

A store is a directory with the following files (binary files are little-endian):

- `shard-N.ids`: the concatenated token ids of the shard's documents, 16-bit if all ids fit and 32-bit otherwise.
  Documents are sorted by id within and across shards, so a trainer can memory-map the shards as one flat array.
- `shard-N.keys`: the 64-bit ids of those documents.
- `index-N.mph`: the index for documents whose id hashes to partition N: the `perfect_hash` pilots followed by one
  `RECORD` per slot. The fingerprint is a bijection of the document id, so lookups have no false positives.
- `manifest.json`: the token id dtype and the shard and index sizes. It is written last as a commit marker; a
  directory without it is not a valid store.

Tasks write through PyArrow, so the directory must be on shared storage: a mounted filesystem, HDFS, S3 or GCS. Each
file is renamed to its final path only once complete, and task retries are idempotent: they write the same bytes.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.llm.arrays import to_binary_array, bounds, mix64, slice_by_weight
from purchase_cadence.llm.corpus import (
    Columns,
    map_groups,
    map_partitions,
    deduplicate_by_id,
    select_texts,
    iter_text_chunks,
)
from purchase_cadence.llm.perfect_hash import (
    PILOT_TYPE,
    bucket_count,
    hash_to_buckets,
    find_pilots,
    hash_to_slots,
)
from purchase_cadence.llm.tokenizing import (
    ENCODING_CHUNK_BYTES,
    ID_TYPE,
    Encoder,
    broadcast_encoder,
)
from purchase_cadence.scaling.workspace import materialize
from purchase_cadence.sources.filesystem import Folder

MANIFEST = "manifest.json"
IDS_FILE = "shard-{:06d}.ids"
KEYS_FILE = "shard-{:06d}.keys"
INDEX_FILE = "index-{:06d}.mph"
KEY_TYPE = np.dtype("<i8")
RECORD = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<u4")]
)
LOCATION_FIELDS = ("shard", "offset", "n_tokens")
LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
FINGERPRINT_SEED, PART_SEED = 3, 4
TOKENS_PER_READ = 2**20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    keys_per_index: int = 250_000,
) -> "TokenStore":
    """Tokenize each text without truncation, append `end_id`, and write a store to a new or empty directory.

    Texts are range-partitioned by document id in a single shuffle, and each partition becomes a shard. A null or
    empty text is stored as just `end_id`. Rows with a null id are dropped, and the rest are deduplicated by id,
    keeping the smallest text. An empty DataFrame produces an empty store. Other columns are ignored.
    """
    output_dir = Folder(docs.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty.")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    max_token_id = max(end_id, *get_encoder().tokenizer.get_vocab().values())
    pending_store = TokenStore(
        output_dir.uri(),
        "<u2" if max_token_id < 2**16 else "<u4",
        shard_tokens=[],
        index_keys=[],
    )

    texts = deduplicate_by_id(
        select_texts(docs, id_col, text_col).where("doc_id IS NOT NULL"),
        "doc_id",
        "text",
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    locations = materialize(
        map_partitions(
            sorted_texts,
            lambda batches: _write_shard(pending_store, batches, get_encoder, end_id),
            LOCATION_SCHEMA,
        )
    )
    shard_stats = (
        locations.groupBy("shard").agg(F.sum("n_tokens"), F.count("*")).collect()
    )
    shard_tokens = {shard: n_tokens for shard, n_tokens, _ in shard_stats}

    n_partitions = sum(n_docs for _, _, n_docs in shard_stats) // keys_per_index + 1
    index_entries = _with_index_partition(locations, n_partitions)
    index_stats = map_groups(
        index_entries,
        ["part"],
        lambda group: _write_index(pending_store, group),
        "part long, n_keys long",
    )
    index_keys = dict(index_stats.collect())

    store = replace(
        pending_store,
        shard_tokens=[
            shard_tokens.get(shard, 0)
            for shard in range(max(shard_tokens, default=-1) + 1)
        ],
        index_keys=[index_keys.get(partition, 0) for partition in range(n_partitions)],
    )
    with _atomic_write(store.uri, MANIFEST) as manifest:
        manifest.write(
            json.dumps(
                {name: value for name, value in asdict(store).items() if name != "uri"}
            ).encode()
        )
    return store


@dataclass(frozen=True)
class TokenStore:
    """Handle to a persisted token store: its URI, token id dtype, and shard and index sizes."""

    uri: str
    id_type: str
    shard_tokens: list[int]
    index_keys: list[int]

    @classmethod
    def open(cls, uri: str) -> Self:
        """Open the store at a URI or absolute local path. Does not require a Spark session."""
        with _open_file(uri, MANIFEST) as manifest:
            return cls(uri, **json.loads(manifest.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found, in at most three small reads for any store size."""
        key = np.array([doc_id], KEY_TYPE)
        partition = int(_hash_to_index_partitions(key, len(self.index_keys))[0])
        if not (n_keys := self.index_keys[partition]):
            return None
        with _open_file(self.uri, INDEX_FILE.format(partition)) as index_file:
            pilot = _read_array(
                index_file, PILOT_TYPE, hash_to_buckets(key, n_keys)[0], 1
            )
            (record,) = _read_array(
                index_file,
                RECORD,
                hash_to_slots(key, pilot, n_keys)[0],
                1,
                _records_offset(n_keys),
            )
        if record["fingerprint"] != mix64(key, FINGERPRINT_SEED)[0]:
            return None
        return self._read_ids(record["shard"], record["offset"], record["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` of every stored document."""

        def read_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                if self.shard_tokens[shard]:
                    with _open_file(self.uri, KEYS_FILE.format(shard)) as keys_file:
                        yield {"doc_id": np.frombuffer(keys_file.read(), KEY_TYPE)}

        return map_partitions(
            spark.range(len(self.shard_tokens)), read_keys, "doc_id long"
        )

    def fetch(self, doc_ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """Look up documents in bulk through the index, returning one row per distinct id found.

        The columns are `doc_id`, `shard`, `start` (the document's global token offset), `n_tokens` and `ids` (token
        ids as little-endian unsigned 32-bit integers).
        """
        keys = (
            doc_ids.select(F.col(id_col).cast("long").alias("doc_id"))
            .where("doc_id IS NOT NULL")
            .distinct()
        )
        locations = map_groups(
            _with_index_partition(keys, len(self.index_keys)),
            ["part"],
            self._locate,
            LOCATION_SCHEMA,
        )
        # Repartition explicitly: location rows are tiny, so AQE would coalesce all the shard reads into one task.
        by_shard = locations.repartition(
            len(self.shard_tokens) + 1, "shard"
        ).sortWithinPartitions("shard", "offset")
        schema = "doc_id long, shard long, start long, n_tokens long, ids binary"
        return map_partitions(by_shard, self._read_documents, schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored documents, with the same schema as `fetch`."""
        return self.fetch(self.keys(spark))

    def _locate(self, group: pa.Table) -> Columns:
        partition = group["part"][0].as_py()
        keys = group["doc_id"].to_numpy()
        if not (n_keys := self.index_keys[partition]):
            return dict.fromkeys(["doc_id", *LOCATION_FIELDS], keys[:0])
        with _open_file(self.uri, INDEX_FILE.format(partition)) as index_file:
            pilots = _read_array(index_file, PILOT_TYPE, 0, bucket_count(n_keys))[
                hash_to_buckets(keys, n_keys)
            ]
            records = _read_array(
                index_file, RECORD, 0, n_keys, _records_offset(n_keys)
            )[hash_to_slots(keys, pilots, n_keys)]
        found = records["fingerprint"] == mix64(keys, FINGERPRINT_SEED)
        return {
            "doc_id": keys[found],
            **{name: records[name][found].astype(np.int64) for name in LOCATION_FIELDS},
        }

    def _read_documents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Read the token ids at each location, using a single read for contiguous documents in a shard."""
        shard_starts = bounds(np.array(self.shard_tokens, np.int64))
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["n_tokens"].to_numpy(), TOKENS_PER_READ
            ):
                shards, offsets, lengths = (
                    batch[name].to_numpy()[row_slice] for name in LOCATION_FIELDS
                )
                run_boundaries = (
                    np.flatnonzero(
                        (np.diff(shards) != 0) | (np.diff(offsets) != lengths[:-1])
                    )
                    + 1
                )
                runs = pairwise([0, *run_boundaries, len(lengths)])
                token_ids = [
                    self._read_ids(
                        shards[start], offsets[start], lengths[start:stop].sum()
                    )
                    for start, stop in runs
                ]
                yield {
                    "doc_id": batch["doc_id"][row_slice],
                    "shard": shards,
                    "start": shard_starts[shards] + offsets,
                    "n_tokens": lengths,
                    "ids": to_binary_array(
                        np.concatenate(token_ids, dtype=ID_TYPE), lengths
                    ),
                }

    def _read_ids(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        with _open_file(self.uri, IDS_FILE.format(shard)) as ids_file:
            return _read_array(ids_file, np.dtype(self.id_type), offset, n_tokens)


def _write_shard(
    store: TokenStore,
    batches: Iterator[pa.RecordBatch],
    get_encoder: Callable[[], Encoder],
    end_id: int,
) -> Iterator[Columns]:
    """Write one partition as a shard and yield its document locations."""
    chunks = iter_text_chunks(batches, ENCODING_CHUNK_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with _atomic_write(store.uri, IDS_FILE.format(shard)) as ids_file, _atomic_write(
        store.uri, KEYS_FILE.format(shard)
    ) as keys_file:
        for chunk in chain([first_chunk], chunks):
            token_ids, lengths = get_encoder().encode(chunk["text"], end_id)
            ids_file.write(token_ids.astype(store.id_type).tobytes())
            keys_file.write(chunk["doc_id"].to_numpy().astype(KEY_TYPE).tobytes())
            shards, offsets = (
                np.full(len(chunk), shard),
                tokens_written + bounds(lengths)[:-1],
            )
            yield {
                "doc_id": chunk["doc_id"],
                "shard": shards,
                "offset": offsets,
                "n_tokens": lengths,
            }
            tokens_written += len(token_ids)


def _write_index(store: TokenStore, locations: pa.Table) -> Columns:
    partition = locations["part"][0].as_py()
    keys = locations["doc_id"].to_numpy()
    pilots = find_pilots(keys)
    slots = hash_to_slots(keys, pilots[hash_to_buckets(keys, len(keys))], len(keys))
    records = np.empty(len(keys), RECORD)
    records["fingerprint"][slots] = mix64(keys, FINGERPRINT_SEED)
    for name in LOCATION_FIELDS:
        records[name][slots] = locations[name].to_numpy()
    with _atomic_write(store.uri, INDEX_FILE.format(partition)) as index_file:
        index_file.write(pilots.tobytes() + records.tobytes())
    return {"part": np.array([partition]), "n_keys": np.array([len(keys)])}


def _hash_to_index_partitions(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return (mix64(keys, PART_SEED) % np.uint64(n_partitions)).astype(np.int64)


def _with_index_partition(df: DataFrame, n_partitions: int) -> DataFrame:
    """Add a `part` column with each document's index partition, using the same hash as non-Spark readers."""

    def add_partition_column(batch: pa.RecordBatch) -> Columns:
        columns = dict(zip(batch.column_names, batch.columns))
        return {
            **columns,
            "part": _hash_to_index_partitions(batch["doc_id"].to_numpy(), n_partitions),
        }

    return map_partitions(
        df,
        lambda batches: map(add_partition_column, batches),
        f"{df.schema.toDDL()}, part long",
    )


def _records_offset(n_keys: int) -> int:
    return bucket_count(n_keys) * PILOT_TYPE.itemsize


def _read_array(
    file: pa.NativeFile,
    dtype: np.dtype,
    start_index: int,
    count: int,
    byte_offset: int = 0,
) -> np.ndarray:
    """Read `count` items, starting at `start_index`, from the array stored at `byte_offset`."""
    return np.frombuffer(
        file.read_at(
            int(count) * dtype.itemsize, byte_offset + int(start_index) * dtype.itemsize
        ),
        dtype,
    )


def _resolve_path(uri: str, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
    filesystem, folder = pyarrow.fs.FileSystem.from_uri(
        str(uri).replace("s3a://", "s3://", 1)
    )
    return filesystem, f"{folder.rstrip('/')}/{name}"


def _open_file(uri: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(uri, name)
    return filesystem.open_input_file(path)


@contextmanager
def _atomic_write(uri: str, name: str) -> Iterator[pa.NativeFile]:
    filesystem, path = _resolve_path(uri, name)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)
