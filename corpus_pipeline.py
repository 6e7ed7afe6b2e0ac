"""From raw documents to packed training sequences: remove toxic, duplicate and contaminated documents, then pack.

Every stage takes `(spark, docs, data_dir)`, where `data_dir` holds the tables `documents`, `labels` and `benchmark`.
The three filters preserve all input columns, regardless of their names, and return an empty result for empty input.
"""

import argparse
import logging
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from purchase_cadence.llm.decontamination import drop_contaminated
from purchase_cadence.llm.near_duplicates import drop_near_duplicates
from purchase_cadence.llm.packing import pack_pieces
from purchase_cadence.llm.queries import (
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    build_training_pieces,
)
from purchase_cadence.llm.toxicity import drop_toxic
from purchase_cadence.scaling.workspace import new_work_dir
from purchase_cadence.session import build_session
from purchase_cadence.sources.filesystem import Folder
from purchase_cadence.sources.outputs import Outputs
from purchase_cadence.sources.tables import read_table

log = logging.getLogger(__name__)

INPUT_TABLES = ("documents", "labels", "benchmark")
# Marker file in each stage's output directory that records the digest of the input files.
INPUT_MARKER_FILE = "_INPUT"


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents.

    One flagged passage is enough to drop a very long text. Null text is scored as empty, and duplicate rows are
    kept or dropped together.
    """
    return drop_toxic(docs, train_toxicity_model(spark, data_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity on five-word shingles, keeping the smallest id in each cluster.

    Duplicate ids are reduced to one row. Rows with no words or a null id are all kept. Long texts are compared in full.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, regardless of position or text length.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its token ids and position.

    Null text becomes a single end token, very long texts fill dedicated sequences, and duplicate rows are all packed.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes Parquet to a new subdirectory of `output_dir` named after it, which the next stage reads.
    `output_dir` defaults to a new directory in the cluster's shared workspace. Writes go through a staging path,
    so an interrupted run leaves only completed stages. With `resume`, completed stages are skipped.

    Raises:
        FileExistsError: before any work, if a pending stage's directory already exists. It is not modified.
        ValueError: if a stage to resume from was built from different input files.
    """
    outputs = Outputs(spark, output_dir or new_work_dir(spark, "corpus"))
    input_digest = _input_digest(spark, sf_dir)
    outputs.finish_swap()
    names = [name for name, _ in STAGES]
    completed = list(
        takewhile(
            lambda name: resume and outputs.folder.holds(f"{name}/{INPUT_MARKER_FILE}"),
            names,
        )
    )
    if conflicts := [
        name for name in names[len(completed) :] if outputs.folder.holds(name)
    ]:
        raise FileExistsError(
            f"{outputs.path(conflicts[0])} is in the way of a stage that has to run."
        )
    if stale := [
        name
        for name in completed
        if outputs.folder.read(f"{name}/{INPUT_MARKER_FILE}") != input_digest
    ]:
        raise ValueError(
            f"{outputs.path(stale[0])} was made from other files than are now in {sf_dir}."
        )

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in completed:
            with outputs.replace() as staging:
                stage(spark, docs, sf_dir).write.parquet(staging.path(name))
                staging.folder.create(f"{name}/{INPUT_MARKER_FILE}", input_digest)
        docs = outputs.read(name)
    return docs


def _input_digest(spark: SparkSession, data_dir: str) -> bytes:
    """Hash the paths, sizes and modification times of the input files without opening them."""
    tables = filter(
        Folder(spark, data_dir).holds, (f"{name}.parquet" for name in INPUT_TABLES)
    )
    files_df = spark.read.load(
        [f"{data_dir}/{table}" for table in tables],
        "binaryFile",
        recursiveFileLookup=True,
    )
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    ).encode()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or under `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder of the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "output_dir", help="the folder that gets a subfolder for each stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an earlier run has finished",
    )
    args = parser.parse_args(argv)
    run(build_session(), args.data_dir, args.output_dir, resume=args.resume)


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO)
    main()
