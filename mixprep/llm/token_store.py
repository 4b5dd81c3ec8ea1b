"""ORC storage for token ids, sorted by document id.

A store has two datasets. ``tokens`` holds one file per run (a range partition of consecutive
documents), and ``runs`` holds each run's global token offset. ORC run-length encodes the integers.
Each stripe has a row index and Bloom filters on ``doc_id``, so lookups skip files, stripes and row
groups using metadata, and full scans are split across tasks at stripe boundaries.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, xxhash64

from mixprep.llm.batches import (
    lengths_to_offsets,
    slice_text_batches,
    configure_arrow_batch_size,
    sanitize_texts,
)
from mixprep.llm.ordering import lookup_literal, with_range_partition_id
from mixprep.llm.tokens import ENCODE_SLICE_BYTES, load_library_encoder

_TOKENS_SCHEMA = (
    "doc_id bigint, run int, start_in_run bigint, n_tokens bigint, ids array<int>"
)
_RUNS_SCHEMA = "run int, start bigint"

# Ties on ``doc_id`` are broken by a text prefix of this length and then by the hash of the full
# text, which keeps the range partition boundary values small.
_SORT_PREFIX_CHARS = 32


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings that control the granularity of input splits and data skipping.

    Attributes:
        stripe_bytes: Size of a stripe, the unit of parallel reads.
        index_stride: Documents per row group, the unit of skipping. ORC requires at least 1,000.
        false_positives: False positive probability of the Bloom filters.
        compression: The ORC codec, applied after run-length encoding.
    """

    stripe_bytes: int = 16 << 20
    index_stride: int = 1_000
    false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            # This format version uses integer run-length encoding v2 (RLEv2).
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            # Rows are large, so check the stripe size after every row batch.
            "orc.rows.between.memory.checks": "1",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_stride),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.false_positives),
        }


def write_token_store(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each full text, append ``end_id`` and write the ids to the new directory ``path``.

    A null or empty text produces only ``end_id``. Null document ids sort first. Rows with the same
    id are contiguous, are ordered deterministically by their text and may span several files.
    Other columns are ignored, and empty input produces an empty store. Texts are shuffled once and
    encoded once. ``runs`` is written last, so a partially written store cannot be read.
    """
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    get_encoder = load_library_encoder(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_text_batches(batches, "text", ENCODE_SLICE_BYTES):
            ids = get_encoder()(sanitize_texts(batch["text"]), end_id)
            lengths = ids.value_lengths().cast(pa.int64())
            offsets = tokens_written + lengths_to_offsets(lengths.to_numpy())
            tokens_written = offsets[-1]
            position_cols = {
                "doc_id": batch["doc_id"],
                "run": batch["run"],
                "start_in_run": offsets[:-1],
            }
            yield pa.record_batch({**position_cols, "n_tokens": lengths, "ids": ids})

    texts = documents.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    tie_breakers = [left("text", lit(_SORT_PREFIX_CHARS)), xxhash64("text")]
    texts, num_runs = with_range_partition_id(
        texts, "run", ["doc_id"], tie_order=tie_breakers
    )
    sorted_texts = texts.repartitionById(num_runs, "run").sortWithinPartitions(
        "doc_id", *tie_breakers
    )
    sorted_texts.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")

    tokens_per_run = dict(
        _read_stored_tokens(spark, path).groupBy("run").agg(F.sum("n_tokens")).collect()
    )
    run_offsets = accumulate(
        (tokens_per_run.get(run, 0) for run in range(num_runs - 1)), initial=0
    )
    runs_table = pa.table({"run": range(num_runs), "start": list(run_offsets)})
    spark.createDataFrame(runs_table, _RUNS_SCHEMA).coalesce(1).write.orc(
        f"{path}/runs"
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    There is no shuffle. The ``doc_ids`` filter, like any ``doc_id`` predicate the caller adds, is
    pushed down to the ORC reader.
    """
    runs = sorted(spark.read.schema(_RUNS_SCHEMA).orc(f"{path}/runs").collect())
    tokens = _read_stored_tokens(spark, path)
    if doc_ids is not None:
        tokens = tokens.filter(col("doc_id").isin(list(doc_ids)))
    global_offset = lookup_literal([run.start for run in runs], col("run")) + col(
        "start_in_run"
    )
    return tokens.select("doc_id", global_offset.alias("start"), "n_tokens", "ids")


def _read_stored_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
