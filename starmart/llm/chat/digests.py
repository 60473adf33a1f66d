"""Conversation checksums, computed by parsing the formatted text to verify that formatting is lossless."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, concat, length, lit, size, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.chat.template import ChatTemplate

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 10_000


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    r"""Compute one digest row per `conv_id` from the output of `format_turns`. Null ids form a single group.

    `turns_sha256` hashes role, \n, text, \n for each of the `n_turns` turns, and `loss_sha256` hashes the
    `loss_chars` code points in the loss mask. Parts with null text are skipped. SHA-256 is sequential,
    so a conversation's parts are streamed through a single task, which holds one batch in memory at a time.
    """
    text = col("text")
    turns = template.read_turns(col("text"))
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts_df = formatted_df.where(text.isNotNull()).select(
        "conv_id",
        "part",
        size(turns).alias("turns"),
        array_join(lines, "").cast("binary").alias("transcript"),
        template.read_trained_text(text, col("loss_spans")).alias("trained"),
        length(text).alias("chars"),
    )
    schema = StructType(
        [parts_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            {"conv_id": conv_id, **_compute_digests(parts)}
            for conv_id, parts in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "transcript")
        .mapInArrow(hash_partition, schema)
    )


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(part["transcript"])
        loss_hash.update(part["trained"].encode())
        totals["n_turns"] += part["turns"]
        totals["loss_chars"] += len(part["trained"])
        totals["formatted_chars"] += part["chars"]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
