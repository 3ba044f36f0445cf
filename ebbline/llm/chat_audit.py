"""Round-trip checksums for validating formatted conversations against their source."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ebbline.llm.chat import parse_messages, extract_loss_text

DIGEST_COLUMNS = "turns_sha256", "loss_sha256"
COUNT_COLUMNS = "n_turns", "loss_chars", "formatted_chars"


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of ``format_conversations`` and return counts and SHA-256 digests per conversation.

    ``n_turns`` and ``turns_sha256`` cover the original unmerged messages, each serialised as role, line feed,
    text, line feed. ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans.
    """
    parsed_df = formatted_df.withColumns(
        {
            "messages": parse_messages(col("formatted")),
            "loss": extract_loss_text(col("formatted"), col("loss_spans")),
        }
    )
    transcript = array_join(
        transform("messages", lambda m: concat_ws("\n", m["role"], m["text"], lit(""))),
        "",
    )

    def build_audit_columns(turns: Column, loss: Column) -> list[Column]:
        return [
            col("conv_id"),
            size("messages").cast("long").alias("n_turns"),
            turns.alias("turns_sha256"),
            length("loss").cast("long").alias("loss_chars"),
            loss.alias("loss_sha256"),
            length("formatted").cast("long").alias("formatted_chars"),
        ]

    single_segment_df = parsed_df.where(col("n_segments") == 1).select(
        *build_audit_columns(sha2(transcript, 256), sha2("loss", 256))
    )
    schema = pa.schema(
        field.with_nullable(True) for field in to_arrow_schema(single_segment_df.schema)
    )

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash each conversation's segments incrementally and in order, since SHA-256 digests cannot be merged."""
        rows = (
            batch[idx : idx + 1].to_pylist()[0]
            for batch in batches
            for idx in range(len(batch))
        )
        for conv_id, segments in groupby(rows, itemgetter("conv_id")):
            counts, digests = dict.fromkeys(COUNT_COLUMNS, 0), {
                name: hashlib.sha256() for name in DIGEST_COLUMNS
            }
            for segment in segments:
                counts = {name: count + segment[name] for name, count in counts.items()}
                for name, digest in digests.items():
                    digest.update(segment[name].encode())
            row = (
                {"conv_id": conv_id}
                | counts
                | {name: digest.hexdigest() for name, digest in digests.items()}
            )
            yield pa.RecordBatch.from_pylist([row], schema)

    multi_segment_df = parsed_df.where(col("n_segments") > 1).select(
        "segment", *build_audit_columns(transcript, col("loss"))
    )
    sorted_df = multi_segment_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return single_segment_df.union(
        sorted_df.mapInArrow(hash_segments, single_segment_df.schema.toNullable())
    )
