"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, however late duplicates arrive. Keys stay in state indefinitely.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a key to one task. Each input task
    therefore deduplicates its Arrow batches first, to avoid skew from a producer stuck in a loop.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
