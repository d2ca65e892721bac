"""Deduplication of redelivered records in a stream with unbounded lateness.

Without a watermark, ``dropDuplicates`` keeps every record's key in state indefinitely. Records with a sequence number
per key, such as the offsets of a partition, can be tracked in bitmaps instead. Once all records of a block have
arrived, its bitmap compresses to a few bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyframe.runtime import ship_package

_BLOCK_BITS = 16


def deduplicate_deliveries(
    stream_df: DataFrame, key_col: str, sequence_col: str, lane_bits: int = 4
) -> DataFrame:
    """Keep the first row for each ``key_col`` and ``sequence_col`` pair. Neither column may be null.

    Consecutive sequence numbers are spread over ``2 ** lane_bits`` tasks so that a hot key does not delay a batch.
    """
    ship_package(stream_df.sparkSession)
    # Pass timestamps through pandas as epoch microseconds, since local times are ambiguous when DST ends.
    timestamp_cols = [name for name, dtype in stream_df.dtypes if dtype == "timestamp"]
    micros_df = stream_df.withColumns(
        {name: F.unix_micros(name) for name in timestamp_cols}
    )

    def filter_unseen(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bitmap = (
            zlib.decompress(state.get[0])
            if state.exists
            else bytes((1 << _BLOCK_BITS) // 8)
        )
        seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        for pdf in batches:
            bit_indices = (pdf[sequence_col].to_numpy() >> lane_bits) % len(seen)
            is_new = ~seen[bit_indices] & ~pdf[sequence_col].duplicated().to_numpy()
            seen[bit_indices] = True
            yield pdf[is_new]
        state.update((zlib.compress(np.packbits(seen)),))

    lane = F.col(sequence_col).bitwiseAND((1 << lane_bits) - 1)
    bucketed_df = micros_df.withColumns(
        {"_lane": lane, "_block": F.shiftright(sequence_col, lane_bits + _BLOCK_BITS)}
    )
    deduplicated_df = bucketed_df.groupBy(
        key_col, "_lane", "_block"
    ).applyInPandasWithState(
        filter_unseen,
        bucketed_df.schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    # Spark cannot sort this operator's output without a projection in between, so there must be columns to drop.
    return deduplicated_df.drop("_lane", "_block").withColumns(
        {name: F.timestamp_micros(name) for name in timestamp_cols}
    )
