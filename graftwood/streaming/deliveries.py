"""Deduplicate the flow feed, no matter how late a flow or its duplicate arrives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_flows(flows_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``flow_id``. The state store holds only the IDs.

    Streaming ``dropDuplicates`` has no map-side step, so a sensor that keeps resending one flow would overload a
    single task. To avoid this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["flow_id"].to_numpy(), return_index=True)[1]
            )

    return flows_df.mapInArrow(deduplicate_batches, flows_df.schema).dropDuplicates(
        ["flow_id"]
    )
