"""Streaming labelled feature rows, each emitted once every row it depends on is final.

The snapshots come from :class:`SnapshotStream`.  Beside its state, a batch carries the last
21 labelled rows of each instrument and the up to 10 rows that wait for their labels.  A row
is emitted by the batch that closes the bucket of the tenth snapshot after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.continued import continue_features
from tickframe.schema import FEATURE_TABLE_COLUMNS, SNAPSHOT_COLUMNS, ddl
from tickframe.streaming.snapshots import SnapshotStream


class FeatureStream(SnapshotStream):
    """Folders and inputs of one streaming feature job."""

    def __init__(self, spark: SparkSession, root: str, bounds: DataFrame, clock: DataFrame,
                 instruments: DataFrame, **settings: int):
        super().__init__(spark, root, bounds, clock, **settings)
        self.instruments = instruments

    def _emit(self, snapshots: DataFrame, batch_id: int) -> None:
        tail = self._carried("tail", batch_id, ddl(SNAPSHOT_COLUMNS))
        rows, tail = continue_features(tail, snapshots, self.instruments)
        self._write(rows.select(*FEATURE_TABLE_COLUMNS), "features", batch_id)
        self._write(tail, "tail", batch_id)

    def features(self) -> DataFrame:
        """All feature rows emitted so far."""
        return self._output("features", ddl(FEATURE_TABLE_COLUMNS))
