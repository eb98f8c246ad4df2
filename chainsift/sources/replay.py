"""Replay an archived table as an ordered stream."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chainsift.sources.folders import create_scratch_folder
from chainsift.sources.formats import MESSAGE_PARQUET
from chainsift.sources.tables import Source


class Replay:
    """A table split into ``deliveries`` consecutive ranges of the numeric column ``order``.

    Files don't guarantee row order, so streaming them directly would mix old and new rows.
    Instead, each iteration makes the entire next range available on ``stream`` at once.
    """

    def __init__(self, df: DataFrame, order: str, deliveries: int = 2):
        spark = df.sparkSession
        folder = create_scratch_folder(spark)
        self._deliveries = deliveries
        self._waiting = folder / "waiting"
        self._arrived = (folder / "arrived").create()

        bounds = df.approxQuantile(
            order, [n / deliveries for n in range(1, deliveries)], 0.01
        )
        delivery_col = sum(
            ((col(order) > bound).cast("int") for bound in bounds), lit(0)
        )
        writer = df.withColumn("delivery", delivery_col).write.partitionBy("delivery")
        writer.options(**MESSAGE_PARQUET.write_options).parquet(self._waiting.path)
        self.source = Source(
            self._arrived.path, options={"recursiveFileLookup": "true"}
        )
        self.stream = self.source.stream(spark, df.schema)

    def __iter__(self) -> Iterator[int]:
        for index in range(self._deliveries):
            if (partition_dir := self._waiting / f"delivery={index}").exists():
                partition_dir.move_to(self._arrived / str(index))
            yield index
