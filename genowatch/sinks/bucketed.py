"""A keyed table of which an update rewrites only the buckets it touches.

Rows are spread over a fixed number of buckets by a hash of their key. An update
writes its buckets to a folder of its own and then, as its last step, a small file
that says which folder holds each bucket now. Readers follow the newest such file,
so they see an update whole or not at all, and a failed one changes nothing.
Folders that are no longer referred to stay until someone removes them.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import storage


class BucketedTable:
    """The table of ``schema`` below ``root``, with one row for each ``key``.

    ``buckets`` is fixed when the table is made; choose it so that one bucket
    fits a task (about the table's final size divided by 128 MB).
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, buckets: int = 64):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root.rstrip("/"), schema, key, buckets

    def places(self, before: int | None = None) -> dict[int, int]:
        """Which update wrote each bucket last, as of the newest update (below ``before``)."""
        done = [int(name.removesuffix(".json")) for name in storage.file_names(f"{self.root}/updates")
                if name.endswith(".json") and not name.startswith(".")]
        done = [update for update in done if before is None or update < before]
        if not done:
            return {}
        with storage.open_read(f"{self.root}/updates/{max(done)}.json") as file:
            saved = json.loads(file.read())
        if saved["buckets"] != self.buckets:
            raise ValueError(f"the table has {saved['buckets']} buckets, not {self.buckets}")
        return {int(bucket): update for bucket, update in saved["places"].items()}

    def _read(self, places: dict[int, int]) -> DataFrame:
        folders = [f"{self.root}/update={update}/bucket={bucket}" for bucket, update in places.items()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        return self._read(self.places())

    def update(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], number: int) -> None:
        """Fold ``changes`` in: ``combine`` makes one row a key of old and new rows together.

        ``number`` must exceed those of earlier updates; the same number again
        replaces the update. ``changes`` is read twice, so pass a stored table.
        """
        places = self.places(before=number)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = [row.bucket for row in changes.select(bucket.alias("bucket")).distinct().collect()]
        old = self._read({b: places[b] for b in touched if b in places})
        rows = combine(old.unionByName(changes)).select(*self.schema.names).withColumn("bucket", bucket)
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/update={number}")
        places |= dict.fromkeys(touched, number)
        with storage.AtomicWriter(f"{self.root}/updates/{number}.json") as file:
            file.write(json.dumps({"buckets": self.buckets, "places": places}))
