"""A large, immutable set of strings for membership lookups from many small batches."""

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.evaluation import is_in
from logkiln.scaling.joins import broadcast_if_small
from logkiln.scratch import materialize, materialize_and_measure
from logkiln.sources.filesystem import Location

BUCKET_BYTES = 32 * 2**20


class BucketedSet:
    """Persists the single column of `members` once under `path`, partitioned by hash bucket.

    A lookup reads only the buckets of the requested keys. The keys are broadcast when small
    enough, which avoids shuffling the members.
    """

    def __init__(
        self, path: str, members: DataFrame, bucket_bytes: int = BUCKET_BYTES
    ) -> None:
        spark = members.sparkSession
        root = Location(members.sparkSession, path)
        (self._column,) = members.columns
        if not root.has_match("*.done"):
            measured = materialize_and_measure(members)
            self._buckets = max(1, math.ceil(measured.size / bucket_bytes))
            data_dir = root / f"{self._buckets}-{uuid.uuid4().hex}"
            bucketed = self._with_bucket(measured.rows).hint("rebalance", "bucket")
            bucketed.write.parquet(str(data_dir), partitionBy="bucket")
            data_dir.with_suffix(".done").create()
        dir_name = root.matches("*.done")[0].removesuffix(".done")
        self._buckets = int(dir_name.partition("-")[0])
        schema = self._with_bucket(members).schema
        self._members = spark.read.schema(schema).parquet(
            (root / dir_name).as_pattern()
        )

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set. The input must have few rows per key."""
        df = materialize(df)
        lookup_keys = materialize_and_measure(df.select(self._column))
        buckets = (
            self._with_bucket(lookup_keys.rows).select("bucket").distinct().collect()
        )
        candidates = self._members.filter(
            is_in("bucket", [bucket for (bucket,) in buckets])
        )
        matched_keys = candidates.join(
            broadcast_if_small(lookup_keys), self._column, "left_semi"
        )
        return df.join(matched_keys.hint("merge"), self._column, "left_anti")

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64(self._column), self._buckets))
