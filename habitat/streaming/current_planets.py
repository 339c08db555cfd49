"""The stored table of current planets: one row per name with its newest record.

Names are spread over buckets.  A batch of records writes new versions of the
buckets it touches and then an index of the version that each bucket has.  The
index comes last, so a failed batch leaves the table as it was, readers always
see one whole batch, and a batch that was already taken in changes nothing.
Each row also tells in which batch its measures last changed, which makes the
table its own record of changes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitat.operators import ingest
from habitat.schemas import PLANET_FIELDS

BUCKETS = 32
ORDER = ("kafka_timestamp", "offset", "partition", "topic")
SCHEMA = ("Name string, Num_Moons int, Minerals int, Gravity double, Sunlight_Hours double, Temperature double, "
          "Rotation_Time double, Water_Presence int, Colonisable int, source string, kafka_timestamp timestamp, "
          "topic string, partition int, offset bigint, change string, changed_in bigint")
COLUMNS = tuple(part.split()[0] for part in SCHEMA.split(", "))
CHANGE_COLUMNS = ("batch", "Name", "change", *PLANET_FIELDS[1:], "kafka_timestamp")


def _bucket(name: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(buckets)).cast("int")


def _index(spark: SparkSession, root: str) -> tuple[int | None, dict[int, int | None]]:
    """The last batch taken in, and the batch that wrote each bucket (null for empty ones)."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    pattern = path(f"{root}/index/batch=*/_SUCCESS")
    done = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    if not done:
        return None, {}
    last = max(int(d.getPath().getParent().getName().removeprefix("batch=")) for d in done)
    rows = spark.read.schema("bucket int, written bigint").parquet(f"{root}/index/batch={last}").collect()
    return last, {r["bucket"]: r["written"] for r in rows}


def _read(spark: SparkSession, root: str, written: dict[int, int | None]) -> DataFrame:
    paths = [f"{root}/data/batch={batch}/bucket={bucket}" for bucket, batch in written.items() if batch is not None]
    return spark.read.schema(SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SCHEMA)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """All current planets."""
    return _read(spark, root, _index(spark, root)[1])


def find_planets(requests: DataFrame, root: str, name: str = "requested_name") -> DataFrame:
    """The current planets that may be asked for: only the buckets of requested names are read."""
    spark = requests.sparkSession
    written = _index(spark, root)[1]
    if not written:
        return _read(spark, root, {})
    asked = requests.where(F.col(name).isNotNull()).select(_bucket(F.col(name), len(written))).distinct().collect()
    return _read(spark, root, {bucket: written[bucket] for (bucket,) in asked})


def _merge(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """Known planets after a batch, whose newest records stand in ``new`` and whose number in ``batch``."""
    known = known.select("Name", F.struct(*COLUMNS[1:-2]).alias("old"), "change", "changed_in")
    new, old = (F.struct(*(F.col(f"{side}.{c}") for c in ORDER)) for side in ("new", "old"))
    measures = [F.struct(*(F.col(f"{side}.{c}") for c in PLANET_FIELDS[1:])) for side in ("new", "old")]
    unknown = F.col("old").isNull()
    newer = unknown | (F.col("new").isNotNull() & (new > old))
    changed = newer & (unknown | ~measures[0].eqNullSafe(measures[1]))
    merged = arrived.join(known, "Name", "full").select(
        "Name", F.when(newer, F.col("new")).otherwise(F.col("old")).alias("r"),
        F.when(unknown, "new").when(changed, "updated").otherwise(F.col("change")).alias("change"),
        F.when(changed, F.col("batch")).otherwise(F.col("changed_in")).alias("changed_in"))
    return ingest.bind_columns(merged).select("Name", "r.*", "change", "changed_in")


def take_in(records: DataFrame, root: str, batch: int, buckets: int = BUCKETS) -> None:
    """Bring the table up to date with a batch of normalised records.

    ``buckets`` counts for a new table only.  An older record that arrives late
    replaces nothing, and a newer one with equal measures is no change."""
    spark = records.sparkSession
    last, written = _index(spark, root)
    if last is not None and last >= batch:
        return
    written = written or dict.fromkeys(range(buckets))
    place = _bucket(F.col("Name"), len(written))
    arrived = ingest.latest_record_per_name(records).select(
        "Name", F.struct(*COLUMNS[1:-2]).alias("new"),
        F.lit(batch).cast("bigint").alias("batch")).persist()
    try:
        touched = [r[0] for r in arrived.select(place).distinct().collect()]
        if touched:
            known = _read(spark, root, {b: written[b] for b in touched})
            _merge(arrived, known).withColumn("bucket", place).repartition(len(touched), "bucket").write.mode(
                "overwrite").partitionBy("bucket").parquet(f"{root}/data/batch={batch}")
    finally:
        arrived.unpersist()
    written |= dict.fromkeys(touched, batch)
    index = pa.table([pa.array(written.keys(), pa.int32()), pa.array(written.values(), pa.int64())], ["bucket", "written"])
    spark.createDataFrame(index).coalesce(1).write.mode("overwrite").parquet(f"{root}/index/batch={batch}")


def changes(spark: SparkSession, root: str) -> DataFrame:
    """What each batch changed: planets that were new in it or had other measures after it."""
    if not any(batch is not None for batch in _index(spark, root)[1].values()):
        return spark.createDataFrame([], f"batch bigint, {SCHEMA}").select(*CHANGE_COLUMNS)
    stored = spark.read.schema(f"{SCHEMA}, batch bigint, bucket int").parquet(f"{root}/data")
    return stored.where(F.col("changed_in") == F.col("batch")).select(*CHANGE_COLUMNS)
