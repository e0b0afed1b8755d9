"""Structure profiles of JSON documents and telemetry payloads.

The sketch of each document is computed where the document lands (a Python
helper); deduplication and counting are Spark
aggregations, with partial aggregation before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.datasets import SILVER_DATASETS, all_paths, field_type
from matchlake.functions.sketch import SHAPES_SCHEMA, payload_shapes, sketch_column
from matchlake.session import new_workspace
from matchlake.sources.telemetry import events


def json_structure(match_docs: DataFrame, all_elements: bool = False) -> DataFrame:
    """Every leaf (path, type) of the match documents and how many documents show it.

    Documents are the bodies of status-200 responses that parse as JSON, every
    fetch counted. By default arrays contribute only their first element.
    """
    docs = match_docs.where((F.col("status") == 200) & F.col("body").isNotNull())
    # Exploded as it comes: a filter on the sketch would have every document sketched twice, by two Python workers a task.
    leaves = docs.select(F.explode(sketch_column(F.col("body"), all_elements)).alias("leaf"))
    return leaves.groupBy(F.col("leaf")[0].alias("path"), F.col("leaf")[1].alias("type_name")).agg(
        F.count("*").alias("docs")
    )


def schema_drift(raw_telemetry: DataFrame) -> DataFrame:
    """Per event type: every key path seen in the payloads, its JSON type and events carrying it.

    Every array element is sketched. Each landed row is reduced on its
    executor to (event type, shape id); only the first row of each shape in a
    batch carries the shape's leaf list. Redeliveries are dropped on the
    narrow (match_id, seq, event_type, shape) rows, events are counted per
    (event type, shape), and the small table of distinct shapes expands the
    counts to leaf paths. The reduced rows are stored, because both steps read
    them and the payloads should be sketched once.
    """
    spark = raw_telemetry.sparkSession
    path = new_workspace(spark, "payload-shapes")
    raw_telemetry.select("match_id", "seq", "payload").mapInPandas(payload_shapes, SHAPES_SCHEMA).write.parquet(path)
    rows = spark.read.schema(SHAPES_SCHEMA).parquet(path)
    per_event = (
        rows.where("is_event")
        .groupBy("match_id", "seq")
        .agg(F.first("event_type").alias("event_type"), F.first("shape").alias("shape"))
    )
    counts = per_event.groupBy("event_type", "shape").agg(F.count("*").alias("events"))
    shapes = (
        rows.where(F.col("leaves").isNotNull())
        .groupBy("shape")
        .agg(F.first("leaves").alias("leaves"))
    )
    leaves = counts.join(shapes, "shape").select("event_type", F.explode("leaves").alias("leaf"), "events")
    return leaves.groupBy(
        "event_type", F.col("leaf")[0].alias("path"), F.col("leaf")[1].alias("type_name")
    ).agg(F.sum("events").cast("bigint").alias("events"))


# 2^13 buckets estimate distinct values with a standard error of about 1%.
DISTINCT_BUCKETS_LOG2 = 13


def silver_profile(raw_telemetry: DataFrame) -> DataFrame:
    """Per silver dataset and column: rows, NULLs, estimated distinct values and the range of numbers.

    The datasets are projections of one event type each, so a single
    aggregation by event type over the parsed events profiles every field of
    all eight. Each task sends eight rows of counters and sketches to the
    shuffle. The result is looked up per dataset column; a dataset without
    rows has counts of 0.
    """
    paths = ["match_id", *[p for p in all_paths() if p != "_T"]]
    numeric = (T.IntegerType, T.LongType, T.DoubleType)
    types = {p: T.StringType() if p == "match_id" else field_type(p) for p in paths}

    def measured(path: str) -> Column:
        value = F.col(path)
        # Hashing an array skips its NULL elements; its JSON text has them.
        hashed = F.xxhash64(F.to_json(value) if isinstance(types[path], T.ArrayType) else value)
        number = value.cast("double") if isinstance(types[path], numeric) else F.lit(None).cast("double")
        return F.struct(
            F.count(value).alias("filled"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), hashed), F.lit(DISTINCT_BUCKETS_LOG2))).alias("distinct"),
            F.min(number).alias("least"),
            F.max(number).alias("most"),
        )

    typed = events(raw_telemetry, all_paths(), types=[d.event_type for d in SILVER_DATASETS])
    by_path = F.create_map(*[x for p in paths for x in (F.lit(p), measured(p))])
    profiles = typed.groupBy("_T").agg(F.count("*").alias("rows"), by_path.alias("measures"))
    columns = [
        (d.name, name, d.event_type, path) for d in SILVER_DATASETS for name, path in (("match_id", "match_id"), *d.columns)
    ]
    listed = raw_telemetry.sparkSession.createDataFrame(columns, "dataset string, column_name string, event_type string, path string")
    found = listed.join(profiles, F.col("event_type") == F.col("_T"), "left").withColumn("m", F.col("measures")[F.col("path")])
    rows = F.coalesce("rows", F.lit(0))
    return found.select(
        "dataset",
        "column_name",
        rows.alias("rows"),
        (rows - F.coalesce("m.filled", F.lit(0))).alias("nulls"),
        F.coalesce("m.distinct", F.lit(0)).cast("double").alias("distinct_values"),
        F.col("m.least").alias("min_number"),
        F.col("m.most").alias("max_number"),
    )
