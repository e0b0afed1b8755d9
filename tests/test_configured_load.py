"""Configured warehouse loads: named transforms, listed columns, and their errors. All payloads are made up."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchlake import jobs, schemas
from matchlake.operators import sql
from matchlake.operators.movement import vehicle_trips
from matchlake.operators.silver import silver_dataset
from matchlake.operators.warehouse import register_transform
from matchlake.plans.warehouse import load_configured
from matchlake.sources import tables

from .oracle import assert_same

RUN_TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
PICKUP = '{"_T":"LogItemPickup","_D":"2026-03-02T00:00:00Z","character":{"name":"p","zone":["a"]},"item":{"category":"c"}}'


def pickups(spark):
    raw = spark.createDataFrame([("m", 0, dt.datetime(2026, 3, 2), PICKUP)], schemas.TELEMETRY_SCHEMA)
    return silver_dataset(raw, "log_item_pickup")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_default_configuration_matches_sql(spark, tables_root, folder):
    tables_dir = f"{tables_root}/{folder}"
    assert_same(jobs.load_configured_dataset(spark, tables_dir), sql.load("load_configured_dataset"), tables_dir)


def test_transforms_apply_in_order_and_zones_stay_without_one(spark):
    @register_transform("shout")
    def shout(df):
        return df.withColumn("category", F.upper("category"))

    path = f"{tempfile.mkdtemp(prefix='configured-')}/table"
    table = load_configured(spark, pickups(spark), path, "log_item_pickup", RUN_TS, ["shout"], ["category", "zone", "match_id"])
    assert [tuple(r) for r in table.collect()] == [("C", ["a"], "m")]


def test_unknown_transform_writes_nothing(spark):
    path = f"{tempfile.mkdtemp(prefix='configured-')}/table"
    with pytest.raises(KeyError, match="no_such"):
        load_configured(spark, pickups(spark), path, "log_item_pickup", RUN_TS, ["normalize_zone", "no_such"], ["zone"])
    assert not os.path.exists(path)


@pytest.mark.parametrize("seconds", [1, 60, 10**9])
def test_trips_do_not_depend_on_the_chunk_length(spark, tables_root, seconds):
    tables_dir = f"{tables_root}/sf0.01"
    assert_same(vehicle_trips(tables.read_telemetry(spark, tables_dir), seconds), sql.load("vehicle_trips"), tables_dir)
