"""Decoding a list of full VINs, such as a dealer's stock, with the vehicles table.

A VIN's first 11 characters name its vehicle configuration.  VINs that the table
lacks are compared with the vehicles whose keys begin most alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake import settings
from vinlake.operators.marts import KEY, filter_valid_vin

DECODED = ["manufacturer_name", "make", "model", "model_year", "trim"]
MAKER_CODE = 3  # the first characters of a VIN, which name its maker


def decode_vins(inventory: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every row of ``inventory`` (with a ``vin``) with ``found`` and the decoded
    columns of its vehicle, null if there is none.  ``vehicles`` has one row for
    each key at most.

    Rows without a long enough VIN meet no vehicle and are spread over the
    tasks; a VIN that a large part of the rows share is split by adaptive
    execution, as its vehicle is a single row.
    """
    length = settings.VIN_KEY_LENGTH
    key = F.when(F.char_length("vin") >= length, F.substring("vin", 1, length))
    known = filter_valid_vin(vehicles).select(F.col(KEY).alias("_key"), F.struct(*DECODED).alias("_vehicle"))
    rows = inventory.join(known, key == F.col("_key"), "left")
    return rows.select(*inventory.columns, F.col("_key").isNotNull().alias("found"), *(F.col("_vehicle")[c].alias(c) for c in DECODED))


def vehicles_by_beginning(vehicles: DataFrame) -> DataFrame:
    """For every beginning of a vehicle key (from the maker's code to one
    character less than the key): how many vehicles have it, and the
    manufacturer and make that all of them with a value share."""

    def agreed(name: str):
        value = F.nullif(F.col(name), F.lit(""))
        return F.when(F.min(value) == F.max(value), F.min(value)).alias(name)

    lengths = F.sequence(F.lit(MAKER_CODE), F.lit(settings.VIN_KEY_LENGTH - 1))
    beginnings = F.explode(F.transform(lengths, lambda n: F.left(F.col(KEY), n))).alias("prefix")
    rows = filter_valid_vin(vehicles).select(beginnings, "manufacturer_name", "make")
    return rows.groupBy("prefix").agg(F.count("*").alias("candidates"), agreed("manufacturer_name"), agreed("make"))


def decode_by_beginning(missing: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every row of ``missing`` (VINs that ``decode_vins`` does not find) with the
    longest ``prefix`` that some vehicle shares, the number of such vehicles
    (``candidates``), and their manufacturer and make where they agree.

    Each different beginning of a VIN is looked up once, however many rows have it.
    """
    start = F.left(F.col("vin"), F.lit(settings.VIN_KEY_LENGTH - 1))
    wanted = missing.select(start.alias("_start")).distinct().where(F.char_length("_start") >= MAKER_CODE)
    lengths = F.sequence(F.lit(MAKER_CODE), F.char_length("_start"))
    tried = wanted.select("_start", F.explode(F.transform(lengths, lambda n: F.left(F.col("_start"), n))).alias("prefix"))
    found = tried.join(vehicles_by_beginning(vehicles), "prefix")
    longest = found.groupBy("_start").agg(
        F.max_by(F.struct("prefix", "candidates", "manufacturer_name", "make"), F.char_length("prefix")).alias("_best")
    )
    rows = missing.join(longest, start == F.col("_start"), "left")
    return rows.select(
        *missing.columns, "_best.prefix", F.coalesce("_best.candidates", F.lit(0)).alias("candidates"), "_best.manufacturer_name", "_best.make"
    )
