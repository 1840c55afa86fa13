"""Row hashing and salting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, spark_partition_id, xxhash64
from pyspark.sql.types import IntegralType

from tablewright.functions.names import named


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns, adding null flags because ``xxhash64`` skips nulls."""
    return xxhash64(
        *map(named, df.columns), *(named(name).isNull() for name in df.columns)
    )


def row_salt(df: DataFrame, n_salts: Column) -> Column:
    """Return a salt in ``[0, n_salts)`` that spreads a hot key's rows across tasks.

    The salt hashes the integer columns, which include any ids, and the input partition id, which
    also spreads duplicate rows. Unlike a random salt, it is deterministic across task retries.
    """
    int_cols = [
        named(field.name)
        for field in df.schema
        if isinstance(field.dataType, IntegralType)
    ]
    return pmod(F.hash(spark_partition_id(), *int_cols), n_salts)
