"""Fingerprints for checking whether saved results came from the same data and settings."""

import hashlib
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Hash `columns` for each row. Vectors are hashed by content, and nulls affect the hash."""
    is_vector = {
        field.name: isinstance(field.dataType, VectorUDT) for field in df.schema
    }
    values = [
        F.unwrap_udt(f"`{c}`") if is_vector[c] else F.col(f"`{c}`") for c in columns
    ]
    return F.xxhash64(*values, *map(F.isnull, values))


def aggregate_fingerprint(hashes: Column) -> Column:
    """Aggregate the non-null hashes of distinct rows, independent of order and partitioning."""
    return F.concat_ws(":", F.count(hashes), F.hex(F.bit_xor(hashes)))


def table_print(table: DataFrame) -> str:
    """Fingerprint a table that may have duplicate rows, independent of order and partitioning."""
    hashes = table.select(row_hash(table, table.columns).alias("hash"))
    # Duplicates would cancel out under XOR. Sums of 22-bit chunks overflow only after 2**41 rows.
    sums = (
        F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(2**22 - 1))
        for bit in (0, 22, 44)
    )
    [stats] = hashes.agg(F.count("*"), *sums).collect()
    return digest(table.dtypes, *stats)


def digest(*parts: object) -> str:
    """Return a hex digest of the `repr` of `parts`, suitable as a directory name."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]
