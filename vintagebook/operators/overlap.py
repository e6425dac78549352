"""How many loans delivered files share, from a small summary of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE_BITS = 14  # 16,384 hashes a file: counts are within 1% in two of three cases


def file_sketches(raw: DataFrame, size_bits: int = SIZE_BITS) -> DataFrame:
    """``archivo, sketch``: a theta sketch of each file's loan numbers.

    Sketches are made where the rows lie and merged, so neither a large file nor
    repeated rows matter. Stored, they let a new file be compared with all
    earlier ones without reading these again.
    """
    return raw.groupBy("archivo").agg(F.theta_sketch_agg("numero_credito", size_bits).alias("sketch"))


def loan_overlap(sketches: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Estimated loans of each two different files and the loans in both.

    With ``others``, only pairs of a file in ``sketches`` and one in ``others``.
    """
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col("archivo").alias(f"file_{name}"), F.col("sketch").alias(f"sketch_{name}"),
                            F.theta_sketch_estimate("sketch").alias(f"loans_{name}"))
    if others is None:
        pairs = side(sketches, "a").join(side(sketches, "b"), F.col("file_a") < F.col("file_b"))
    else:
        pairs = side(sketches, "a").join(side(others, "b"), F.col("file_a") != F.col("file_b"))
    return pairs.select("file_a", "file_b", "loans_a", "loans_b",
                        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).alias("shared"))
