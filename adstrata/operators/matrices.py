"""Distributed inversion of matrices that are too large for a single task."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstrata.operators.joins import join_summary, union_by_name
from adstrata.session import materialize

BAND_SIZE = 512


def invert_matrices(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Invert one matrix per key. Input and output use sparse coordinate format (`row`, `column`, `value`).

    Uses tiled Gauss-Jordan elimination. Indices are hashed into bands of about `BAND_SIZE`, and each iteration
    eliminates one band, so a task needs only four tiles regardless of matrix size. Rows are never swapped, so
    the matrix must be diagonally dominant; in return, structural zeros without fill-in stay exactly zero.
    """
    num_bands = F.ceil(F.count("*") / BAND_SIZE).alias("bands")
    state = materialize(
        join_summary(
            entries, entries.where("row = column").groupBy(*keys).agg(num_bands), keys
        )
    )
    inverses = []
    for band in range(state.agg(F.zeroifnull(F.max("bands"))).first()[0]):
        inverses.append(state.where(F.col("bands") == band))
        state = materialize(
            _eliminate(state.where(F.col("bands") > band), [*keys, "bands"], band)
        )
    return union_by_name(*inverses, state).drop("bands")


def _eliminate(entries: DataFrame, keys: Sequence[str], pivot_band: int) -> DataFrame:
    """Eliminate one band, replicating the entries in its rows and columns to every tile that depends on them."""

    def update_tile(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        rows, row_labels = pd.factorize(pdf["row"])
        columns, column_labels = pd.factorize(pdf["column"])
        matrix = np.zeros((len(row_labels), len(column_labels)))
        matrix[rows, columns] = pdf["value"]
        for row, column in zip(
            rows[pdf["is_pivot"]], columns[pdf["is_pivot"]], strict=True
        ):
            factors = matrix[:, column].copy()
            matrix[:, column], matrix[row, column] = 0, 1
            matrix[row] /= factors[row]
            factors[row] = 0
            matrix -= np.outer(factors, matrix[row])

        tile_rows = np.unique(rows[pdf["own_row"]])
        tile_columns = np.unique(columns[pdf["own_column"]])
        tile = matrix[np.ix_(tile_rows, tile_columns)]
        row_idx, col_idx = tile.nonzero()
        labels = {
            "row": row_labels[tile_rows[row_idx]],
            "column": column_labels[tile_columns[col_idx]],
        }
        return pd.DataFrame(
            {
                **dict(zip(keys, key, strict=False)),
                **labels,
                "value": tile[row_idx, col_idx],
            }
        )

    replicated = entries.withColumn(
        "is_pivot", F.expr(f"row = column AND pmod(hash(row), bands) = {pivot_band}")
    )
    for axis in ("row", "column"):
        entry_band = F.pmod(F.hash(axis), "bands")
        target_tiles = F.when(
            entry_band == pivot_band, F.sequence(F.lit(0), F.col("bands") - 1)
        ).otherwise(F.array(entry_band))
        replicated = replicated.withColumn(f"tile_{axis}", F.explode(target_tiles))
        replicated = replicated.withColumn(
            f"own_{axis}", entry_band == F.col(f"tile_{axis}")
        )
    return replicated.groupBy(*keys, "tile_row", "tile_column").applyInPandas(
        update_tile, entries.schema
    )
