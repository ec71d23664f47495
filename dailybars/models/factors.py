"""Principal components of all assets' daily returns: the leading right singular vectors of the return matrix."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dailybars.models.vectors import Vectors

# Relative to the largest eigenvalue: smaller eigenvalues are rounding noise, and smaller residuals have converged.
TOLERANCE = 1e-11
OVERSAMPLING = 61


def principal_components(vectors: Vectors, n_components: int = 3) -> DataFrame:
    """Return each component's `score` per date and its share of the total sum of squares.

    The matrix has one row per symbol but only one column per date, and its rank caps the number of components.
    Each pass multiplies one block of basis vectors by its date-by-date Gram matrix, which is never materialized.
    """
    n_days = len(vectors.calendar)
    eigenvalues, eigenvectors = _block_krylov(vectors, n_components)
    leading = [
        i
        for i in np.argsort(-eigenvalues)[:n_components]
        if eigenvalues[i] > TOLERANCE * eigenvalues.max()
    ]
    table = pa.table(
        {
            "component": np.repeat(
                np.arange(1, len(leading) + 1, dtype=np.int32), n_days
            ),
            "date": pa.array(np.tile(vectors.calendar, len(leading)), pa.date32()),
            "score": np.array(
                [_normalize_sign(eigenvectors[:, i]) for i in leading], dtype=float
            ).ravel(),
            "explained_share": np.repeat(eigenvalues[leading] / vectors.count, n_days),
        }
    )
    return vectors.rows.sparkSession.createDataFrame(table)


def _block_krylov(vectors: Vectors, n_components: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix's eigenvalues (ascending) and eigenvectors, of which the last `n_components` have converged.

    Each pass extends the basis by one block, so in the worst case it spans all dates and the result is exact.
    """
    n_days = len(vectors.calendar)
    basis = products = np.zeros((n_days, 0))
    eigenvalues, eigenvectors = np.zeros(0), basis
    product = np.random.default_rng(0).standard_normal(
        (n_days, n_components + OVERSAMPLING)
    )
    while basis.shape[1] < n_days:
        block = np.linalg.qr(np.hstack([basis, product])).Q[:, basis.shape[1] :]
        product = vectors.total(partial(_gram_product, block), block.shape)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        eigenvectors = basis @ rotation
        residuals = np.linalg.norm(
            products @ rotation - eigenvectors * eigenvalues, axis=0
        )
        if residuals[-n_components:].max() <= TOLERANCE * eigenvalues[-1]:
            break
    return eigenvalues, eigenvectors


def _gram_product(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    return block.T @ (block @ basis)


def _normalize_sign(eigenvector: np.ndarray) -> np.ndarray:
    """Make the largest-magnitude entry positive, using the first if several tie within rounding error."""
    magnitudes = np.abs(eigenvector)
    return eigenvector * np.sign(
        eigenvector[np.argmax(magnitudes >= magnitudes.max() * (1 - TOLERANCE))]
    )
