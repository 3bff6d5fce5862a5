"""Principal component analysis (PCA) of the survey items."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from civicmart.codebook import ITEMS
from civicmart.functions.survey import is_credible
from civicmart.models.item_model import ItemScatterMatrix, compute_item_scatter
from civicmart.storage.warehouse import Warehouse

# Loading magnitudes equal to this many decimal places are tied when choosing a component's sign.
_TIE_PLACES = 12


def attitude_components(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    components: int = 4
) -> DataFrame:
    """Return each item's loadings on the leading principal components.

    Uses all waves. Missing values are mean-imputed, and zero-variance items are excluded.
    """
    survey_df = Warehouse(spark, data_dir, warehouse_dir).answers()
    scatter = compute_item_scatter(survey_df.filter(is_credible()), ITEMS)
    return spark.createDataFrame(principal_loadings(scatter, components))


def principal_loadings(scatter: ItemScatterMatrix, components: int) -> pa.Table:
    """Return the leading unit eigenvectors of the correlation matrix.

    Each vector's sign is chosen so that its largest-magnitude entry is positive.
    """
    norms = np.sqrt(scatter.products.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter.products / np.outer(norms, norms)
    )
    eigenvalues = eigenvalues[::-1][:components]
    eigenvectors = eigenvectors.T[::-1][:components]
    for vector in eigenvectors:
        vector *= np.sign(vector[np.abs(vector).round(_TIE_PLACES).argmax()])
    item_count = len(scatter.items)
    return pa.table(
        {
            "component": np.repeat(
                np.arange(1, len(eigenvalues) + 1, dtype=np.int32), item_count
            ),
            "item": pa.array(scatter.items * len(eigenvalues), pa.string()),
            "loading": eigenvectors.ravel(),
            "explained_share": np.repeat(eigenvalues / max(item_count, 1), item_count),
        }
    )
