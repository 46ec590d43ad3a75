"""Principal component analysis (PCA) of monthly returns across all rules."""

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.numeric import dot_product
from rulescreen.functions.sql import typed_literal, create_literal_df, aliased_exprs
from rulescreen.models.saving import save_and_reload
from rulescreen.session import materialize

MIN_VARIANCE_SHARE = 1e-6
_AXES_SCHEMA = "array<struct<component int, variance_share double, axis array<double>>>"


def compute_return_components(
    metrics: DataFrame, output: str, num_components: int = 3
) -> DataFrame:
    """Fit PCA on the monthly lookback returns of all branches and return each branch's component scores."""
    branches = materialize(metrics.select("branch", "back_returns"))
    model_df = create_literal_df(
        metrics.sparkSession,
        [_fit_pca(branches, num_components)],
        f"means array<double>, axes {_AXES_SCHEMA}",
    )
    model = save_and_reload(model_df, f"{output}/model").first().asDict(recursive=True)

    centered_expr = f"zip_with(back_returns, {typed_literal(model['means'], 'array<double>')}, (g, mean) -> g - mean)"
    exploded_df = branches.selectExpr(
        "*", f"inline({typed_literal(model['axes'], _AXES_SCHEMA)})"
    )
    return exploded_df.select(
        "branch",
        "component",
        *aliased_exprs(score=dot_product(centered_expr, "axis")),
        "variance_share",
    )


def _fit_pca(branches: DataFrame, num_components: int) -> dict[str, list]:
    """Return the monthly ``means`` and the principal ``axes`` that explain at least ``MIN_VARIANCE_SHARE``.

    Each axis is oriented so that its largest-magnitude coordinate is positive.
    """
    if branches.isEmpty():
        return {"means": [], "axes": []}
    vectors = branches.select(array_to_vector(F.col("back_returns")).alias("returns"))
    summary = vectors.select(
        Summarizer.metrics("mean", "variance").summary(vectors.returns)
    ).first()[0]
    axes = []
    if summary.variance.toArray().any():
        model = PCA(k=min(num_components, len(summary.mean)), inputCol="returns").fit(
            vectors
        )
        for variance_share, axis in zip(model.explainedVariance, model.pc.toArray().T):
            if variance_share >= MIN_VARIANCE_SHARE:
                oriented_axis = axis * np.sign(axis[np.abs(axis).argmax()])
                axes.append(
                    {
                        "component": len(axes) + 1,
                        "variance_share": variance_share,
                        "axis": oriented_axis.tolist(),
                    }
                )
    return {"means": summary.mean.toArray().tolist(), "axes": axes}
