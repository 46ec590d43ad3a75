"""K-means clustering of rules by trading style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.numeric import array_mean, array_sum
from rulescreen.functions.sql import (
    evaluate_once,
    typed_literal,
    create_literal_df,
    aliased_exprs,
)
from rulescreen.models.saving import save_and_reload
from rulescreen.session import materialize, repartition_by_keys

STYLE_FEATURES = ("mean_gross", "volatility", "days_in_market")
_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centers array<array<double>>"
)
_MAX_ATTEMPTS = 10


def cluster_by_style(
    monthly_df: DataFrame, output: str, num_clusters: int = 8
) -> DataFrame:
    """Cluster all branches by their standardized mean return, volatility and fraction of days in the market."""
    features_df = materialize(_compute_style_features(monthly_df))
    stat_exprs = [
        F.array(*map(agg_func, STYLE_FEATURES)) for agg_func in (F.mean, F.stddev_pop)
    ]
    means, stddevs = features_df.select(*stat_exprs).first()
    points = features_df.groupBy(
        *aliased_exprs(point=_standardize_expr(means, stddevs))
    ).agg(*aliased_exprs(weight="double(count(*))"))
    model_params = {
        "means": means,
        "deviations": stddevs,
        "centers": _fit_cluster_centers(materialize(points), num_clusters),
    }
    model = save_and_reload(
        create_literal_df(monthly_df.sparkSession, [model_params], _MODEL_SCHEMA),
        f"{output}/model",
    ).first()

    squared_distance = array_sum("zip_with(point, center, (p, c) -> pow(p - c, 2))")
    distances_expr = f"transform({typed_literal(model.centers, 'array<array<double>>')}, center -> {squared_distance})"
    return (
        features_df.select(
            "*", evaluate_once(point=_standardize_expr(model.means, model.deviations))
        )
        .select("*", *aliased_exprs(distances=distances_expr))
        .select(
            "branch",
            *STYLE_FEATURES,
            *aliased_exprs(
                cluster="int(array_position(distances, array_min(distances))) - 1"
            ),
        )
    )


def _compute_style_features(monthly_df: DataFrame) -> DataFrame:
    """Compute style features per branch, sorting before summing so that identical data gives identical features."""
    sum_squares = array_sum("transform(gross, g -> pow(g - mean_gross, 2))")
    return (
        repartition_by_keys(monthly_df, "branch")
        .groupBy("branch")
        .agg(
            *aliased_exprs(
                gross="sort_array(collect_list(gross_return))",
                shares="sort_array(collect_list(days_in_market))",
            )
        )
        .select(
            "*",
            evaluate_once(
                mean_gross=array_mean("gross"), days_in_market=array_mean("shares")
            ),
        )
        .select(
            "branch",
            "mean_gross",
            *aliased_exprs(volatility=f"sqrt({sum_squares} / size(gross))"),
            "days_in_market",
        )
    )


def _standardize_expr(means: list[float], stddevs: list[float]) -> str:
    mean, stddev = (
        typed_literal(values, "array<double>") + "[i]" for values in (means, stddevs)
    )
    return f"transform(array({', '.join(STYLE_FEATURES)}), (x, i) -> coalesce(try_divide(x - {mean}, {stddev}), 0D))"


def _fit_cluster_centers(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means on distinct weighted points and return the centers of exactly ``num_clusters`` non-empty clusters.

    If there are at most ``num_clusters`` points, return the points themselves.
    """
    first_rows = points.take(num_clusters + 1)
    if len(first_rows) <= num_clusters:
        return sorted(row.point for row in first_rows)
    vectors = points.select(array_to_vector(F.col("point")).alias("features"), "weight")
    for seed in range(_MAX_ATTEMPTS):
        # Unlike random initialization, k-means|| can return too few centers when a few points carry most of the weight.
        init_mode = "random" if seed else "k-means||"
        model = KMeans(
            k=num_clusters,
            weightCol="weight",
            initMode=init_mode,
            seed=seed,
            maxIter=100,
            tol=0.005,
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return sorted(center.tolist() for center in model.clusterCenters())
    raise RuntimeError(f"No attempt gave {num_clusters} non-empty clusters.")
