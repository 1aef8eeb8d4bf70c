"""Price prediction with trees that distinguish missing values from 0."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.labels import LOG
from quotecast.learning.trees import BoostedTrees
from quotecast.operators.cleaning import null_counts
from quotecast.operators.matrix import FEATURES_COL, pack_dense
from quotecast.operators.reshaping import NAME_COL, get_numeric_columns
from quotecast.plans.features import views
from quotecast.plans.modelling.steps import filter_labelled, write_submission
from quotecast.plans.quotes import get_all_quotes, with_label
from quotecast.plans.star import PASSTHROUGH_COLUMNS
from quotecast.registry import job
from quotecast.reporting import report
from quotecast.sources.tables import InputTables
from quotecast.workspace import materialize, resolve_output_dir

_TUNED_BOOSTED = BoostedTrees(
    rounds=800, rate=0.3, depth=7, row_share=0.8, feature_share=0.1
)
_QUICK_BOOSTED = replace(
    _TUNED_BOOSTED, rounds=10, rate=0.5, depth=5, feature_share=0.5, bins=32
)


@job(trees=_TUNED_BOOSTED)
def missing_aware_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    trees: BoostedTrees = _QUICK_BOOSTED,
    seed: int = 0,
) -> DataFrame:
    """Predict all quote prices with boosted trees that learn a split direction for missing values.

    Categories are target-encoded with the mean, count and standard deviation of cost, and numeric
    values are not imputed. `n_missing` counts a quote's missing features. `cost_if_zero` is the
    same model's prediction with those set to 0, which shows where zero imputation matters.
    """
    tables = InputTables(spark, input_dir)
    view = materialize(
        views.build_unimputed_view(with_label(get_all_quotes(tables)), tables)
    )
    feature_cols = get_numeric_columns(view, PASSTHROUGH_COLUMNS)
    missing_counts = dict(
        null_counts(view, feature_cols).select(NAME_COL, "n_null").collect()
    )
    report("missing values", **missing_counts)
    cols_with_nulls = [name for name in feature_cols if missing_counts[name]]

    n_missing = F.expr(
        " + ".join(["0", *(f"int(`{name}` IS NULL)" for name in cols_with_nulls)])
    )
    df = pack_dense(
        view.withColumn("n_missing", n_missing),
        feature_cols,
        keep=feature_cols,
        routed=cols_with_nulls,
    )
    model = replace(trees, seed=seed).fit(filter_labelled(df))
    zero_filled_df = (
        model.predict(df, "as_given").drop(FEATURES_COL).fillna(0, cols_with_nulls)
    )
    predictions = model.predict(
        pack_dense(zero_filled_df, feature_cols, routed=cols_with_nulls), "if_zero"
    )
    cost_cols = {
        "cost": LOG.price(F.col("as_given")),
        "cost_if_zero": LOG.price(F.col("if_zero")),
    }
    prices = materialize(
        predictions.withColumns(cost_cols).select("id", "n_missing", *cost_cols)
    )
    write_submission(prices, resolve_output_dir(spark, output_dir))
    return prices
