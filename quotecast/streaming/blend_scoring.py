"""Score streaming quotes with the saved two-view blend, which may be retrained concurrently.

Training and scoring share only the model directory. Each micro-batch is scored entirely by the
model version that is current when it starts, so a new or rolled-back version takes effect without
a restart. Prices are immutable once visible to readers: a batch replayed after a crash is rescored
only if it was not fully written.
"""

from functools import lru_cache

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotecast.functions.blends import BLENDS
from quotecast.learning.trees import BoostedTrees
from quotecast.plans.modelling import presets
from quotecast.plans.modelling.saved_blend import current_version, train_price_blend
from quotecast.registry import job
from quotecast.reporting import report
from quotecast.sources.commits import CommitLog
from quotecast.sources.schemas import to_ddl
from quotecast.sources.tables import InputTables
from quotecast.streaming.arrivals import TriggerConfig, read_table_stream, run_stream
from quotecast.streaming.sinks import AppendTable
from quotecast.workspace import resolve_output_dir, temporary_scratch

_OUTPUT_COLUMNS = {
    "id": "bigint",
    "model_version": "string",
    **{f"cost_{blend}": "double" for blend in BLENDS},
}


@job(one_hot=presets.TUNED_ONE_HOT, label=presets.TUNED_LABEL, seeds=10)
def stream_blend_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    one_hot: BoostedTrees = presets.QUICK_BOOSTED,
    label: BoostedTrees = presets.QUICK_BOOSTED,
    seeds: int = 2,
    seed: int = 0,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming quotes with the latest saved blend, appending to `blended_prices`.

    Each row has the four blended costs and the `model_version` that produced them. `model_dir` is
    where `train_price_blend` publishes. If omitted, `model` in the output directory is used, and is
    trained with the given settings if it does not exist yet. The dimension tables are reloaded
    for every batch, so an assembly only needs to exist before its quotes arrive.
    """
    output_root = resolve_output_dir(spark, output_dir)
    if model_dir is None:
        model_dir = f"{output_root}/model"
        if CommitLog(spark, model_dir).latest() is None:
            train_params = {
                "one_hot": one_hot,
                "label": label,
                "seeds": seeds,
                "seed": seed,
            }
            train_price_blend(spark, input_dir, model_dir=model_dir, **train_params)
    report(
        "blend scoring", model_dir=model_dir, version=current_version(spark, model_dir)
    )

    sink = AppendTable(
        spark,
        f"{output_root}/blended_prices",
        StructType.fromDDL(to_ddl(_OUTPUT_COLUMNS)),
    )
    load_model = lru_cache(maxsize=1)(PipelineModel.load)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if sink.has(batch_id):
            return
        version = current_version(spark, model_dir)
        model = load_model(f"{model_dir}/{version}")
        with temporary_scratch(spark):
            scored_df = model.transform(batch_df, {model.stages[0].inputDir: input_dir})
            sink.write(scored_df.withColumn("model_version", F.lit(version)), batch_id)
        report("priced batch", batch=batch_id, version=version)

    quotes_df = read_table_stream(InputTables(spark, input_dir), "test_set", pace)
    run_stream(
        quotes_df,
        score_batch,
        mode="append",
        checkpoint=f"{sink.path}_checkpoint",
        pace=pace,
    )
    return sink.read()
