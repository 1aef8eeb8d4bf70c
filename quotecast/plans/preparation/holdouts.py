"""Jobs that assign train quotes to holdouts and folds, deterministically for a given seed."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators import splits
from quotecast.operators.joins import join_dimensions
from quotecast.plans.quotes import mask_holdout_costs
from quotecast.registry import job
from quotecast.sources.csv_files import HeadedFiles
from quotecast.sources.schemas import ASSEMBLY_ID
from quotecast.sources.tables import InputTables


@job()
def row_holdout(
    spark: SparkSession, input_dir: str, *, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Randomly hold out exactly `share` of the train quotes, rounding the row count up."""
    train = InputTables(spark, input_dir)["train_set"]
    [held_out] = splits.sample_row_holdouts(train, "row_no", share, seed=seed)
    return train.select("row_no", ASSEMBLY_ID, held_out.alias("held_out"))


@job()
def shuffle_splits(
    spark: SparkSession,
    input_dir: str,
    *,
    draws: int = 5,
    share: float = 0.2,
    seed: int = 0
) -> DataFrame:
    """Generate independent random splits of the train quotes, each holding out exactly `share`."""
    train = InputTables(spark, input_dir)["train_set"]
    holdout_flags = splits.sample_row_holdouts(
        train, "row_no", share, draws=draws, seed=seed
    )
    assignments = train.select(
        "row_no", F.posexplode(F.array(*holdout_flags)).alias("split", "held_out")
    )
    return assignments.select("split", "row_no", "held_out")


@job()
def group_holdout(
    spark: SparkSession, input_dir: str, *, share: float = 0.3, seed: int = 0
) -> DataFrame:
    """Hold out whole assemblies in random order until their fraction of quotes exceeds `share`.

    Quotes for the same assembly are very similar, so splitting one across sets would leak data.
    """
    train = InputTables(spark, input_dir)["train_set"]
    assembly_split = splits.describe_group_holdouts(
        train, ASSEMBLY_ID, share, seed=seed
    )
    assignments = join_dimensions(
        train, assembly_split, on=ASSEMBLY_ID, row_id="row_no"
    )
    return assignments.select("row_no", ASSEMBLY_ID, "draw_rank", "held_out")


@job()
def repeated_group_holdout(
    spark: SparkSession, input_dir: str, *, draws: int = 10, seed: int = 0
) -> DataFrame:
    """List the assemblies in independent, overlapping holdouts of just over 1/`draws` each."""
    train = InputTables(spark, input_dir)["train_set"]
    share = Fraction(1, draws)
    holdouts = splits.describe_group_holdouts(
        train, ASSEMBLY_ID, share, draws=draws, seed=seed, held_out_only=True
    )
    return holdouts.drop("held_out")


@job()
def kfold_assign(
    spark: SparkSession, input_dir: str, *, folds: int = 10, seed: int = 0
) -> DataFrame:
    """Assign train quotes to disjoint folds using sequential, shuffled and by-assembly k-fold."""
    train = InputTables(spark, input_dir)["train_set"]
    return train.select(
        "row_no",
        ASSEMBLY_ID,
        splits.assign_block_folds(train, F.col("row_no"), folds).alias("block_fold"),
        splits.assign_shuffled_folds(train, "row_no", folds, seed=seed).alias(
            "shuffled_fold"
        ),
        splits.assign_group_folds(ASSEMBLY_ID, folds, seed=seed).alias("group_fold"),
    )


@job()
def predefined_split_mask(
    spark: SparkSession, input_dir: str, *, assemblies: DataFrame | str | None = None
) -> DataFrame:
    """Hold out the given assemblies, by default those in the test set, so runs share a split.

    `assemblies` is a DataFrame or the path of a CSV file with a header, and must have the column
    `tube_assembly_id`. Matching quotes get `fold` 0, a null cost and their log cost in `truth`;
    all others get `fold` -1.
    """
    tables = InputTables(spark, input_dir)
    if isinstance(assemblies, str):
        assemblies = HeadedFiles.find(spark, assemblies).read({ASSEMBLY_ID: "string"})
    holdout_ids = (
        (tables["test_set"] if assemblies is None else assemblies)
        .select(ASSEMBLY_ID)
        .distinct()
    )
    assignments = join_dimensions(
        tables["train_set"],
        holdout_ids.withColumn("fold", F.lit(0)),
        on=ASSEMBLY_ID,
        row_id="row_no",
    )
    masked = mask_holdout_costs(assignments.fillna({"fold": -1}), F.col("fold") == 0)
    return masked.select("row_no", ASSEMBLY_ID, "fold", "cost", "truth")
