"""Load ensemble member predictions in wide format from input tables or member stores."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.operators.reshaping import stack
from quotecast.sources.schemas import BOOSTED_MEMBERS, FOREST_MEMBERS
from quotecast.sources.stores import IncompleteTableError, MemberStore
from quotecast.sources.tables import InputTables

MEMBER_TABLES = ("meta_forest", "meta_boosted")
ALL_MEMBERS = (*FOREST_MEMBERS, *BOOSTED_MEMBERS)


class FoldMismatchError(ValueError):
    """Raised when merged members disagree on folds, so no fold would be held out from them all."""


def merge_members(prediction_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return one row per quote `id` with the member columns of all inputs, null where missing.

    Duplicate rows are identical, so a single aggregation both deduplicates and merges the tables.
    The same plan works on streams, where it is idempotent under redelivery.
    """
    predictions = stack(prediction_dfs)
    member_cols = [
        column for column in predictions.columns if column not in ("row_id", "set_name")
    ]
    quote_id = F.expr("if(set_name = 'train', -row_id, row_id) AS id")
    by_quote = sizing.repartition_by_size(
        predictions.select(quote_id, *member_cols), "id"
    ).groupBy("id")
    return by_quote.agg(*(F.max(member).alias(member) for member in member_cols))


@dataclass(frozen=True)
class MemberPredictions:
    """One row per quote `id` with its `fold`; `columns[i]` holds the predictions of `names[i]`."""

    rows: DataFrame
    names: Sequence[str]
    columns: Sequence[str]


def load_member_predictions(
    tables: InputTables,
    table_names: Sequence[str] = MEMBER_TABLES,
    stores: Sequence[str] = (),
) -> MemberPredictions:
    """Merge the member stores at the paths in `stores`, falling back to the named input tables."""
    if stores:
        store_paths = [stores] if isinstance(stores, str) else stores
        return merge_member_stores(
            [MemberStore(tables.spark, path) for path in store_paths]
        )
    predictions = merge_members([tables[name] for name in table_names])
    names = predictions.columns[1:]
    return MemberPredictions(
        predictions.withColumn("fold", F.lit(None).cast("int")), names, names
    )


def merge_member_stores(stores: Sequence[MemberStore]) -> MemberPredictions:
    """Merge the current members of all stores in a single aggregation.

    A name already used by an earlier store is suffixed with `@<store number>`. Members may be
    missing quotes or folds, but conflicting fold assignments raise `FoldMismatchError`.
    """
    names, prediction_dfs, fold_fingerprints = [], [], set()
    for store_number, store in enumerate(stores, 1):
        snapshot = store.snapshot()
        if not snapshot.members:
            raise IncompleteTableError(f"no predictions are saved at {store.path}")
        member_index = (
            F.array_position(F.lit(list(snapshot.members)), F.col("member"))
            + len(names)
            - 1
        )
        prediction_dfs.append(snapshot.rows().withColumn("place", member_index))
        names += [
            f"{name}@{store_number}" if name in names else name
            for name in snapshot.members
        ]
        fold_fingerprints |= {
            member.folds for member in snapshot.members.values() if member.folds
        }

    by_quote = stack(prediction_dfs).groupBy("id")
    if len(fold_fingerprints) > 1:
        mismatch_count = (
            by_quote.agg(F.expr("min(fold) != max(fold) AS torn"))
            .filter("torn")
            .count()
        )
        if mismatch_count:
            raise FoldMismatchError(
                f"the stored members disagree on the folds of {mismatch_count} quotes"
            )
    columns = [f"member_{index}" for index in range(len(names))]
    pivot_exprs = (
        f"max(if(place = {index}, prediction, null)) AS {column}"
        for index, column in enumerate(columns)
    )
    return MemberPredictions(
        by_quote.agg(*map(F.expr, [*pivot_exprs, "max(fold) AS fold"])), names, columns
    )
