"""Tables persisted across runs."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from quotecast import filesystem
from quotecast.fingerprints import aggregate_fingerprint
from quotecast.operators.reshaping import stack
from quotecast.sources.commits import CommitLog
from quotecast.workspace import create_small_df

_MEMBER_DDL = "id bigint, prediction double, fold int, member string"


class IncompleteTableError(FileNotFoundError):
    """A saved table is missing, or the run that wrote it stopped before it was whole."""


def get_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites a previous job's output at `path`."""
    filesystem.validate_overwrite_path(frame.sparkSession, path)
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def save_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = (), **options: object
) -> None:
    """Write `frame` as Parquet with the given writer `options`, overwriting any existing table."""
    get_overwrite_writer(frame, path).options(**options).partitionBy(
        *partition_by
    ).parquet(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether the table at `path` has the `_SUCCESS` marker, which Spark writes last."""
    return filesystem.exists(spark, f"{path}/_SUCCESS")


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved table, raising `IncompleteTableError` if it is missing or incomplete."""
    if not is_saved(spark, path):
        raise IncompleteTableError(
            f"no complete table is saved at {path}; build it again"
        )
    return spark.read.parquet(path)


class StoredMember(NamedTuple):
    """An ensemble member's `version` directory and the fingerprint of its `folds`, if any."""

    version: str
    folds: str | None


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a store's ordered `members`, unaffected by later writes."""

    spark: SparkSession
    path: str
    members: Mapping[str, StoredMember]

    def rows(self, members: Sequence[str] | None = None) -> DataFrame:
        """Return the stored rows of `members` (default: all), reading only their partitions."""
        members_by_version = defaultdict(list)
        for name in self.members if members is None else members:
            if name not in self.members:
                raise IncompleteTableError(
                    f"the store at {self.path} has no member {name}"
                )
            members_by_version[self.members[name].version].append(name)
        reader = self.spark.read.schema(_MEMBER_DDL)
        version_dfs = [
            reader.parquet(f"{self.path}/{version}").filter(F.col("member").isin(names))
            for version, names in members_by_version.items()
        ]
        return stack(version_dfs or [create_small_df(self.spark, [], _MEMBER_DDL)])


@dataclass(frozen=True)
class MemberStore:
    """A versioned store of base model predictions, partitioned by ensemble member.

    Each row has `id`, `member` and `prediction`, plus `fold` for out-of-fold predictions.
    Writes are atomic across members: after a crash, readers see the previous snapshot.
    Superseded versions are retained for readers that are still using them.
    """

    spark: SparkSession
    path: str

    def write(self, predictions_df: DataFrame) -> None:
        """Upsert the members in `predictions_df`, replacing all their rows and keeping the others.

        Nulls are stored too, so a member with only null predictions still replaces its old rows.
        """
        staged_members = self._written(predictions_df)
        self._log.publish(
            dict(sorted({**self.snapshot().members, **staged_members}.items()))
        )

    def write_run(self, predictions_df: DataFrame, members: Sequence[str]) -> None:
        """Replace the store's contents with exactly `members`, in the given order."""
        staged_members = self._written(predictions_df)
        if set(staged_members) != set(members):
            raise ValueError(
                f"the run has the members {sorted(staged_members)}, not {sorted(members)}"
            )
        self._log.publish({name: staged_members[name] for name in members})

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the store as of the latest commit."""
        entries = (self._log.latest() or {}).items()
        return Snapshot(
            self.spark,
            self.path,
            {name: StoredMember(*entry) for name, entry in entries},
        )

    def read(self, members: Sequence[str] | None = None) -> DataFrame:
        """Return the non-null predictions of `members` (default: all)."""
        non_null_df = self.snapshot().rows(members).filter(F.isnotnull("prediction"))
        return non_null_df.select("id", "member", "prediction")

    def _written(self, predictions_df: DataFrame) -> dict[str, StoredMember]:
        """Stage a new, uncommitted version and return the metadata of its members."""
        version = self._log.new_version()
        fold = F.col("fold") if "fold" in predictions_df.columns else F.lit(None)
        output_df = predictions_df.select(
            "id", "prediction", fold.cast("int").alias("fold"), "member"
        )
        output_df.write.partitionBy("member").parquet(f"{self.path}/{version}")

        staged_df = self.spark.read.schema(_MEMBER_DDL).parquet(
            f"{self.path}/{version}"
        )
        fold_fingerprint = aggregate_fingerprint(
            F.when(F.isnotnull("fold"), F.xxhash64("id", "fold"))
        )
        fingerprints = (
            staged_df.groupBy("member")
            .agg(F.when(F.count("fold") > 0, fold_fingerprint))
            .collect()
        )
        return {
            name: StoredMember(version, fingerprint)
            for name, fingerprint in fingerprints
        }

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)
