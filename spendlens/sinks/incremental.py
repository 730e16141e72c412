"""Plain Parquet tables that are updated incrementally, applying each batch exactly once.

Each table supports a single writer at a time. The writer can be interrupted at any point and safely restarted.
"""

from collections.abc import Callable, Sequence
from itertools import batched, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens import storage
from spendlens.operators.batches import (
    LANDED_MONTH,
    Batch,
    is_in_batches,
    list_monthly_batches,
)
from spendlens.sinks.tables import write_with_concurrent_writers, write_table

ASIDE = "aside"

# Compact a merge-on-read table's layers once this many are of similar size.
_LAYERS_PER_COMPACTION = 6
# Written layers are named by number. Months still staged in ``incoming`` use this prefix, e.g. m201710.
_STAGED = "m"
# Sentinel month for the ``incoming`` partition that holds rows excluded from the merge.
_NO_MONTH = 0


class SettingsMismatchError(ValueError):
    """Raised when a job would add to results that were computed with different settings."""


def pin_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Record the settings that the results in ``folder`` depend on, and raise if a previous run used different values."""
    recorded_settings = dict(
        entry.split("=", 1) for entry in storage.list_names(spark, f"{folder}/settings")
    )
    for name, value in settings.items():
        if name not in recorded_settings:
            storage.touch(spark, f"{folder}/settings/{name}={value}")
        elif recorded_settings[name] != str(value):
            raise SettingsMismatchError(
                f"{folder} was built with {name}={recorded_settings[name]}, not {name}={value}. Use a new output folder."
            )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    parsed_schema = StructType.fromDDL(schema)
    if storage.exists(spark, path):
        return (
            spark.read.schema(parsed_schema).parquet(path).select(*parsed_schema.names)
        )
    return spark.range(0).to(parsed_schema).limit(0)


def append_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a micro-batch to the table at ``path``. A replayed batch overwrites its own partition."""
    return write_table(df, path, f"batch_id={batch_id}", partition_by)


def read_appended_batches(
    spark: SparkSession, path: str, schema: str, before_batch: int | None = None
) -> DataFrame:
    """Read the batches written by :func:`append_batch`, optionally only those before ``before_batch``."""
    df = read_or_empty(spark, path, f"{schema}, batch_id bigint")
    return (
        df if before_batch is None else df.filter(F.col("batch_id") < before_batch)
    ).drop("batch_id")


class BatchLog:
    """A folder with one empty marker file for each batch that has completed a given stage."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def names(self) -> set[str]:
        """Return the names of the recorded batches."""
        return set(storage.list_names(self._spark, self.folder))

    def missing(self, batches: Sequence[Batch]) -> list[Batch]:
        """Return the ``batches`` that have not been recorded."""
        recorded_names = self.names()
        return [batch for batch in batches if batch.name not in recorded_names]

    def record(self, name: str) -> None:
        """Mark a batch as having completed this stage."""
        storage.touch(self._spark, f"{self.folder}/{name}")


class _Version(NamedTuple):
    """A snapshot of a merge-on-read table: its version number, its layers (oldest first) and the batch it added."""

    number: int
    layers: tuple[str, ...]
    batch: str

    @classmethod
    def named(cls, name: str) -> "_Version":
        batch, number, layers = name.rsplit("@", 2)
        return cls(int(number), tuple(layers.split("+")), batch)

    @property
    def name(self) -> str:
        return f"{self.batch}@{self.number}@{'+'.join(self.layers)}"

    @property
    def written_layers(self) -> tuple[str, ...]:
        return tuple(layer for layer in self.layers if not layer.startswith(_STAGED))

    @property
    def has_staged_months(self) -> bool:
        return self.written_layers != self.layers


class MergeOnReadTable:
    """A table under ``folder`` where each batch adds a layer holding only its changes. Layers are merged on read.

    ``combine`` receives the rows of any consecutive batches, possibly including its own earlier output, and
    returns the rows to keep. Once several of the newest layers are of similar size, they are compacted
    into one. This keeps the layer count low, and each row is rewritten only a logarithmic number of times.

    A new layer is written to an unused folder and committed by creating a single empty marker file whose
    name lists the batch and all current layers. Commits are therefore atomic: an interrupted batch is
    either fully applied or not at all, which makes even additive merges safe to restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.folder = folder
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._log = BatchLog(spark, f"{folder}/applied_batches")

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df`` to avoid merging the rest."""
        current_version = self._versions()[-1]
        df = self._rows_in(current_version.layers)
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        if len(current_version.layers) > 1 or current_version.has_staged_months:
            df = self._combine(df)
        return df.select(*self._schema.names)

    def merge(self, batch_name: str, changes_df: DataFrame) -> None:
        """Apply the batch ``batch_name`` unless it has already been committed."""
        *previous_versions, current_version = self._versions()
        if any(
            version.batch == batch_name
            for version in (*previous_versions, current_version)
        ):
            return
        retained_layers = self._kept_apart(current_version.written_layers)
        df = changes_df.select(*self._schema.names)
        if layers_to_compact := current_version.layers[len(retained_layers) :]:
            df = self._rows_in(layers_to_compact).unionByName(df)
        new_layer = next(
            number
            for number in map(str, count())
            if number not in current_version.layers
        )
        write_table(
            self._combine(df).to(self._schema), f"{self.folder}/layers", new_layer
        )
        self._log.record(
            _Version(
                current_version.number + 1, (*retained_layers, new_layer), batch_name
            ).name
        )

    def merge_by_month(
        self,
        source_df: DataFrame,
        months_per_layer: int = 1,
        aside: Column | None = None,
    ) -> DataFrame:
        """Apply each new or changed month of ``source_df``, oldest first.

        A changed month is reapplied in full, so ``combine`` must ignore rows it has already seen.
        The input is first staged in ``folder/incoming``, partitioned by month, to avoid a full scan per month.

        If ``combine`` barely reduces a month's row count, increase ``months_per_layer``. Each month is still committed
        separately, but from its staging location, and the last month of the group compacts them all. Staged months
        are listed in the version's file name, which has room for about a dozen.

        Rows where ``aside`` is not null are excluded from the merge and returned with that value. They remain readable
        until the next call. They are staged in the same pass as the months, which avoids another scan.
        """
        flagged_df = source_df.withColumn(
            ASIDE, F.lit(None).cast("string") if aside is None else aside
        )
        flagged_df = flagged_df.to(
            StructType(
                [
                    *self._schema,
                    flagged_df.schema[LANDED_MONTH],
                    flagged_df.schema[ASIDE],
                ]
            )
        )
        is_excluded = F.col(ASIDE).isNotNull()
        valid_df = source_df if aside is None else source_df.filter(aside.isNull())
        versions = self._versions()
        applied_names = {version.batch for version in versions}
        pending_batches = [
            batch
            for batch in list_monthly_batches(valid_df)
            if batch.name not in applied_names
        ]
        if not pending_batches:
            return flagged_df.filter(is_excluded).drop(LANDED_MONTH)
        if versions[-1].has_staged_months:
            # An interrupted run left committed data in the staging folder. Compact it before the folder is overwritten.
            self.merge(f"resumed-{versions[-1].number}", self._rows_in(()))
        partition_month = F.when(is_excluded, _NO_MONTH).otherwise(F.col(LANDED_MONTH))
        pending_df = flagged_df.filter(
            is_excluded | is_in_batches(pending_batches)
        ).withColumn(LANDED_MONTH, partition_month)
        staged_df = write_with_concurrent_writers(
            pending_df, self.folder, "incoming", [LANDED_MONTH]
        )
        for *earlier_batches, last_batch in batched(pending_batches, months_per_layer):
            for batch in earlier_batches:
                self._apply_in_place(batch)
            self.merge(last_batch.name, staged_df.filter(is_in_batches([last_batch])))
        return staged_df.filter(F.col(LANDED_MONTH) == _NO_MONTH).drop(LANDED_MONTH)

    def _apply_in_place(self, batch: Batch) -> None:
        current_version = self._versions()[-1]
        self._log.record(
            _Version(
                current_version.number + 1,
                (*current_version.layers, f"{_STAGED}{batch.month}"),
                batch.name,
            ).name
        )

    def _versions(self) -> list[_Version]:
        return [_Version(0, (), ""), *sorted(map(_Version.named, self._log.names()))]

    def _paths(self, layers: Sequence[str]) -> list[str]:
        return [
            (
                f"{self.folder}/incoming/{LANDED_MONTH}={layer.removeprefix(_STAGED)}"
                if layer.startswith(_STAGED)
                else f"{self.folder}/layers/{layer}"
            )
            for layer in layers
        ]

    def _rows_in(self, layers: Sequence[str]) -> DataFrame:
        if not layers:
            return self._spark.range(0).to(self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*self._paths(layers))

    def _kept_apart(self, layers: tuple[str, ...]) -> tuple[str, ...]:
        """Return the layers to exclude from compaction, which starts at the first layer that is small relative to all newer ones combined."""
        sizes = [
            storage.get_folder_size(self._spark, path) for path in self._paths(layers)
        ]
        for start, size in enumerate(sizes):
            if (
                sum(sizes[start + 1 :]) >= (_LAYERS_PER_COMPACTION - 1) * size
                and len(sizes) - start >= _LAYERS_PER_COMPACTION
            ):
                return layers[:start]
        return layers
