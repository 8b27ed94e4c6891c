"""Tables with one row per key, partitioned by month, that support batch upserts.

An upsert joins the batch with the affected month partitions and rewrites them (copy-on-write).
Its manifest records the current directory of each partition. Reads are plain scans of those
directories, with partition pruning from a filter on the partition column.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit, struct, trunc
from pyspark.sql.types import StructType

from daybeam.functions.columns import sql_per_column, columns_except, pick, quoted
from daybeam.runtime import checkpoint
from daybeam.schema import TIME
from daybeam.sources import files
from daybeam.sources.stored import WRITE_ID_COL, CommitLog

DAY, MONTH = "_day", "filed_under"
_MANIFEST_FILE = "_contents.json"


class Scope(NamedTuple):
    """A subset of a keyed table.

    pick: row filter on the key columns or DAY.
    reaches: partition predicate on the first day of a month; must be true for every month that
        can contain matching rows.
    """

    pick: Callable[[DataFrame], DataFrame] = lambda df: df
    reaches: Callable[[Column], Column] = lambda month: lit(True)


FULL_SCOPE = Scope()


def filter_by_scope(scope: Scope, df: DataFrame, time: str = TIME) -> DataFrame:
    """Apply a scope's row filter to a DataFrame that was not read from a keyed table."""
    return pick(scope.pick(df.withColumn(DAY, col(time).cast("date"))), df.columns)


class KeyedTable(CommitLog):
    """A stored table with one row per key. The keys must include the non-null ``time`` column."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], time: str = TIME
    ):
        super().__init__(spark, path)
        self.keys, self.time = list(keys), time

    def folders(self) -> list[str]:
        """Return the directories holding current partitions, ending with the latest write's."""
        [latest_dir], (_, partitions) = super().folders(), self._contents()
        return [
            *sorted(set(map(self._folder, partitions.values())) - {latest_dir}),
            latest_dir,
        ]

    def read(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Read the current rows within a scope."""
        schema, partitions = self._contents()
        paths = [
            f"{self._folder(write_id)}/{MONTH}={month}"
            for month, write_id in partitions.items()
        ]
        reader = self.spark.read.option("basePath", f"{self.path}/data")
        df = reader.schema(schema.add(WRITE_ID_COL, "string")).parquet(
            *map(files.escape_glob, paths)
        )
        return scope.pick(df.filter(scope.reaches(col(MONTH)))).drop(
            DAY, MONTH, WRITE_ID_COL
        )

    def upsert(
        self, df: DataFrame, batch: str = "", gone: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must be unique by key, and delete the keys in ``gone``.

        Returns the upserted rows, materialised so they are cheap to reuse.
        """
        if not self.exists():
            self._commit(partial(self._write, df, {}), True, batch)
            return self.read()
        df = checkpoint(df)
        keys_df = df.select(self.keys)
        keys_df = keys_df if gone is None else keys_df.union(gone.select(self.keys))
        affected_months = keys_df.agg(collect_set(self._month())).first()[0]
        existing_df = self.read(
            Scope(reaches=lambda month: month.isin(affected_months))
        )
        _, partitions = self._contents()
        unchanged_partitions = {
            month: partitions[month]
            for month in partitions.keys() - map(str, affected_months)
        }
        self._commit(
            partial(
                self._write,
                self._merged(existing_df, df, keys_df),
                unchanged_partitions,
            ),
            True,
            batch,
        )
        return df

    def rewrite(self, scope: Scope, df: DataFrame, batch: str = "") -> None:
        """Replace the rows within a scope with ``df``, rewriting only the changed partitions."""
        df = filter_by_scope(scope, df, self.time)
        deleted_df = None
        if self.exists():
            value_struct = struct(*map(quoted, columns_except(df, self.keys)))
            new_df = df.select(*self.keys, value_struct.alias("_new"))
            old_df = self.read(scope).select(*self.keys, value_struct.alias("_old"))
            changed_df = checkpoint(
                new_df.join(old_df, self.keys, "full").filter("NOT (_new <=> _old)")
            )
            deleted_df = changed_df.filter("_new IS NULL")
            updates_df = changed_df.filter("_new IS NOT NULL")
            df = updates_df.select(*self.keys, "_new.*")
        self.upsert(df, batch, deleted_df)

    def _merged(
        self, existing_df: DataFrame, updates_df: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        return pick(
            existing_df.join(keys_df, self.keys, "anti"), existing_df.columns
        ).unionByName(updates_df)

    def _month(self) -> Column:
        return trunc(col(self.time).cast("date"), "month")

    def _contents(self) -> tuple[StructType, dict[str, str]]:
        [latest_dir] = super().folders()
        manifest = json.loads(
            files.read_text(self.spark, f"{latest_dir}/{_MANIFEST_FILE}")
        )
        return StructType.fromJson(manifest["schema"]), manifest["months"]

    def _write(
        self, df: DataFrame, unchanged_partitions: dict[str, str], output_dir: str
    ) -> None:
        df = df.withColumns({DAY: col(self.time).cast("date"), MONTH: self._month()})
        sorted_df = df.sortWithinPartitions(MONTH, DAY)
        observation = Observation()
        observed_df = sorted_df.observe(
            observation, collect_set(col(MONTH).cast("string")).alias(MONTH)
        )
        observed_df.write.partitionBy(MONTH).parquet(output_dir)
        partitions = unchanged_partitions | dict.fromkeys(
            observation.get[MONTH], output_dir.rpartition("=")[2]
        )
        manifest = {"schema": df.schema.jsonValue(), "months": partitions}
        files.create_marker(
            self.spark, f"{output_dir}/{_MANIFEST_FILE}", json.dumps(manifest)
        )


class RunningTotalsTable(KeyedTable):
    """A keyed table of running totals, where an upsert adds to a key's existing values.

    Columns ending in ``_min`` or ``_max`` keep the minimum or maximum instead.
    """

    def combined(self, df: DataFrame) -> DataFrame:
        """Aggregate partial totals into one row per key."""
        agg_exprs = []
        for name in columns_except(df, self.keys):
            agg_func = name[-3:] if name.endswith(("_min", "_max")) else "sum"
            agg_exprs += sql_per_column(agg_func + "({0})", [name])
        return df.groupBy(self.keys).agg(*agg_exprs)

    def _merged(
        self, existing_df: DataFrame, updates_df: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        partial_totals_df = existing_df.join(updates_df, self.keys, "semi").unionByName(
            updates_df
        )
        return super()._merged(existing_df, self.combined(partial_totals_df), keys_df)
