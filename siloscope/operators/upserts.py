"""Keyed tables with upsert support and one current row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siloscope.functions.values import is_true
from siloscope.operators.cleaning import newest
from siloscope.session import checkpoint
from siloscope.sources.storage import Workspace

_BATCH_COLUMN = "_batch"


class KeyedTable:
    """A table deduplicated by key, keeping the row from the latest batch.

    If given, ``partition`` must be derived from the key columns.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Sequence[str],
        schema: str | None = None,
        partition: Column | None = None,
    ):
        self.keys = list(keys)
        self.table = workspace.table(
            name,
            schema=schema and f"{schema}, {_BATCH_COLUMN} bigint",
            merge=lambda df: newest(df, keys, [_BATCH_COLUMN]).select(*df.columns),
            partition=partition,
        )

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        return self.table.read().drop(_BATCH_COLUMN)

    def read_before(self, batch_id: int, lookup_df: DataFrame) -> DataFrame:
        """Return the rows for the keys in ``lookup_df`` as they were before ``batch_id``."""
        keys_df = lookup_df.select(*self.keys).distinct()
        return (
            self.table.read_before(batch_id, keys_df)
            .join(keys_df, self.keys, "semi")
            .drop(_BATCH_COLUMN)
        )

    def upsert(self, source_df: DataFrame, batch_id: int) -> None:
        """Insert or update rows by key, skipping the batch if it has already been written."""
        self.table.append(
            source_df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    def merge(self, source_df: DataFrame, version: str) -> DataFrame:
        """Upsert source rows unless their ``version`` is at or below the stored version.

        A null version never blocks an upsert. With non-null versions, stale data never overwrites
        newer data and repeating a merge writes nothing. Returns the merged table without the
        version column, plus each row's ``outcome``: 'inserted', 'updated' or 'unchanged'.
        """
        target_df = self.read()
        values = F.struct(*source_df.drop(*self.keys, version).columns)
        existing_df = target_df.select(*self.keys, values, version).toDF(
            *self.keys, "_values", "_version"
        )
        outcome = (
            F.when(F.isnull("_values"), "inserted")
            .when(values.eqNullSafe(F.col("_values")), "unchanged")
            .otherwise("updated")
        )
        upserts_df = checkpoint(
            source_df.join(existing_df, self.keys, "left")
            .where(~is_true(F.col(version) <= F.col("_version")))
            .select(*source_df.columns, outcome.alias("outcome"))
        )
        if not upserts_df.isEmpty():
            self.upsert(upserts_df.drop("outcome"), self.table.next_number())
        unchanged_df = target_df.join(upserts_df, self.keys, "anti").withColumn(
            "outcome", F.lit("unchanged")
        )
        return upserts_df.unionByName(unchanged_df).drop(version)
