"""Delete, merge and replace operations, expressed as add/remove change rows to commit to a versioned table."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from barlake.operators.lookup import LookupTable
from barlake.operators.sieve import LIGHT_PAGES, BitmapFilter
from barlake.operators.versions import (
    ADD,
    DELETED,
    INSERTED,
    REMOVE,
    UPDATED,
    as_changes,
)
from barlake.workspace import materialize


class MergeMatch:
    """Match source rows to target rows on the merge keys. Keys are compared exactly and nulls never match.

    A target row with exactly one matching source row is updated with its `overwrite` columns, including nulls. Multiple
    source rows matching the same target key are ambiguous and none is applied. All other source rows are unmatched.

    The source is aggregated to one row per key before joining, so duplicate keys on both sides cannot cause fan-out.
    The target is joined once, and only its matched rows are materialized for reuse.
    """

    def __init__(
        self,
        target: DataFrame,
        source: DataFrame,
        keys: Sequence[str],
        overwrite: Sequence[str] = (),
    ):
        self._target, self._source = target, source
        self._keys = list(keys)
        self._overwrite = list(dict.fromkeys(overwrite))

    def pairs(self) -> DataFrame:
        """Return the target rows to update, with a `new_<column>` for each `overwrite` column."""
        return self._matched.filter("source_rows = 1").drop("source_rows")

    def unmatched(self) -> DataFrame:
        """Return the source rows with no matching target key, including duplicates."""
        return self._found.join(self._source, "left_anti")

    def ambiguous(self) -> DataFrame:
        """Return the source rows rejected as ambiguous, with the row count for their key in `source_rows`."""
        return self._found.join(self._source).filter("source_rows > 1")

    def insert(self) -> DataFrame:
        """Build inserts for the unmatched source rows, keeping only columns that exist in the target."""
        common_columns = [
            name for name in self._target.columns if name in self._source.columns
        ]
        return as_changes(self.unmatched().select(common_columns), ADD, INSERTED)

    def upsert(self) -> DataFrame:
        """Build inserts for unmatched rows and updates for unambiguous matches, even if their values are unchanged."""
        old_columns = self._target.columns
        new_columns = [
            col(f"new_{name}").alias(name) if name in self._overwrite else name
            for name in old_columns
        ]
        changes = [
            struct(
                lit(change_type).alias("change_type"),
                lit(UPDATED).alias("change_action"),
                *columns,
            )
            for change_type, columns in ((REMOVE, old_columns), (ADD, new_columns))
        ]
        return (
            self.pairs()
            .select(inline(array(*changes)))
            .unionByName(self.insert(), allowMissingColumns=True)
        )

    @cached_property
    def _matched(self) -> DataFrame:
        new_values = (F.max(name).alias(f"new_{name}") for name in self._overwrite)
        by_key = self._source.dropna(subset=self._keys).groupBy(self._keys)
        source_lookup = LookupTable(
            by_key.agg(count("*").alias("source_rows"), *new_values), self._keys
        )
        return materialize(source_lookup.join(self._candidates(source_lookup)))

    def _candidates(self, lookup: LookupTable) -> DataFrame:
        """Pre-filter the target to avoid shuffling and sorting most of the rows that cannot match.

        The result is materialized so the join's hot-key detection does not scan and net the full target again.
        """
        same_type_keys = [
            key
            for key in self._keys
            if self._source.select(key).dtypes == self._target.select(key).dtypes
        ]
        if lookup.is_small() or not same_type_keys:
            return self._target
        return materialize(
            BitmapFilter(
                lookup.entries, len(lookup), LIGHT_PAGES, same_type_keys
            ).caught(self._target)
        )

    @cached_property
    def _found(self) -> LookupTable:
        return LookupTable(
            self._matched.select(*self._keys, "source_rows").distinct(), self._keys
        )


def delete(target: DataFrame, condition: Column) -> DataFrame:
    """Build deletes for the rows where `condition` is true. Rows where it is null are kept."""
    return as_changes(target.filter(condition), REMOVE, DELETED)


def build_replacement_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Build changes that delete the `old` rows and insert the `new` rows."""
    return as_changes(old, REMOVE, DELETED).unionByName(
        as_changes(new, ADD, INSERTED), allowMissingColumns=True
    )


def replace(
    target: DataFrame,
    incoming: LookupTable,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build changes that delete all target rows matching an incoming key (null-safe) and insert the incoming rows.

    If `combine` is given, it is applied to the union of deleted and incoming rows, and its result is inserted instead.
    """
    existing = incoming.join(target, "left_semi")
    if combine is None:
        return build_replacement_changes(existing, incoming.entries)
    existing = materialize(existing)
    return build_replacement_changes(
        existing, combine(existing.unionByName(incoming.entries))
    )
