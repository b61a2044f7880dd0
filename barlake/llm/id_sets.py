"""Keep or drop documents by id without shuffling the text of all other documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from barlake.operators.sieve import MAX_PAGES, BitmapFilter
from barlake.workspace import materialize_with_metrics


class IdSet:
    """Distinct values of the long column `id`, including null. A bitmap prefilter limits joins to candidate rows."""

    def __init__(self, ids: DataFrame, max_pages: int = MAX_PAGES):
        members, metrics = materialize_with_metrics(
            ids.select("id").distinct(), ids=count("*")
        )
        self._members = members.toDF("_member")
        self._size = metrics["ids"]
        self._sieve = BitmapFilter(members, self._size, max_pages)

    def __len__(self) -> int:
        return self._size

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `id` is in the set."""
        return self._tested(df, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `id` is not in the set."""
        return self._sieve.passed(df).union(self._tested(df, "left_anti"))

    def _tested(self, df: DataFrame, how: str) -> DataFrame:
        return self._sieve.caught(df).join(
            self._members, col("id").eqNullSafe(col("_member")), how
        )
