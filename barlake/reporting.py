"""Console reporting for job results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit

DISPLAY_ROWS = 20


def report(title: str, df: DataFrame, folder: str | None = None) -> None:
    """Print a title and the first rows, untruncated. If given a new `folder`, also write all rows there as Parquet."""
    if folder:
        df.write.parquet(folder)
        df = df.sparkSession.read.schema(df.schema).parquet(folder)
    print(f"{title} (all rows are in {folder})" if folder else title)
    df.show(DISPLAY_ROWS, truncate=False)


def report_history(
    commits_df: DataFrame, version: int | None = None, folder: str | None = None
) -> None:
    """Print all of a table's commits, newest first, followed by the commit for `version` if given.

    If given a new `folder`, also write the commits there as Parquet.
    """
    if folder:
        commits_df.write.parquet(folder)
    print("History, newest version first", " | ".join(commits_df.columns), sep="\n")
    cells = (coalesce(col(name).cast("string"), lit("")) for name in commits_df.columns)
    for (line,) in (
        commits_df.orderBy(desc("version"))
        .select(concat_ws(" | ", *cells))
        .toLocalIterator()
    ):
        print(line)
    if version is not None:
        report(f"Version {version}", commits_df.filter(col("version") == version))
