"""Replay a feed file by file, without waiting for the streams that consume it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.sources.files import FileSystem


def land_files(lines_df: DataFrame, landing_dir: str) -> None:
    """Write the lines to files by `file_id` and publish them to the landing directory in `landed_at` order."""
    fs = FileSystem(lines_df.sparkSession, landing_dir)
    with fs.staging(landing_dir) as staging_dir:
        partitioned_df = lines_df.repartition(
            lines_df.sparkSession.sparkContext.defaultParallelism, "file_id"
        )
        sorted_df = partitioned_df.sortWithinPartitions("file_id", "line_id").select(
            "line", "file_id"
        )
        sorted_df.write.partitionBy("file_id").text(staging_dir)
        arrivals_df = (
            lines_df.groupBy("file_id")
            .agg(F.min("landed_at").alias("landed_at"))
            .orderBy("landed_at", "file_id")
        )
        for (file_id,) in arrivals_df.select("file_id").toLocalIterator():
            for part, path in enumerate(
                fs.matches(f"{staging_dir}/file_id={file_id}/part-*")
            ):
                if not fs.publish(path, f"{landing_dir}/file-{file_id}-{part}.csv"):
                    raise FileExistsError(
                        f"file {file_id} has already landed in {landing_dir}"
                    )
