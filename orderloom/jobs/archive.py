"""Archive delivered CSV files as a table of raw lines for the feed audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.schemas import ORDER_FEED
from orderloom.sources.csv_files import list_files, open_lines
from orderloom.sources.tables import write_parquet


def archive_feed(spark: SparkSession, input_dir: str, data_dir: str) -> DataFrame:
    """Overwrite the `order_feed` table in `data_dir` with all lines of the files in `input_dir`.

    The table identifies files only by the ID in the file name, so file IDs must be unique.
    """
    collision = (
        list_files(spark, input_dir)
        .groupBy("file_id")
        .agg(F.min("file_path").alias("one"), F.max("file_path").alias("other"))
        .filter(col("one") != col("other"))
        .first()
    )
    if collision:
        raise ValueError(
            f"{collision.one} and {collision.other} both have the file id {collision.file_id}"
        )
    with open_lines(spark, input_dir, headers=True) as lines_df:
        return write_parquet(
            lines_df.select(*ORDER_FEED.names), f"{data_dir}/order_feed.parquet"
        )
