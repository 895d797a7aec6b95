"""The hand-kept title-to-genre list as a CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewerlens import schemas


def read_genre_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``Game,Primary Genre`` rows exactly: UTF-8, CRLF or LF line ends, RFC 4180 quoting.

    White space inside and around fields is kept; empty cells become NULL.
    Returns ``title, genre``.
    """
    raw = (spark.read.schema(schemas.GENRE_CSV)
           .option("header", True).option("encoding", "UTF-8")
           .option("quote", '"').option("escape", '"')
           .option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("mode", "FAILFAST")
           .csv(path))
    return raw.select(F.col("Game").alias("title"), F.col("Primary Genre").alias("genre"))


def write_genre_csv(df: DataFrame, path: str) -> None:
    """Write ``title, genre`` as the CSV form of the lookup (one file, header ``Game,Primary Genre``)."""
    (df.select(F.col("title").alias("Game"), F.col("genre").alias("Primary Genre"))
     .coalesce(1).write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("lineSep", "\r\n").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
