"""CSV outputs for people: candidate lists and search results.

Spark writes a folder of part files per key.  Rows are range-sorted before
the write, so a large owner or search is split over several tasks and its
part files, read in name order, give the rows in the requested order.
Values are written as-is: quotes are doubled, empty strings stay empty and
leading or trailing white space is kept.  The output folder must not exist
yet; nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CSV = {"header": "true", "escape": '"', "quote": '"', "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_candidates(candidates: DataFrame, path: str) -> None:
    """Candidates per owner (``owner_id=<id>/`` folders) with header ``from name,from count,URL``,
    most messages first."""
    (candidates.orderBy("owner_id", F.desc("from_count"), "from_name", "url")
     .select("owner_id", F.col("from_name").alias("from name"), F.col("from_count").alias("from count"),
             F.col("url").alias("URL"))
     .write.mode("errorifexists").options(**_CSV).partitionBy("owner_id").csv(path))


def write_review(review: DataFrame, path: str) -> None:
    """The review sheet per owner (``owner_id=<id>/`` folders) with its column names as header, most messages first."""
    (review.orderBy("owner_id", F.desc("messages"), "url")
     .write.mode("errorifexists").options(**_CSV).partitionBy("owner_id").csv(path))


def write_profiles(profiles: DataFrame, path: str) -> None:
    """Profiles per search (``search_id=<id>/`` folders) with header ``Name,URL,Location`` in ordinal order."""
    (profiles.orderBy("search_id", "ordinal")
     .select("search_id", F.col("name").alias("Name"), F.col("url").alias("URL"), F.col("location").alias("Location"))
     .write.mode("errorifexists").options(**_CSV).partitionBy("search_id").csv(path))
