"""Cutting files that are held whole, each as one text, into their records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import delimited
from playlake.sources.lines import HEADER_EXTENSIONS, parse_headers


def split_file_records(files: DataFrame) -> DataFrame:
    """The data records in the ``content`` of files, as :func:`with_cells` takes them, with their ``line_no`` from 1.

    A csv record may span lines inside quotes, so a quote out of place leaves the rest of its file in doubt and refuses
    the file. A refused file gives a single row without a line, whose ``header_verdict`` is the reason.
    """
    is_csv = F.col("ending") == "csv"
    has_header = F.col("ending").isin(*HEADER_EXTENSIONS)
    # As a generator, the split is not repeated for each later use of it.
    split = files.withColumn(
        "_records",
        F.explode(F.array(delimited.split_records(F.col("content"), is_csv))),
    )
    described = parse_headers(
        split.drop("content").withColumn("first_line", F.get("_records", 0))
    )
    verdict = F.when(F.col("_records").isNull(), "bad_quotes").otherwise(
        F.col("header_verdict")
    )
    data = F.slice("_records", 1 + has_header.cast("int"), F.size("_records"))
    judged = described.withColumns(
        {"header_verdict": verdict, "_records": F.when(verdict == "ok", data)}
    )
    lines = judged.select(
        "*", F.posexplode_outer("_records").alias("line_no", "line_text")
    ).drop("_records")
    numbered = lines.withColumn(
        "line_no", (F.col("line_no") + 1 + has_header.cast("int")).cast("bigint")
    )
    return numbered.filter(
        F.col("line_text").isNotNull() | (F.col("header_verdict") != "ok")
    )
