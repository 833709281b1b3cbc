"""Clean CSV files held as lines into one Parquet folder, with a report beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.plans.clean import clean_rows, write_clean
from spendwatch.sources import csv_lines as source


def clean_csv_folder(csv_files: DataFrame, csv_lines: DataFrame, output: str, report: str) -> dict[str, int]:
    """Write the cleaned rows of all files to ``output`` and the report of files to ``report``, replacing both.

    The report has ``feed_file``, ``rows_read`` and ``reason`` (why the file is
    rejected, else missing) for every file; the counts of the run are returned.
    """
    source.file_problems(csv_lines).write.mode("overwrite").parquet(report)
    problems = csv_lines.sparkSession.read.parquet(report)
    written = Observation("clean_csv")
    rows = clean_rows(source.in_file_order(source.typed_rows(csv_lines, problems), csv_files)).observe(
        written,
        F.count(F.lit(1)).alias("rows_kept"),
        F.count_if("filled").alias("amounts_filled"),
        F.count_if(S.FLAG).alias("rows_flagged"),
    )
    write_clean(rows, output)
    accepted = F.when(F.col("reason").isNull(), F.col("rows_read"))
    read = problems.agg(F.sum("rows_read").alias("all"), F.sum(accepted).alias("accepted")).first()
    return {"rows_read": read["all"] or 0, "duplicates_removed": (read["accepted"] or 0) - written.get["rows_kept"], **written.get}
