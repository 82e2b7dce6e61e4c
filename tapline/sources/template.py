"""Read the optional submission template, a CSV listing the outlets that need predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.sources import csv_files, files

# Candidate template file names, in order of preference.
TEMPLATE_NAMES = ("sample_submission.csv", "test.csv", "submission_template.csv")


def find_template(
    spark: SparkSession, input_dir: str, file_names: Sequence[str] = TEMPLATE_NAMES
) -> DataFrame | None:
    """Load the first template found in `input_dir` with `read_template`, or return None."""
    for file_name in file_names:
        if files.exists(spark, path := files.join(input_dir, file_name)):
            return read_template(spark, path)
    return None


def read_template(spark: SparkSession, path: str) -> DataFrame:
    """Return each row's `outlet_id` and a `position` sort key that preserves file order.

    The ID comes from the first column whose name contains "outlet", falling back to the first
    column. Files in a directory are ordered by name.
    """
    df = csv_files.read_csv_as_strings(spark, path)
    id_column = max(df.columns, key=lambda name: "outlet" in name.lower())
    position = F.struct(
        F.col("_metadata.file_path"), F.monotonically_increasing_id().alias("row")
    )
    return df.select(csv_files.quoted_col(id_column), position).toDF(
        "outlet_id", "position"
    )
