"""Read an archive with mixed file formats and an evolving schema as one DataFrame."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from takerate.session import apply_defaults, setting

FORMATS = ("parquet", "orc")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read all Parquet and ORC files under ``root``, ignoring other files.

    Schemas are merged by column name, and missing columns are filled with nulls. Partition folders
    (``column=value``) become string columns.
    """
    apply_defaults(spark)
    files = spark.read.load(
        root, format="binaryFile", recursiveFileLookup=True
    ).inputFiles()
    found_formats = [
        fmt for fmt in FORMATS if any(file.endswith(f".{fmt}") for file in files)
    ]
    if not found_formats:
        raise FileNotFoundError(f"no data files below {root}")
    with setting(
        spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"
    ):
        dfs = [
            spark.read.load(
                root, format=fmt, pathGlobFilter=f"*.{fmt}", mergeSchema=True
            )
            for fmt in found_formats
        ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
