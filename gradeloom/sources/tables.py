"""Input tables and their declared schemas. Each is stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradeloom.execution import create_local_df
from gradeloom.sources import files

SCHEMAS = {
    "papers": (
        "id bigint, split string, title string, venue string, year int, authors string, "
        "doi string, abstract string, label int, fold int"
    ),
    "output_template": "id bigint, pos bigint, label int",
    "paper_lines": "line_id bigint, split string, line string",
    "abstract_cache": "shard_id bigint, body string",
    "paper_vectors": "id bigint, tag string, embedding array<float>",
    "model_scores": "id bigint, model string, half string, score double",
    "fold_scores": (
        "log_id bigint, model string, replicate int, fold int, id bigint, venue string, "
        "score double, scored_at timestamp"
    ),
    "saved_runs": (
        "id bigint, run string, half string, score double, label int, venue string, "
        "title string, pos bigint"
    ),
    "submissions": "submission string, pos bigint, id bigint, label int",
    "encoder_tokens": "token string, encoder string, weights array<float>",
    "stop_words": "word string",
    "raw_files": "file_id bigint, kind string, body string",
}


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists."""
    return files.exists(spark, _table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a file or directory. Fail fast if it is missing."""
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input table, returning an empty DataFrame if it is missing."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return create_local_df(spark, [], SCHEMAS[name])


def create_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a new input table with its declared schema. Fail if it already exists."""
    df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    path = _table_path(data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a directory unless the path is a glob pattern.
    return reader.parquet(_table_path(data_dir, f"{{{name}}}"))
