"""Reading and writing the raw tables.

Parquet is the storage format of the warehouse.  Header CSV is the interchange
format of the raw tables: it is written and read back with the raw schemas so
that a round trip loses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telmart.sources.schemas import CREW_PAYLOADS_SCHEMA, RAW_SCHEMAS, REPORT_SCHEMAS

# Name of the column that records arrival order (file, then row within it).
ARRIVAL = "_arrival"

_ALL_SCHEMAS = {**RAW_SCHEMAS, **REPORT_SCHEMAS, "crew_payloads": CREW_PAYLOADS_SCHEMA}

# CSV dialect shared by the writer and the reader: RFC-4180 quoting (a quote
# inside a field is doubled), no trimming of blanks, NULL as an empty field,
# ISO dates.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# NULL is written as nothing and empty text as two quotes.  The reader needs a mark for NULL that no
# text can be, or it would take empty text for it.
WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0", "emptyValue": ""}
# Only these tables hold free text, which may span lines; files of the others can be split.
FREE_TEXT_TABLES = ("dim_customer", "dim_product", "dim_campaign")


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               with_arrival: bool = False) -> DataFrame:
    """Read a raw table from Parquet with its declared schema.

    With ``with_arrival`` an ``_arrival`` struct (file, row index in the
    file) is added: ordering by it gives the order in which rows were landed,
    which decides which of several versions of a record is the latest.
    """
    schema = _ALL_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    if with_arrival:
        df = df.withColumn(ARRIVAL, arrival_order())
    return df


def arrival_order() -> Column:
    """Landing order of a Parquet row: its file, then its position in the file.

    Part numbers have at least five digits, so a longer number is a later file; among numbers of one
    length the path decides.  No pattern runs per row.
    """
    name = F.col("_metadata.file_name")
    digits = F.when(name.startswith("part-"), F.length(F.substring_index(name, "-", 2))).otherwise(0)
    return F.struct(digits.alias("digits"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def read_tables(spark: SparkSession, data_dir: str,
                names: tuple[str, ...] | list[str] | None = None) -> dict[str, DataFrame]:
    """Read several raw tables; all eight by default."""
    return {name: read_table(spark, data_dir, name) for name in (names or RAW_SCHEMAS)}


def _cast_text(field: T.StructField) -> Column:
    """Cast one text field to its raw type.

    Whole numbers printed with a decimal point (``101.0``, ``20240315.0``) are
    read through an exact decimal first; anything that is not a number fails
    the job under ANSI casting.
    """
    c = F.col(field.name)
    if isinstance(field.dataType, (T.IntegerType, T.LongType)):
        number = c.cast("decimal(38,10)")
        broken = F.raise_error(F.concat(F.lit(f"{field.name} is not a whole number: "), c))
        return F.when(number != F.floor(number), broken).otherwise(number).cast(field.dataType).alias(field.name)
    if isinstance(field.dataType, T.StringType):
        return c
    return c.cast(field.dataType).alias(field.name)


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load a raw table from a header CSV folder into its typed schema.

    Every field is read as text (so ``101.0`` is not silently turned into
    NULL) and then cast: an empty field is NULL, ``101.0`` is 101 and a
    malformed number fails the job.
    """
    schema = RAW_SCHEMAS[table]
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (spark.read.options(**READ_OPTIONS)
           .option("mode", "FAILFAST")
           .option("multiLine", table in FREE_TEXT_TABLES)
           .option("enforceSchema", "false")
           .schema(text_schema)
           .csv(path))
    return raw.select([_cast_text(f) for f in schema.fields])


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write a table as a header CSV folder, replacing earlier output.

    Each partition becomes one file, so the write is parallel; reading the
    folder with :func:`read_raw_csv` gives the same rows back.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
