"""Raw CSV snapshots (the bronze layer) in a dialect that round-trips every value.

The dialect matches what a database ``COPY ... CSV HEADER`` export produces: quotes
are doubled inside quoted values, values may span lines, NULL is an empty field and
the empty string is ``""``.  Spark's CSV defaults mangle each of those, so the
options are fixed here once:

* writing keeps leading and trailing blanks and escapes quotes by doubling them;
* reading parses multi-line values, and maps only a bare empty field to NULL (the
  NUL character can never occur in exported text, so ``""`` stays an empty string).

Typed reads take column names from the header and cast by name, so a file whose
header lists the columns in another order never swaps values between columns.
Multi-line parsing makes each file unsplittable; writers therefore cap the rows per
file, which keeps files bounded and reads parallel at any scale.  As files are read whole
anyway, they are compressed, to about a quarter of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per bronze file: multi-line CSV cannot be split on read, so files are kept
# bounded (100 to 250 MB of text) to let every later read run in parallel.
MAX_ROWS_PER_FILE = 4_000_000

WRITE_OPTIONS = {
    "header": "true",
    "compression": "gzip",
    "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Land rows as CSV with a header, keeping repeats and replacing earlier output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, named from the header."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot with a declared schema, matching columns by header name."""
    raw = read_csv_text(spark, path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(
        *[
            F.col(f"`{f.name}`")
            if isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


UNTRIMMED = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
MALFORMED = "_malformed"
RAW = "_raw"
_CORRUPT = "_corrupt_record"


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot with a declared schema, marking malformed rows instead of failing.

    Returns the declared columns plus two that are NULL for a good row.  ``_malformed`` says
    why a row is malformed -- ``field_count`` for a line with too few or too many fields,
    or ``bad_<column>`` for a value that does not convert to its declared type -- and
    ``_raw`` holds its line as CSV text, with the values that did not convert.
    Fields are parsed as text in the header's order, so columns still match by
    name, and converted with ``try_cast``.
    """
    header = read_csv_text(spark, path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    text = T.StructType(
        [T.StructField(c, T.StringType()) for c in header] + [T.StructField(_CORRUPT, T.StringType())]
    )
    raw = (
        spark.read.options(**READ_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .schema(text)
        .csv(path)
    )
    typed, failures = [], []
    for f in schema.fields:
        src = F.col(f"`{f.name}`")
        value = src if isinstance(f.dataType, T.StringType) else src.try_cast(f.dataType)
        typed.append(value.alias(f.name))
        failures.append(F.when(src.isNotNull() & value.isNull(), F.lit(f"bad_{f.name}")))
    reason = F.when(F.col(_CORRUPT).isNotNull(), F.lit("field_count")).otherwise(
        F.nullif(F.concat_ws(",", *failures), F.lit(""))
    )
    fields = F.to_csv(F.struct(*[F.col(f"`{c}`") for c in header]), {"quote": '"', "escape": '"', **UNTRIMMED})
    line = F.when(reason.isNotNull(), F.coalesce(F.col(_CORRUPT), fields))
    return raw.select(*typed, reason.alias(MALFORMED), line.alias(RAW))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot taking names from the header and types from the values.

    Inference makes one extra pass over the files; pass a schema to
    ``read_csv_typed`` wherever the table is known.
    """
    return (
        spark.read.options(**READ_OPTIONS)
        .option("inferSchema", "true")
        .option("preferDate", "true")
        .csv(path)
    )
