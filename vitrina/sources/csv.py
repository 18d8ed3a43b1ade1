"""Typed reading of delimited text exports, keeping rows that fail to parse.

Exports from office tools use ';' between fields and a decimal comma.  The
file is read as text with Spark's CSV reader, then every column is converted
with ``try_cast``: a value that does not convert becomes NULL and marks its
row ``malformed`` instead of failing the job or silently dropping the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options shared by writer and reader: RFC 4180 quoting, spaces kept as they are,
# timestamps written with all six fractional digits (the default keeps three).
CSV_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
PLAIN_DECIMAL = "^-?[0-9]+([.][0-9]+)?$"


def _number(text, decimal: str):
    value = text if decimal == "." else F.regexp_replace(text, F.lit(decimal), ".")
    return value


def load_csv(
    spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ",", decimal: str = ".", multi_line: bool = False
) -> DataFrame:
    """Read CSV at ``path`` into ``schema``, accepting ``decimal`` as the decimal mark.

    Every data row is kept.  Numeric fields must be plain decimal numbers
    (after the decimal mark is turned into a point); a non-empty field that
    does not convert to its type becomes NULL, and the row gets
    ``malformed`` true.  Empty fields are NULL and not malformed.  Large files
    are read by many tasks; ``multi_line`` accepts line breaks within quoted
    fields instead, and then each file is read by one.
    """
    target = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in target.fields])
    raw = spark.read.options(**CSV_OPTIONS).option("sep", sep).option("multiLine", multi_line).schema(text_schema).csv(path)
    columns, failures = [], []
    for field in target.fields:
        text = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            columns.append(text.alias(field.name))
            continue
        if isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            number = _number(text, decimal)
            value = F.when(number.rlike(PLAIN_DECIMAL), number.try_cast(field.dataType))
        else:
            value = text.try_cast(field.dataType)
        columns.append(value.alias(field.name))
        failures.append(text.isNotNull() & (text != "") & value.isNull())
    malformed = F.lit(False)
    for failed in failures:
        malformed = malformed | failed
    return raw.select(*columns, malformed.alias("malformed"))


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as one CSV folder with a header; NULL is an empty field."""
    df.write.options(**CSV_OPTIONS).option("sep", sep).option("nullValue", "").mode("errorifexists").csv(path)
