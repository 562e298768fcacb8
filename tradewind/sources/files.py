"""CSV scan and sink with options that keep awkward text intact.

Values may hold commas, quotes, line breaks, backslashes and outer spaces;
null is written as an empty field and an empty field reads back as null.
Quoted line breaks need ``multiLine``, which makes a file unsplittable, so
writers produce many part files (one per task) that read back in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Options shared by reader and writer: RFC-4180 quoting with doubled quotes.
_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}
_CSV_WRITE = {
    **_CSV_COMMON,
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# A quoted empty field reads as this marker, which is turned back into ''
# after the scan; an unquoted empty field reads as null.
_EMPTY_MARKER = "\u0000empty\u0000"
_CSV_READ = {
    **_CSV_COMMON,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "",
    "emptyValue": _EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_sink(df: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite ``path`` with headered CSV part files.

    An empty string is written as ``""`` and a null as an empty field, so
    the two stay apart on read; values with delimiters, quotes or line
    breaks are quoted with doubled quotes. With ``compression``, such as gzip, files take
    less space and are read by as many tasks as before, as quoted line breaks keep them whole anyway.
    """
    df.write.mode("overwrite").options(**_CSV_WRITE, compression=compression).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None, multiline: bool = True) -> DataFrame:
    """Read headered CSV written by :func:`csv_sink` (or any RFC-4180 export).

    Without a schema every column is text; cast by name afterwards. A schema
    binds by header name, not position.
    """
    opts = dict(_CSV_READ)
    opts["multiLine"] = "true" if multiline else "false"
    text = spark.read.options(**opts).csv(path)
    text = text.select(
        *[F.when(text[c] == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(text[c]).alias(c) for c in text.columns]
    )
    if schema is None:
        return text
    return text.select(*[text[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
