"""Readers for landed files: plain, compressed, delimited, quoted, inferred and self-describing.

Text readers pick the decompression codec from the file extension, so gzip,
bzip2, deflate or snappy text needs no codec option.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row (``value``) per line of every file under ``path``, compressed or not."""
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    return reader.text(path)


def read_tagged_lines(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Lines of several folders in one DataFrame, each tagged with its folder's label."""
    parts = [read_lines(spark, path).select(F.lit(label).alias("codec"), "value")
             for label, path in folders.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   null_value: str = "", failfast: bool = False,
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]") -> DataFrame:
    """Unquoted delimited text with a declared schema; spaces kept, bad values NULL (or fail).

    Delimited text tables have no quoting, so the quote character is set to a
    control character that the separator is not, which keeps quotes literal.
    """
    quote = "\u0002" if sep == "\u0000" else "\u0000"
    reader = spark.read.option("timestampNTZFormat", timestamp_format)
    return reader.csv(path, schema=schema, sep=sep, quote=quote, nullValue=null_value,
                      ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                      timestampFormat=timestamp_format, mode="FAILFAST" if failfast else "PERMISSIVE")


# A null token no field can hold. The parser hands it back for an unquoted
# empty field (NULL), while a quoted empty field stays the empty string.
_UNMATCHABLE_NULL = "\u0001null"


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", quote: str = '"',
                    escape: str = '"') -> DataFrame:
    """CSV written by ``write_quoted_csv``: quoted fields may hold separators, quotes and line breaks.

    NULL (an unquoted empty field) and the empty string (an enclosed empty
    field) read back apart.
    """
    return spark.read.csv(path, schema=schema, sep=sep, quote=quote, escape=escape, nullValue=_UNMATCHABLE_NULL,
                          emptyValue="",
                          multiLine=True, lineSep="\n", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """CSV with column types inferred from the data (an extra pass over the files).

    Inference turns text that looks numeric into numbers, so zip codes lose
    their leading zeros; use declared schemas for production loads.
    """
    return spark.read.csv(path, header=header, inferSchema=True, sep=sep, quote='"', escape='"')


def read_csv_with_header(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """CSV files that each start with a header line: the header of every file is skipped,
    quoted fields may hold the separator, and the declared schema types the rest."""
    return spark.read.csv(path, schema=schema, header=True, sep=sep, quote='"', escape='"',
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, multiLine=True)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred: columns alphabetical, integers as bigint."""
    return spark.read.json(path)


def read_sequence_file(spark: SparkSession, path: str, key_name: str = "key",
                       value_name: str = "value") -> DataFrame:
    """Records written by ``write_sequence_file`` as a DataFrame of a long key and a text value.

    Keys that were stored as numbers are read as well.
    """
    rdd = spark.sparkContext.sequenceFile(path).map(lambda r: (None if r[0] in (None, "") else int(r[0]), r[1]))
    return spark.createDataFrame(rdd, f"{key_name} long, {value_name} string")
