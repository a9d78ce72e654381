"""Writers with exact control of format, delimiter, null tokens, codec and file count.

Spark's CSV writer trims spaces and quotes on its own, and ``concat_ws`` skips
NULLs, so exact delimited text is built explicitly: each field is rendered to
text, NULLs become the chosen token, and the fields are joined and written as
plain text lines. Every write names its codec, because the defaults differ
between Spark versions and formats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's built-in Avro source, addressed by class name so no short-name
# registration is needed.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Codecs each format accepts on write, as the option values Spark expects.
TEXT_CODECS = ("none", "gzip", "snappy", "deflate", "bzip2")
JSON_CODECS = ("none", "gzip", "snappy", "deflate", "bzip2")
PARQUET_CODECS = ("uncompressed", "gzip", "snappy", "zstd", "lz4")
ORC_CODECS = ("none", "zlib", "snappy", "zstd", "lz4")
AVRO_CODECS = ("uncompressed", "snappy", "deflate", "bzip2", "xz", "zstandard")

SAVE_MODES = ("errorifexists", "overwrite", "append", "ignore")


def render(col: Column, kind: T.DataType) -> Column:
    """Text of one field as a delimited file shows it (no quoting)."""
    if isinstance(kind, T.StringType):
        return col
    if isinstance(kind, T.TimestampNTZType | T.TimestampType):
        return col.cast("string")  # with a fraction of a second where there is one
    if isinstance(kind, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(kind, T.DoubleType | T.FloatType):
        # Plain digits instead of scientific notation for large values (2.0E7 prints as
        # 20000000); NaN and infinities keep Spark's own spelling.
        big = (F.abs(col) >= 1e7) & (F.abs(col) < 1e30)
        plain = F.regexp_replace(col.try_cast("decimal(38,6)").cast("string"), r"\.?0+$", "")
        return F.when(big, plain).otherwise(col.cast("string"))
    return col.cast("string")


def delimited_line(df: DataFrame, columns: Sequence[str], sep: str,
                   null_text: str = "null", null_other: str | None = None) -> Column:
    """One text line per row: fields rendered, NULLs replaced by tokens, joined by ``sep``.

    ``null_text`` replaces NULL in string columns and ``null_other`` (default:
    the same token) in every other column.
    """
    other = null_text if null_other is None else null_other
    kinds = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in columns:
        token = null_text if isinstance(kinds[name], T.StringType) else other
        parts.append(F.coalesce(render(F.col(name), kinds[name]), F.lit(token)))
    return F.concat_ws(sep, *parts)


def write_delimited(df: DataFrame, path: str, columns: Sequence[str] | None = None, sep: str = ",",
                    null_text: str = "null", null_other: str | None = None, codec: str = "none",
                    line_sep: str = "\n", mode: str = "errorifexists") -> None:
    """Write rows as delimited text lines, in the row order of ``df``."""
    cols = list(columns or df.columns)
    lines = df.select(delimited_line(df, cols, sep, null_text, null_other).alias("value"))
    (lines.write.mode(mode).option("compression", codec).option("lineSep", line_sep).text(path))


# Enclosing and escape characters of common quoted-text dialects.
CSV_QUOTING = {"quote": '"', "escape": '"'}
MYSQL_QUOTING = {"quote": "'", "escape": "\\"}


def write_quoted_csv(df: DataFrame, path: str, sep: str = ",", quote_all: bool = False,
                     codec: str = "none", mode: str = "errorifexists", quote: str = '"',
                     escape: str = '"') -> None:
    """Write CSV whose fields may hold the delimiter, quotes or line breaks.

    Fields are enclosed in ``quote`` when needed (or always), inner quotes are
    escaped with ``escape`` (doubled by default), NULL is an unquoted empty
    field and the empty string is an enclosed empty field; leading and
    trailing spaces are kept.
    """
    (df.write.mode(mode).option("compression", codec)
     .csv(path, sep=sep, lineSep="\n", quote=quote, escape=escape, quoteAll=quote_all, nullValue="",
          emptyValue=quote * 2, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, header=False))


def with_file_count(df: DataFrame, files: int, sort_by: Sequence[str] | None = None) -> DataFrame:
    """Arrange ``df`` so a write produces exactly ``files`` non-empty files.

    Unsorted, rows are dealt round-robin, which leaves no file empty while there
    are at least as many rows as files. Sorted, rows are range-partitioned on
    the sort key so each file holds one consecutive key range, and sorted inside.
    ``coalesce`` is not used: it can only lower the count and keeps skew.
    """
    if sort_by:
        return df.repartitionByRange(files, *sort_by).sortWithinPartitions(*sort_by)
    return df.repartition(files)


def write_sequence_file(df: DataFrame, path: str, key: str, value: Column,
                        codec_class: str | None = None) -> None:
    """Write Hadoop SequenceFile records: a whole number as key, written in digits (NULL: empty), and a text value.

    Key and value text are built by Spark expressions; only the finished pairs go
    through the Python RDD writer, which is the one SequenceFile API PySpark has.
    It stores a number as 32 or 64 bits by its size, and a file takes keys of one
    class only, so numbers as such would fail where both sizes occur.
    """
    digits = F.coalesce(F.col(key).cast("long").cast("string"), F.lit(""))
    pairs = df.select(digits.alias("k"), value.alias("v")).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsSequenceFile(path, compressionCodecClass=codec_class)
