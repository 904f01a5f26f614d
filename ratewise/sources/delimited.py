"""Readers for '::'-separated rating text and the movie catalogue.

Both arrive as raw lines: files read with ``spark.read.text`` or a table with a
``value`` column.  Parsing is a projection of column expressions, so it is
split across scan tasks and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.columns import (
    SIGNED_DECIMAL,
    SIGNED_INTEGER,
    on_rating_scale,
    parse_decimal,
    parse_integer,
    regex_literal,
    release_year,
    split_fixed,
    title_without_year,
    trim_ws,
)

RATING_FIELDS = ["user_id", "movie_id", "rating", "epoch_s"]
RATING_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)
BYTE_ORDER_MARK = "\ufeff"


def read_delimited_text(spark: SparkSession, path: str, schema: T.StructType = RATING_SCHEMA,
                        sep: str = "::") -> DataFrame:
    """Read headerless separated text files into typed columns.

    The two-character separator is passed straight to the CSV source; quoting
    is switched off so quotes inside titles stay as written.
    """
    return (
        spark.read.option("sep", sep).option("quote", "").option("header", "false")
        .option("mode", "PERMISSIVE").schema(schema).csv(path)
    )


def parse_delimited(lines: DataFrame, value: str = "value", sep: str = "::",
                    keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lenient parse of rating lines: one row per line, unparsable fields null.

    Fields are split at every separator; the first four, trimmed, become
    ``user_id``, ``movie_id``, ``rating`` and ``epoch_s``.  A number with a
    fraction never parses as an integer and a decimal comma never parses.
    """
    parts = F.split(F.col(value), regex_literal(sep), -1)
    field = [trim_ws(F.get(parts, i)) for i in range(4)]
    return lines.select(
        *keep,
        parse_integer(field[0], SIGNED_INTEGER).alias("user_id"),
        parse_integer(field[1], SIGNED_INTEGER).alias("movie_id"),
        parse_decimal(field[2], SIGNED_DECIMAL).alias("rating"),
        parse_integer(field[3], SIGNED_INTEGER).alias("epoch_s"),
    )


def rating_line_fields(value: Column) -> dict[str, Column]:
    """Strict parse of one delivered rating line.

    A line is valid when, trimmed of white space, it splits on '::' into
    exactly four fields that, each trimmed, are a plain integer user id, a
    plain integer movie id, a plain decimal rating on the half-star scale and a
    plain integer epoch second.  ``reason`` names the first rule a line breaks
    and is null for valid lines.
    """
    v = trim_ws(value)
    parts = F.split(v, "::", -1)
    n_fields = F.size(parts)
    field = [trim_ws(F.get(parts, i)) for i in range(4)]
    user_id = parse_integer(field[0])
    movie_id = parse_integer(field[1])
    rating = parse_decimal(field[2])
    epoch_s = parse_integer(field[3])
    four = n_fields == 4
    reason = (
        F.when(v == "", F.lit("empty"))
        .when(is_header(value), F.lit("header"))
        .when(~four, F.lit("field_count"))
        .when(user_id.isNull(), F.lit("user_id"))
        .when(movie_id.isNull(), F.lit("movie_id"))
        .when(rating.isNull(), F.lit("rating_format"))
        .when(~on_rating_scale(rating), F.lit("rating_scale"))
        .when(epoch_s.isNull(), F.lit("epoch_s"))
    )
    ok = reason.isNull()
    return {
        "user_id": F.when(ok, user_id),
        "movie_id": F.when(ok, movie_id),
        "rating": F.when(ok, rating),
        "epoch_s": F.when(ok, epoch_s),
        "reason": reason,
    }


def is_header(value: Column) -> Column:
    """A header line: trimmed and without a byte-order mark, starts with 'userId' in any case."""
    bare = F.regexp_replace(trim_ws(value), "^" + BYTE_ORDER_MARK, "")
    return F.lower(trim_ws(bare)).startswith("userid")


def parse_rating_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the strict parse of each line: typed fields, ``valid`` and ``reason``."""
    fields = rating_line_fields(F.col(value))
    return lines.withColumns(fields).withColumn("valid", F.col("reason").isNull())


def mark_resends(parsed: DataFrame, order: str = "line_id") -> DataFrame:
    """Flag valid lines that repeat the four values of an earlier valid line.

    The window is keyed by the four values, so a hot title does not concentrate
    work: identical lines are rare and spread over the hash of all four.
    """
    w = Window.partitionBy(*RATING_FIELDS).orderBy(order)
    first = F.row_number().over(w) == 1
    valid = parsed.filter("valid").withColumn("resent", ~first)
    invalid = parsed.filter(~F.col("valid")).withColumn("resent", F.lit(False))
    return valid.unionByName(invalid)


def split_catalogue_line(lines: DataFrame, value: str = "value",
                         keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Exactly three raw fields per catalogue line: id, title and genres.

    Nothing is trimmed: white space, carriage returns and quotes stay.
    """
    f1, f2, f3 = split_fixed(F.col(value), "::", 3)
    return lines.select(*keep, f1.alias("f1"), f2.alias("f2"), f3.alias("f3"))


def parse_catalogue(lines: DataFrame) -> DataFrame:
    """Typed catalogue rows, one per line whose trimmed id field is an integer."""
    raw = split_catalogue_line(lines)
    return raw.select(
        "line_id",
        parse_integer(trim_ws("f1"), SIGNED_INTEGER).alias("movie_id"),
        F.col("f2").alias("title"),
        F.col("f3").alias("genres"),
    ).filter(F.col("movie_id").isNotNull()).withColumns(
        {
            "release_year": release_year("title"),
            "title_clean": title_without_year("title"),
        }
    )


def movies_dimension(lines: DataFrame) -> DataFrame:
    """One movie row per id; a repeated id keeps its line with the smallest line_id.

    ``min_by`` is combined map-side, so each id costs one partial row per task.
    """
    parsed = parse_catalogue(lines)
    winner = F.min_by(
        F.struct("line_id", "title", "genres", "release_year", "title_clean"), F.col("line_id")
    )
    return parsed.groupBy("movie_id").agg(winner.alias("m")).select(
        "movie_id", "m.line_id", "m.title", "m.genres", "m.release_year", "m.title_clean"
    )
