"""Line-level parsing and validation of the CSV roster files delivered by sponsors.

Spark's CSV reader accepts stray quotes, padded numbers and short dates. In a roster these usually
indicate bad data rather than loose formatting, so lines are validated against the exact format.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    split,
    when,
)

from spanwise.functions.dates import OPEN_END

# Input files are text, partitioned by received date: file_received_date=2024-02-10/.
RAW_LINE_SCHEMA = "value string, file_received_date date"

# A field is either fully quoted with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_IDENTIFIER = r"\A[0-9]{1,18}\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _parse_identifier(text: Column) -> Column:
    return when(text.rlike(_IDENTIFIER), text.try_cast("bigint"))


def _parse_date(text: Column) -> Column:
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def _parse_end_date(text: Column) -> Column:
    return when(text == "", lit(OPEN_END)).otherwise(_parse_date(text))


def _parse_optional_text(text: Column) -> Column:
    return when(text != "", text)


# Roster fields in column order, each mapped to a parser that returns null for invalid input.
ROSTER_FIELDS = {
    "member_id": _parse_identifier,
    "enrollment_start": _parse_date,
    "enrollment_end": _parse_end_date,
    "plan_code": _parse_optional_text,
}
_REQUIRED = ("member_id", "enrollment_start", "enrollment_end")
_LINE = r"\A" + ",".join([_FIELD] * len(ROSTER_FIELDS)) + r"\z"


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Add the file name and split offset to batch or streaming ``RAW_LINE_SCHEMA`` rows."""
    return text.select(
        "_metadata.file_name",
        "file_received_date",
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to ``with_file_metadata`` output, numbering file splits in parallel."""
    file_keys = ["file_name", "file_received_date"]
    line_offset = F.sum("count").over(
        Window.partitionBy(*file_keys).orderBy("split")
    ) - col("count")
    offsets_df = (
        lines_df.groupBy(*file_keys, "split").count().withColumn("earlier", line_offset)
    )
    # A split is always read in file order, so the generated IDs follow line order even on retries.
    split_line_no = row_number().over(
        Window.partitionBy(*file_keys, "split").orderBy("read_order")
    )
    return (
        lines_df.withColumn("read_order", monotonically_increasing_id())
        .join(offsets_df, [*file_keys, "split"])
        .select(
            *file_keys, (col("earlier") + split_line_no).alias("line_no"), "line_text"
        )
    )


def parse_roster_lines(lines_df: DataFrame) -> DataFrame:
    """Parse every line after the header into typed fields and a rejection ``reason``.

    Valid lines have a null ``reason``. Invalid lines have null fields and never fail the job.
    """
    # Only the last field may contain a comma. A quoted comma in an earlier field produces a token
    # with an unmatched quote, which that field's parser rejects.
    tokens = split("line_text", ",", len(ROSTER_FIELDS))
    raw_fields = {
        name: get(tokens, position) for position, name in enumerate(ROSTER_FIELDS)
    }
    reason = when(~col("line_text").rlike(_LINE), "malformed_line")
    for name in _REQUIRED:
        reason = reason.when(col(name).isNull(), f"bad_{name}")
    return (
        lines_df.where(col("line_no") > 1)
        .withColumns(raw_fields)
        .withColumns({name: _unquote(col(name)) for name in ROSTER_FIELDS})
        .withColumns({name: parse(col(name)) for name, parse in ROSTER_FIELDS.items()})
        .withColumn("reason", reason)
        .withColumns(
            {name: when(isnull("reason"), col(name)) for name in ROSTER_FIELDS}
        )
    )
