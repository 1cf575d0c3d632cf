"""CSV reading and writing for the feature table, and validation of externally supplied lines."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    from_csv,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from kinscope.functions.cleaning import blank_to_null
from kinscope.operators.ranking import rank_all
from kinscope.schemas import FEATURE_TABLE, Schema, to_ddl
from kinscope.sources.saved import MARK_SUCCESS_KEY, UpsertTable, SnapshotTable

# Escape quotes by doubling them, and preserve whitespace and line breaks in text fields.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable (one task reads each file), so keep the files small.
ROWS_PER_FILE = 1_000_000

HEADER_PREFIX = "account_id,"
TEXT_COLUMN = "company_size"
NUMERIC_COLUMN_TYPES = {
    name: dtype for name, dtype in FEATURE_TABLE.items() if name != TEXT_COLUMN
}
ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
INTEGER_PATTERN = r"(?:-?[0-9]++)?"
DECIMAL_PATTERN = r"(?:-?[0-9]++(?:\.[0-9]++)?)?"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new folder. Null, NaN and '' become empty fields."""
    empty_values = {"double": "double('NaN')", "float": "float('NaN')", "string": "''"}
    select_exprs = (
        (
            f"nullif(`{name}`, {empty_values[dtype]}) AS `{name}`"
            if dtype in empty_values
            else f"`{name}`"
        )
        for name, dtype in df.dtypes
    )
    writer = df.selectExpr(*select_exprs).write.option(MARK_SUCCESS_KEY, "true")
    writer.options(maxRecordsPerFile=ROWS_PER_FILE, **CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: Schema = FEATURE_TABLE
) -> DataFrame:
    """Read CSV files with the given schema, failing on a header mismatch or malformed row."""
    reader = spark.read.schema(to_ddl(schema)).options(**CSV_OPTIONS)
    return reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST").csv(
        path
    )


class SavedFeatureFile(SnapshotTable):
    """A feature table stored as CSV files."""

    def _write(self, df: DataFrame, path: str) -> None:
        write_csv(df.select(*FEATURE_TABLE), path)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return read_csv(self.spark, list(paths))


class ParsedLines(NamedTuple):
    """Parsed lines, split into valid and invalid records.

    `good` has line_id and the typed feature columns. `broken` has line_id, line_text and reason.
    """

    good: DataFrame
    broken: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as (line_id, line_text), numbered from 1 in file name order."""
    order_exprs = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() n",
    )
    lines_df = spark.read.text(path).selectExpr("value", *order_exprs)
    numbered_df = rank_all(lines_df, [col(name) for name in lines_df.columns[1:]])
    return numbered_df.selectExpr("rank AS line_id", "value AS line_text")


def parse_feature_lines(lines_df: DataFrame) -> ParsedLines:
    """Parse and validate raw lines (line_id, line_text) against the feature table's schema.

    Header lines are skipped wherever they appear; every other line is either valid or invalid.
    Spark's CSV parser accepts more than the format allows, such as '1e3', 'NaN' or a stray quote,
    so lines must pass a regex check before they are parsed.
    """
    line = col("line_text")
    numeric_csv, text = _split_numeric_and_text(line)
    schema = f"{to_ddl(NUMERIC_COLUMN_TYPES)}, unfit string"
    parsed_fields = from_csv(
        numeric_csv, schema, {"columnNameOfCorruptRecord": "unfit"}
    )
    is_well_formed = line.rlike(
        _line_pattern(map(_field_pattern, FEATURE_TABLE.values()))
    )
    # The explode blocks predicate pushdown, so each line is matched and parsed only once.
    parsed_df = lines_df.filter(
        line.isNull() | ~line.startswith(HEADER_PREFIX)
    ).withColumn("fields", explode(array(when(is_well_formed, parsed_fields))))

    double_columns = [
        name for name, dtype in NUMERIC_COLUMN_TYPES.items() if dtype == "double"
    ]
    finite_sql = " AND ".join(
        f"NOT abs(fields.{name}) <=> double('inf')" for name in double_columns
    )
    is_in_range = expr(f"fields.unfit IS NULL AND {finite_sql}")
    is_valid = isnotnull("fields.account_id") & is_in_range
    reason = (
        when(line.isNull() | (line == ""), "empty_line")
        .when(
            ~line.rlike(rf"\A{ANY_FIELD_PATTERN}(?:,{ANY_FIELD_PATTERN})*+\z"),
            "stray_quote",
        )
        .when(
            ~line.rlike(_line_pattern(ANY_FIELD_PATTERN for _ in FEATURE_TABLE)),
            "wrong_field_count",
        )
        .when(isnull("fields"), "malformed_number")
        .when(~is_in_range, "number_out_of_range")
        .otherwise("no_account_id")
    )
    valid_df = parsed_df.filter(is_valid).select(
        "line_id", "fields.*", text.alias(TEXT_COLUMN)
    )
    invalid_df = parsed_df.filter(~is_valid).select(
        "line_id", "line_text", reason.alias("reason")
    )
    return ParsedLines(valid_df.select("line_id", *FEATURE_TABLE), invalid_df)


def get_quarantine_table(spark: SparkSession, work_dir: str) -> UpsertTable:
    """Return a work folder's table of invalid lines, which deduplicates redelivered lines."""
    return UpsertTable(spark, f"{work_dir}/quarantine", ["line_id", "line_text"])


def _field_pattern(kind: str) -> str:
    if kind == "string":
        return ANY_FIELD_PATTERN
    number_pattern = DECIMAL_PATTERN if kind == "double" else INTEGER_PATTERN
    return f'(?:{number_pattern}|"{number_pattern}")'


def _line_pattern(field_patterns: Iterable[str]) -> str:
    return rf"\A{','.join(field_patterns)}\z"


def _split_numeric_and_text(line: Column) -> tuple[Column, Column]:
    """Split a well-formed line into unquoted numeric CSV and the value of its text field.

    Only the text can contain commas, so the fields after it are counted from the end of the line.
    """
    text_index = list(FEATURE_TABLE).index(TEXT_COLUMN)
    head = substring_index(line, ",", text_index)
    tail = substring_index(line, ",", text_index - len(NUMERIC_COLUMN_TYPES))
    raw_text = line.substr(
        length(head) + 2, length(line) - length(head) - length(tail) - 2
    )
    text = replace(regexp_replace(raw_text, r'\A"|"\z', ""), lit('""'), lit('"'))
    return replace(concat_ws(",", head, tail), lit('"')), blank_to_null(text)
