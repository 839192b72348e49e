"""Read and write Finance's general ledger CSV files, and parse records from its change feed."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rxledger.functions.frames import with_columns, select_columns
from rxledger.sources.schemas import MONEY_TYPE, SCHEMAS, to_ddl
from rxledger.sources.tables import Table

GL_COLUMNS = tuple(SCHEMAS["finance_gl"])
GL_KEY_COLUMNS = ("brand_id", "country_id", "gl_month")
GL_AMOUNT_COLUMNS = ("gl_gross_revenue", "gl_net_revenue")

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FIRST_OF_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-(0[1-9]|1[0-2])-01\z"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,%d}(\.[0-9]{1,2})?\z"
# A quoted field with inner quotes doubled, or one with no quotes or line breaks. Possessive to avoid backtracking on long lines.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_gl_csv(ledger_df: DataFrame, path: str) -> None:
    """Write ledger rows to a new directory as CSV files with a header.

    Nulls are written as empty fields and empty strings as ``""``, so they can be distinguished on read.
    """
    ledger_df.select(*GL_COLUMNS).write.options(
        **_CSV_OPTIONS, dateFormat="yyyy-MM-dd"
    ).csv(path)


def read_gl_csv(
    spark: SparkSession,
    path: str | list[str],
    precision: int = 18,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Read ledger CSV files into typed rows. A header mismatch or malformed record fails the job.

    Fields are validated as strings before casting, because Spark's CSV parser would read ``1,5``
    as 15 and round off fractions of a cent. With ``quoted_line_breaks``, files are not splittable
    and each is read by one task, so enable it only for a ledger spread across many files.
    """

    def strict_cast(column: str, pattern: str, dtype: str) -> str:
        cast_expr = (
            f"IF({column} RLIKE r'{pattern}', try_cast({column} AS {dtype}), NULL)"
        )
        error_expr = (
            f"raise_error(concat('Malformed {column} in the ledger: ', {column}))"
        )
        return f"IF({column} != '', coalesce({cast_expr}, {error_expr}), NULL)"

    raw_df = spark.read.options(
        **_CSV_OPTIONS,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        multiLine=quoted_line_breaks,
        columnPruning=False,
        # Use a null marker that never occurs, because the default would also turn empty strings into nulls.
        nullValue=uuid4().hex,
    ).csv(path, schema=to_ddl(dict.fromkeys(GL_COLUMNS, "string")))
    amount_exprs = {
        name: strict_cast(
            name, _AMOUNT_PATTERN % (precision - 2), f"decimal({precision},2)"
        )
        for name in GL_AMOUNT_COLUMNS
    }
    return with_columns(
        raw_df, gl_month=strict_cast("gl_month", _DATE_PATTERN, "date"), **amount_exprs
    )


class GlExportTable(Table):
    """A published table with the general ledger schema, stored as CSV for Finance to collect from its directory."""

    def _write(self, df: DataFrame, path: str, month_column: str | None) -> None:
        write_gl_csv(df, path)

    def _scan(self, paths: list[str], columns: dict[str, str]) -> DataFrame:
        return read_gl_csv(self.spark, paths, precision=38, quoted_line_breaks=True)


def parse_changes(feed_df: DataFrame) -> DataFrame:
    """Parse the ledger record in each change feed row, flagging invalid records instead of failing.

    The result has the feed columns plus ``is_valid``, the five ledger columns and ``reason``.
    Invalid rows have null ledger columns, and ``reason`` names the first failed check.
    """
    terminated_line = "concat(line, ',')"
    is_well_formed = rf"{terminated_line} RLIKE r'\A(?:(?:{_CSV_FIELD_PATTERN}),){{{len(GL_COLUMNS)}}}\z'"
    split_expr = f"IF({is_well_formed}, regexp_extract_all({terminated_line}, r'({_CSV_FIELD_PATTERN}),', 1), NULL)"
    unquote_expr = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    # explode blocks predicate pushdown, which would otherwise re-evaluate the split for every field reference in a filter.
    split_df = with_columns(
        feed_df,
        fields=f"explode(array(transform({split_expr}, field -> {unquote_expr})))",
    )
    fields_df = with_columns(
        split_df, **{name: f"fields[{index}]" for index, name in enumerate(GL_COLUMNS)}
    )

    has_invalid_amount = " OR ".join(
        f"({name} != '' AND {name} NOT RLIKE r'{_AMOUNT_PATTERN % 16}')"
        for name in GL_AMOUNT_COLUMNS
    )
    validated_df = with_columns(
        fields_df,
        reason=f"""CASE
            WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'unknown_op'
            WHEN line IS NULL OR line = '' THEN 'no_record'
            WHEN fields IS NULL THEN 'not_five_fields'
            WHEN gl_month = 'gl_month' THEN 'echoed_header'
            WHEN brand_id = '' OR country_id = '' THEN 'empty_id'
            WHEN gl_month NOT RLIKE r'{_FIRST_OF_MONTH_PATTERN}' THEN 'bad_month'
            WHEN {has_invalid_amount} THEN 'bad_amount'
        END""",
    )
    column_exprs = {
        "brand_id": "brand_id",
        "country_id": "country_id",
        "gl_month": "try_cast(gl_month AS date)",
        **{
            name: f"try_cast(nullif({name}, '') AS {MONEY_TYPE})"
            for name in GL_AMOUNT_COLUMNS
        },
    }
    return select_columns(
        validated_df,
        *feed_df.columns,
        is_valid="reason IS NULL",
        **{
            name: f"IF(reason IS NULL, {expr}, NULL)"
            for name, expr in column_exprs.items()
        },
        reason="reason",
    )


def get_valid_changes(parsed_df: DataFrame) -> DataFrame:
    """Return the valid, typed change records from the output of :func:`parse_changes`."""
    return parsed_df.filter("is_valid").select(
        "change_id", "changed_at", "op", *GL_COLUMNS
    )


def get_invalid_changes(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid rows from :func:`parse_changes`, with their original feed columns and ``reason``."""
    return parsed_df.filter("NOT is_valid").select(
        *SCHEMAS["finance_gl_feed"], "reason"
    )
