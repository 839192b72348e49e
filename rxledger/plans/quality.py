"""Run declarative data quality checks on a built warehouse and store the failures."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame

from rxledger.functions.frames import (
    with_columns,
    select_columns,
    quoted,
    union_by_name,
    aggregate_by,
    text_literal,
)
from rxledger.functions.scratch import materialise
from rxledger.operators.checks import (
    FACT_CHECKS,
    LOOKUP_TABLES,
    VALUE_CHECK_KINDS,
    Check,
    find_check_failures,
    find_null_values,
    validate_check,
    count_string_values,
)
from rxledger.operators.staging import STAGING_VIEWS
from rxledger.plans.build import GL_SEED, load_source_ledgers
from rxledger.plans.catalog import published
from rxledger.sources.gl_records import GL_COLUMNS
from rxledger.sources.schemas import ENTRY_COLUMNS
from rxledger.sources.tables import Warehouse

WAREHOUSE_CHECKS = (
    *FACT_CHECKS,
    *(
        Check(view, "unique", ENTRY_COLUMNS[ledger].entry_id)
        for view, ledger in STAGING_VIEWS.items()
    ),
    *(Check(view, "not_null", "sale_id") for view in STAGING_VIEWS),
    *(
        Check(view, "accepted_values", column, lookup_table)
        for view in STAGING_VIEWS
        for column, lookup_table in LOOKUP_TABLES.items()
    ),
    *(Check(GL_SEED, "not_null", column) for column in GL_COLUMNS),
)
_CHECK_KEY_COLUMNS = ("model", "test_kind", "column_name")

ModelReader = Callable[[str], DataFrame]


def run_checks(
    warehouse: Warehouse, checks: Iterable[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Run all checks, even if some fail, and return ``failures``, ``failing_rows`` and ``passed`` for each.

    Failing values and rows are stored as JSON in ``audit/check_failures``, overwriting the previous run.
    A check with an unknown model, column or kind is rejected before any check runs.
    """
    checks = list(checks)
    check_keys = [
        [text_literal(part) for part in check[: len(_CHECK_KEY_COLUMNS)]]
        for check in checks
    ]
    if not checks or len(set(map(tuple, check_keys))) < len(checks):
        raise ValueError("Declare at least one check, and each only once")
    read_model = cache(partial(published, warehouse))
    references = load_source_ledgers(warehouse).replacing(
        finance_gl=read_model(GL_SEED)
    )
    for check in checks:
        validate_check(check, read_model(check.model))

    failures_df = warehouse.table("audit", "check_failures").replace(
        union_by_name(_find_failures(checks, read_model, references))
    )
    failure_counts_df = aggregate_by(
        failures_df,
        _CHECK_KEY_COLUMNS,
        failures="count(*)",
        failing_rows="sum(n_records)",
    )
    values_sql = ", ".join(f"({', '.join(key)})" for key in check_keys)
    checks_df = warehouse.spark.sql(
        f"VALUES {values_sql} AS declared ({', '.join(_CHECK_KEY_COLUMNS)})"
    )
    return with_columns(
        checks_df.join(failure_counts_df, list(_CHECK_KEY_COLUMNS), "left").fillna(0),
        passed="failures = 0",
    )


def _find_failures(
    checks: Sequence[Check], read_model: ModelReader, references: Ledgers
) -> Iterator[DataFrame]:
    """Yield check failures, batching each model's null checks into one scan and its string checks into another.

    The scans are separate because null checks need full rows, but only from files whose statistics show nulls.
    """
    null_checks, string_checks = [], []
    for check in checks:
        df = read_model(check.model)
        if check.kind == "not_null":
            null_checks.append(check)
        elif (
            check.kind in VALUE_CHECK_KINDS
            and dict(df.dtypes)[check.column] == "string"
        ):
            string_checks.append(check)
        else:
            yield _format_failures(find_check_failures(check, df, references), check)
    for model, model_checks in _grouped(null_checks, lambda check: check.model).items():
        df = read_model(model)
        yield _format_failures(
            find_null_values(df, [check.column for check in model_checks], df.columns),
            model_checks[0],
            "column_name",
        )
    if string_checks:
        yield from _find_text_check_failures(string_checks, read_model, references)


def _find_text_check_failures(
    checks: Sequence[Check], read_model: ModelReader, references: Ledgers
) -> Iterator[DataFrame]:
    """Compute value counts once per model, then evaluate each rule once across all models that declare it."""

    def get_rule_key(check: Check) -> Hashable:
        return (
            check.kind,
            check.column,
            check.accepted if isinstance(check.accepted, str) else id(check.accepted),
        )

    checks_by_model = _grouped(checks, lambda check: check.model)
    value_counts_df = materialise(
        union_by_name(
            with_columns(
                count_string_values(read_model(model), model_checks),
                model=text_literal(model),
            )
            for model, model_checks in checks_by_model.items()
        )
    )
    for rule_checks in _grouped(checks, get_rule_key).values():
        column = rule_checks[0].column
        models = [check.model for check in rule_checks]
        values_df = value_counts_df.filter(
            (value_counts_df.column_name == column) & value_counts_df.model.isin(models)
        )
        values_df = values_df.select(
            "model", values_df.value.alias(column), "n_records"
        )
        yield _format_failures(
            find_check_failures(rule_checks[0], values_df, references, tallied=True),
            rule_checks[0],
            "model",
        )


def _format_failures(
    failures_df: DataFrame, check: Check, *row_key_columns: str
) -> DataFrame:
    """Convert failures to the audit schema, taking ``row_key_columns`` from each row instead of from ``check``."""
    key_exprs = {
        column: column if column in row_key_columns else text_literal(value)
        for column, value in zip(_CHECK_KEY_COLUMNS, check)
    }
    payload_columns = ", ".join(
        quoted(column)
        for column in failures_df.columns
        if column not in row_key_columns
    )
    failure_expr = (
        f"to_json(struct({payload_columns}), map('ignoreNullFields', 'false'))"
    )
    return select_columns(
        failures_df,
        **key_exprs,
        failure=failure_expr,
        n_records="n_records" if check.kind in VALUE_CHECK_KINDS else "1L",
    )


def _grouped(
    checks: Iterable[Check], key: Callable[[Check], Hashable]
) -> dict[Hashable, list[Check]]:
    groups = defaultdict(list)
    for check in checks:
        groups[key(check)].append(check)
    return groups
