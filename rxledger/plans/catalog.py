"""Access a built warehouse from its location alone: read models by name, run SQL and publish a data dictionary."""

from __future__ import annotations

from functools import partial
from threading import RLock

from pyspark.sql import DataFrame

from rxledger.functions.concurrency import run_concurrently
from rxledger.functions.exact import cast_money
from rxledger.functions.frames import (
    select_columns,
    quoted,
    union_by_name,
    aggregate_by,
    text_literal,
)
from rxledger.functions.scratch import new_scratch_path
from rxledger.operators.metrics import METRICS, SumMetric
from rxledger.operators.profiles import profile_columns
from rxledger.operators.staging import (
    STAGING_VIEWS,
    build_staging_view,
    get_staging_exprs,
)
from rxledger.plans.build import (
    FACT_TABLE,
    MODEL_LAYERS,
    get_model_table,
    load_source_ledgers,
)
from rxledger.sources.tables import Warehouse

# Maps each view and table published by a build to its layer.
OBJECT_LAYERS = dict.fromkeys(STAGING_VIEWS, "staging") | MODEL_LAYERS

DESCRIPTIONS = {
    "stg_sales": "What was shipped and billed, as delivered, with paid units and free samples added up.",
    "stg_rebates_govt": "Rebates owed to government payers, as booked.",
    "stg_rebates_commercial": "Rebates owed to commercial payers, as booked.",
    "stg_chargebacks_accrual": "What distributors were expected to claim back, estimated in the month of sale.",
    "stg_chargebacks_actual": "What distributors did claim back, with the month in which each claim came.",
    "stg_returns": "Goods sent back, with the month of their sale and the month of their return.",
    "stg_sellthrough": "What distributors received, sold on and held, with the fraction sold on.",
    "seed_finance_gl": "Finance's own gross and net revenue per brand, country and month.",
    "dim_brands": "Every brand with sales, with its name, classes and molecule.",
    "dim_countries": "Every country with sales, with its name, currency and region.",
    "dim_market_class": "The market panel's volumes, flagged with the market definitions that include them.",
    "time_spine": "Every day of the reporting calendar.",
    "fct_brand_revenue": "The governed deductions, net revenue, units, margin and market share of every sale.",
    "rpt_governed_revenue": "The governed figures as reporting tools get them, with money in whole units.",
    "rpt_metric_divergence": "Every sale under the competing definitions, with the gap in each of five scenarios.",
}

# Monthly revenue per country in each layer, for tracing where a discrepancy originates.
REVENUE_TRACE_SQL = """
SELECT country_id, month, region, staged_gross, fact_net, report_rows, report_net, gl_net
FROM (
    SELECT country_id, month,
           CAST(sum(staged) AS decimal(38,2)) AS staged_gross, sum(governed) AS fact_net,
           count(in_report) AS report_rows, sum(reported) AS report_net, CAST(sum(booked) AS decimal(38,2)) AS gl_net
    FROM (
        SELECT country_id, sale_month, gross_revenue, NULL, NULL, NULL, NULL FROM staging.stg_sales
        UNION ALL SELECT country_id, sale_month, NULL, net_revenue, NULL, NULL, NULL FROM facts.fct_brand_revenue
        UNION ALL SELECT country_id, sale_month, NULL, NULL, true, net_revenue, NULL FROM reports.rpt_governed_revenue
        UNION ALL SELECT country_id, gl_month, NULL, NULL, NULL, NULL, gl_net_revenue FROM seeds.seed_finance_gl
    ) AS figures (country_id, month, staged, governed, in_report, reported, booked)
    GROUP BY country_id, month
)
LEFT JOIN dimensions.dim_countries USING (country_id)
"""

_NET_REVENUE_COLUMNS = ("net_revenue", "governed_net_revenue", "gl_net_revenue")
# View names in a session can only refer to one warehouse at a time.
_CATALOG_LOCK = RLock()


def published(warehouse: Warehouse, model: str) -> DataFrame:
    """Return the current rows of a view or table listed in :data:`OBJECT_LAYERS`."""
    if model not in OBJECT_LAYERS:
        raise ValueError(
            f"Unknown model {model!r}; choose from {', '.join(OBJECT_LAYERS)}"
        )
    return (
        get_model_table(warehouse, model).read()
        if model in MODEL_LAYERS
        else build_staging_view(load_source_ledgers(warehouse), model)
    )


def register_views(warehouse: Warehouse) -> None:
    """Register every model as a ``layer.model`` view in the session catalog.

    The views reference directories rather than files, so they pick up later builds and refreshes
    automatically. Neither creating nor dropping them modifies the warehouse.
    """
    spark = warehouse.spark
    source_locations = load_source_ledgers(warehouse).origins

    def register_view(model: str) -> None:
        if ledger := STAGING_VIEWS.get(model):
            query = f"SELECT {', '.join(get_staging_exprs(model))} FROM {source_locations[ledger].in_sql(ledger)}"
        else:
            query = _build_folder_query(
                get_model_table(warehouse, model).path, published(warehouse, model)
            )
        comment = text_literal(DESCRIPTIONS[model])
        spark.sql(
            f"CREATE OR REPLACE VIEW {OBJECT_LAYERS[model]}.{model} COMMENT {comment} AS {query}"
        )

    with _CATALOG_LOCK:
        for layer in set(OBJECT_LAYERS.values()):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {text_literal(new_scratch_path(spark, layer))}"
            )
        run_concurrently(
            spark, *(partial(register_view, model) for model in OBJECT_LAYERS)
        )


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a Spark SQL query that references models as either ``layer.model`` or ``model``."""
    with _CATALOG_LOCK:
        register_views(warehouse)
        for model in OBJECT_LAYERS:
            published(warehouse, model).createOrReplaceTempView(model)
        return warehouse.spark.sql(query)


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Read each published model and return its row count, column count and total net revenue."""
    model_values, revenue_dfs = [], []
    for position, (model, layer) in enumerate(OBJECT_LAYERS.items()):
        df, object_type = published(warehouse, model), (
            "table" if model in MODEL_LAYERS else "view"
        )
        model_values.append(
            f"({position}, '{model}', '{layer}', '{object_type}', {len(df.columns)})"
        )
        net_column = next(
            (column for column in _NET_REVENUE_COLUMNS if column in df.columns), "NULL"
        )
        revenue_dfs.append(
            select_columns(df, place=str(position), net=cast_money(net_column))
        )
    models_df = warehouse.spark.sql(
        f"VALUES {', '.join(model_values)} AS listed (place, model, layer, kind, column_count)"
    )
    stats_df = aggregate_by(
        union_by_name(revenue_dfs),
        ["place"],
        row_count="count(*)",
        net_total="sum(net)",
    )
    return models_df.join(stats_df, "place", "left").selectExpr(
        "model",
        "layer",
        "kind",
        "coalesce(row_count, 0) AS row_count",
        "column_count",
        "net_total",
    )


def publish_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Overwrite and return the data dictionary, which has one row per column of each model."""
    metric_map_args = ", ".join(
        f"'{FACT_TABLE}.{metric.column}', struct('{name}' AS name, {text_literal(metric.label)} AS label)"
        for name, metric in METRICS.items()
        if isinstance(metric, SumMetric)
    )

    def describe_columns(model: str) -> DataFrame:
        metric_expr = (
            f"try_element_at(map({metric_map_args}), '{model}.' || column_name)"
        )
        return select_columns(
            profile_columns(published(warehouse, model)),
            layer=f"'{OBJECT_LAYERS[model]}'",
            model=f"'{model}'",
            column_name="column_name",
            data_type="data_type",
            row_count="row_count",
            null_count="row_count - value_count",
            description=text_literal(DESCRIPTIONS[model]),
            metric_name=f"{metric_expr}.name",
            metric_label=f"{metric_expr}.label",
        )

    return warehouse.table("audit", "data_dictionary").replace(
        union_by_name(map(describe_columns, OBJECT_LAYERS))
    )


def _build_folder_query(path: str, df: DataFrame) -> str:
    """Build a query over a Parquet directory. An empty partitioned table has no files to infer a schema from."""
    if not df.inputFiles():
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in df.dtypes)} WHERE false"
    columns = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in df.dtypes
    )
    return f"SELECT {columns} FROM parquet.{quoted(path)}"
