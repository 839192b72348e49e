"""Named metrics defined once over the governed fact table and queryable by any dimension or period."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.exact import cast_money, percent, exact_divide
from rxledger.functions.frames import with_columns, select_columns, aggregate_by
from rxledger.functions.periods import explode_grains, period_start
from rxledger.operators.dimensions import with_brand_attributes, with_country_attributes

ENTITIES = {"sale": "sale_id"}
TIME_DIMENSION = "sale_month"
DIMENSIONS = (
    TIME_DIMENSION,
    "brand_id",
    "brand_name",
    "country_id",
    "therapeutic_class",
    "sub_class",
    "sale_id",
)

PRODUCT_HIERARCHY = ("therapeutic_class", "sub_class", "brand_id")
GEOGRAPHY_HIERARCHY = ("region", "country_id")


@dataclass(frozen=True)
class SumMetric:
    """The sum of one fact column, additive across all dimensions and periods."""

    label: str
    column: str
    data_type: str
    description: str


@dataclass(frozen=True)
class RatioMetric:
    """The ratio of two sum metrics, to two decimal places. Computed after aggregation, never averaged."""

    label: str
    numerator: str
    denominator: str
    is_percentage: bool
    description: str


METRICS: dict[str, SumMetric | RatioMetric] = {
    "revenue_gross": SumMetric(
        "Gross Revenue", "gross_revenue", "decimal(38,2)", "Revenue as invoiced."
    ),
    "net_revenue": SumMetric(
        "Net Revenue",
        "net_revenue",
        "decimal(38,2)",
        "What is left after rebates, chargebacks and returns.",
    ),
    "total_deductions": SumMetric(
        "Total Deductions",
        "total_deductions",
        "decimal(38,2)",
        "The step from gross to net revenue.",
    ),
    "units_sold": SumMetric(
        "Units Sold (Ship-In)",
        "units_sold",
        "bigint",
        "Units that distributors were billed for.",
    ),
    "market_denominator_units": SumMetric(
        "Market Denominator Units (Sub-Class)",
        "sub_class_total_units",
        "bigint",
        "The size of the sub-class market. It counts once per sale, so group by brand where brands share a market.",
    ),
    "return_units": SumMetric(
        "Return Units",
        "return_units",
        "bigint",
        "Units sent back, counted in the month of their sale.",
    ),
    "free_sample_units": SumMetric(
        "Free Sample Units",
        "free_sample_units",
        "bigint",
        "Units given away, which earn nothing.",
    ),
    "market_share_pct": RatioMetric(
        "Market Share",
        "units_sold",
        "market_denominator_units",
        True,
        "Share of the sub-class, weighted by its size.",
    ),
    "margin_pct": RatioMetric(
        "Net Margin",
        "net_revenue",
        "revenue_gross",
        True,
        "Net over gross revenue, weighted by revenue.",
    ),
    "net_revenue_per_unit": RatioMetric(
        "Net Revenue per Unit",
        "net_revenue",
        "units_sold",
        False,
        "The price realised per paid unit.",
    ),
}


def query_metrics(
    fact: DataFrame,
    metrics: Sequence[str],
    by: Sequence[str] = (),
    grain: str | Sequence[str] = "month",
    where: Column | str | None = None,
) -> DataFrame:
    """Compute named metrics grouped by the dimensions in ``by``.

    ``where`` filters fact rows before aggregation. If ``sale_month`` is one of the dimensions,
    months are rolled up to ``grain`` and returned as ``period_start``. Multiple grains are computed
    in a single pass over the fact table and identified by a leading ``grain`` column.
    """
    keys = _get_dimension_columns(by)
    base_metrics = _get_base_metrics(metrics)
    filtered_df = fact if where is None else fact.filter(where)
    output_keys = ["period_start" if key == TIME_DIMENSION else key for key in keys]
    if TIME_DIMENSION not in keys:
        if grain != "month":
            raise ValueError(f"A grain needs {TIME_DIMENSION} among the dimensions")
        totals_df = aggregate_by(filtered_df, keys, **_build_fact_aggs(base_metrics))
    elif isinstance(grain, str):
        totals_df = aggregate_by(
            with_columns(filtered_df, period_start=period_start(TIME_DIMENSION, grain)),
            output_keys,
            **_build_fact_aggs(base_metrics),
        )
    else:
        monthly_df = aggregate_by(filtered_df, keys, **_build_fact_aggs(base_metrics))
        output_keys = ["grain", *output_keys]
        totals_df = aggregate_by(
            explode_grains(monthly_df, TIME_DIMENSION, grain),
            output_keys,
            **_build_rollup_aggs(base_metrics),
        )
    return select_columns(totals_df, *output_keys, **_build_output_exprs(metrics))


def get_required_fact_columns(
    metrics: Sequence[str], dimensions: Iterable[str]
) -> list[str]:
    """Return the fact columns required to compute ``metrics`` when grouping or filtering by ``dimensions``."""
    return [
        *_get_dimension_columns(dimensions),
        *(METRICS[name].column for name in _get_base_metrics(metrics)),
    ]


def rollup(
    fact: DataFrame, brands: DataFrame, countries: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Compute named metrics for every combination of product and geography hierarchy levels.

    ``product_level`` and ``geo_level`` count the grouping columns, which distinguishes subtotals from
    null values. Grouping sets replicate their input, so it is pre-aggregated by brand and country.
    """
    base_metrics = _get_base_metrics(metrics)
    brand_country_df = aggregate_by(
        fact, ["brand_id", "country_id"], **_build_fact_aggs(base_metrics)
    )
    brand_country_df = with_country_attributes(
        with_brand_attributes(brand_country_df, brands), countries
    )
    keys = [*PRODUCT_HIERARCHY, *GEOGRAPHY_HIERARCHY]
    grouping_sets = [
        [*PRODUCT_HIERARCHY[:product_level], *GEOGRAPHY_HIERARCHY[:geo_level]]
        for product_level in range(len(PRODUCT_HIERARCHY) + 1)
        for geo_level in range(len(GEOGRAPHY_HIERARCHY) + 1)
    ]
    agg_exprs = {
        "product_level": " + ".join(
            f"1 - grouping({key})" for key in PRODUCT_HIERARCHY
        ),
        "geo_level": " + ".join(f"1 - grouping({key})" for key in GEOGRAPHY_HIERARCHY),
        **_build_rollup_aggs(base_metrics),
    }
    totals_df = brand_country_df.groupingSets(grouping_sets, *keys).agg(
        *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
    )
    return select_columns(
        totals_df, "product_level", "geo_level", *keys, **_build_output_exprs(metrics)
    )


def _validate_names(
    kind: str, names: Iterable[str], valid_names: Iterable[str]
) -> None:
    unknown = [name for name in names if name not in valid_names]
    if unknown:
        raise ValueError(
            f"Unknown {kind} {', '.join(map(repr, unknown))}; choose from {', '.join(valid_names)}"
        )


def _get_dimension_columns(names: Iterable[str]) -> list[str]:
    columns = list(dict.fromkeys(ENTITIES.get(name, name) for name in names))
    _validate_names("dimension", columns, DIMENSIONS)
    return columns


def _get_base_metrics(metrics: Sequence[str]) -> list[str]:
    _validate_names("metric", metrics, METRICS)
    if not metrics:
        raise ValueError("Ask for at least one metric")
    base_metrics = []
    for name in metrics:
        metric = METRICS[name]
        base_metrics += (
            [name]
            if isinstance(metric, SumMetric)
            else [metric.numerator, metric.denominator]
        )
    return base_metrics


def _build_fact_aggs(base_metrics: Sequence[str]) -> dict[str, str]:
    return {name: f"sum({METRICS[name].column})" for name in base_metrics}


def _build_rollup_aggs(base_metrics: Sequence[str]) -> dict[str, str]:
    return {name: f"sum({name})" for name in base_metrics}


def _build_output_exprs(metrics: Sequence[str]) -> dict[str, str]:
    def build_expr(name: str) -> str:
        metric = METRICS[name]
        if isinstance(metric, SumMetric):
            return f"CAST({name} AS {metric.data_type})"
        if metric.is_percentage:
            return percent(metric.numerator, metric.denominator, 2)
        return cast_money(exact_divide(metric.numerator, metric.denominator, 2))

    return {name: build_expr(name) for name in metrics}
