"""Raw ledger and lookup tables, loaded lazily and validated against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, lru_cache
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from rxledger.functions.frames import quoted
from rxledger.sources.file_columns import validate_file_columns
from rxledger.sources.files import Location
from rxledger.sources.schemas import SCHEMAS, SchemaError, to_ddl, validate_columns


class SourceLocation(NamedTuple):
    """The location of an input table, resolvable from another session: a ``folder`` or a catalog ``database``."""

    folder: str | None = None
    database: str | None = None

    def open(self, spark: SparkSession, name: str) -> DataFrame:
        if self.folder:
            return scan_ledger(spark, self.folder, name)
        df = spark.table(self.in_sql(name))
        validate_columns(name, dict(df.dtypes), SCHEMAS[name])
        return df.select(*SCHEMAS[name])

    def in_sql(self, name: str) -> str:
        if self.folder:
            return f"parquet.{quoted(f'{self.folder}/{name}.parquet')}"
        return f"{self.database}.{name}" if self.database else name


@lru_cache(maxsize=256)
def _read_file_schema(
    spark: SparkSession, path: str, modified_at: int
) -> dict[str, str]:
    """Read the schema from a Parquet footer. This runs a Spark job, so the result is cached until the file changes."""
    return dict(spark.read.parquet(path).dtypes)


def scan_ledger(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<base_dir>/<name>.parquet`` with its declared schema.

    Raise :class:`SchemaError` if a column is missing or has the wrong type in any file.
    """
    path = f"{base_dir}/{name}.parquet"
    columns = SCHEMAS[name]
    df = spark.read.schema(to_ddl(columns)).parquet(path)
    location = Location(spark, path)
    if not location.is_folder():
        validate_columns(
            name, _read_file_schema(spark, path, location.modified_at()), columns
        )
        return df
    try:
        validate_columns(
            name, dict(spark.read.parquet(path, mergeSchema=True).dtypes), columns
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"{name}: its files hold a column in different types"
        ) from error
    validate_file_columns(spark, name, path, columns)
    return df


def _make_table_property(name: str) -> property:
    return property(lambda ledgers: ledgers[name], doc=f"The ``{name}`` table.")


class Ledgers:
    """A job's input tables, accessed by attribute or table name and loaded on first use."""

    sales = _make_table_property("raw_sales")
    govt_rebates = _make_table_property("raw_rebates_govt")
    commercial_rebates = _make_table_property("raw_rebates_commercial")
    typed_rebates = _make_table_property("raw_rebates_typed")
    accruals = _make_table_property("raw_chargebacks_accrual")
    receipts = _make_table_property("raw_chargebacks_actual")
    sellthrough = _make_table_property("raw_distributor_sellthrough")
    returns = _make_table_property("raw_returns")
    market = _make_table_property("raw_market_units")
    gl = _make_table_property("finance_gl")
    gl_feed = _make_table_property("finance_gl_feed")
    brands = _make_table_property("brand_lookup")
    countries = _make_table_property("country_lookup")

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        locations: Mapping[str, SourceLocation] | None = None,
    ):
        self._open_table = cache(open_table)
        # Tables computed in this session have no source location.
        self.origins = dict(locations or {})

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def at(
        cls, spark: SparkSession, locations: Mapping[str, SourceLocation]
    ) -> Ledgers:
        """Return ledgers that read each table from its own source location."""
        return cls(lambda name: locations[name].open(spark, name), locations)

    @classmethod
    def in_folder(cls, spark: SparkSession, base_dir: str) -> Ledgers:
        """Return ledgers backed by Parquet files under ``base_dir``."""
        return cls.at(
            spark,
            dict.fromkeys(
                SCHEMAS, SourceLocation(folder=Location(spark, base_dir).absolute())
            ),
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str | None = None) -> Ledgers:
        """Return ledgers backed by catalog tables or views in ``database``, or the current database by default."""
        location = SourceLocation(database=database)
        is_persistent = database not in (None, "global_temp")
        return cls(
            lambda name: location.open(spark, name),
            dict.fromkeys(SCHEMAS, location) if is_persistent else None,
        )

    def replacing(self, **overrides: DataFrame) -> Ledgers:
        """Return a copy of these ledgers with the given tables overridden."""
        for name, df in overrides.items():
            validate_columns(name, dict(df.dtypes), SCHEMAS[name])
        locations = {
            name: location
            for name, location in self.origins.items()
            if name not in overrides
        }
        return Ledgers(
            lambda name: (
                overrides[name].select(*SCHEMAS[name])
                if name in overrides
                else self[name]
            ),
            locations,
        )
