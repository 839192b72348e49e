"""Join helpers that reduce shuffle with Bloom filters and handle key skew with salting."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.exact import split_cent_parts, combine_cent_parts
from rxledger.functions.frames import (
    with_columns,
    select_columns,
    quoted,
    union_by_name,
    aggregate_by,
)
from rxledger.functions.windows import over

# A Bloom filter has at most 2^20 64-bit words, regardless of the number of keys.
BLOOM_FILTER_ADDRESS_BITS = 20

# Approximate row count at which a key is considered hot. A 1-in-64 sample detects this reliably.
HOT_KEY_ROWS = 1024
SAMPLE_ONE_IN = 64
ROWS_PER_PIECE = 256
# Only the hottest keys are salted. Any other key has under 1 / 128 of the rows and is left to adaptive execution.
MAX_SALTED_KEYS = 128
MAX_CACHED_SAMPLES = 512
# Aggregating hot keys separately needs a second scan, so a key must have this fraction of an average task's rows.
HOT_TASK_SHARE = 0.5

# Hot keys cached by application, plan and threshold. They only balance joins, so stale entries never change results.
_samples: dict[tuple[str, int, float], dict[int, int]] = {}

# Estimated row counts of the most frequent keys, by key hash. The None entry holds the total for all keys.
KeySizes = dict[int | None, int]


class KeySample(NamedTuple):
    """Key size estimates for several joins from one sample. Pass as ``like`` to avoid sampling for each join."""

    rows: DataFrame
    sizes: dict[tuple[str, ...], KeySizes]


SkewSource = DataFrame | KeySample | None


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection."""
    return rows.sample(1 / SAMPLE_ONE_IN, seed=0)


def estimate_key_sizes(
    sample: DataFrame, key_sets: Sequence[Sequence[str]]
) -> KeySample:
    """Estimate key sizes for several joins in one pass over :func:`sample_for_skew` output, extra columns allowed."""
    hash_exprs = ", ".join(_key_hash_expr(sample, keys) for keys in key_sets)
    hashed_df = sample.selectExpr(
        f"posexplode(array({hash_exprs})) AS (place, key_hash)"
    )
    counts = hashed_df.groupingSets(
        [["place", "key_hash"], ["place"]], "place", "key_hash"
    ).count()
    ranked_df = with_columns(
        _estimate_large_key_sizes(counts),
        position=f"row_number() {over(['place'], 'size DESC, key_hash')}",
    )
    sizes = {tuple(keys): {} for keys in key_sets}
    for row in ranked_df.filter(f"position <= {MAX_SALTED_KEYS + 1}").collect():
        sizes[tuple(key_sets[row.place])][row.key_hash] = row.size
    return KeySample(sample, sizes)


def bloom_prefilter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Drop nearly all ``rows`` whose key is not in ``wanted``, without shuffling them. There are no false negatives.

    Apply this before an exact join so that it shuffles little more than the matching rows. Only a
    fixed-size Bloom filter of the keys is broadcast. Beyond a few tens of millions of keys the filter
    saturates and its false positive rate rises. With ``how="left_anti"``, returns the rows that
    would otherwise be dropped.
    """

    def get_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
        one = F.lit(1).cast("long")
        first_bit, second_bit = (
            F.call_function("shiftleft", one, F.pmod(key_hash, modulus).cast("int"))
            for modulus in (64, 61)
        )
        return F.shiftrightunsigned(
            key_hash, 64 - BLOOM_FILTER_ADDRESS_BITS
        ), first_bit.bitwiseOR(second_bit)

    word_col = f"word_{uuid4().hex}"
    bits_col = f"bits_{uuid4().hex}"
    dtypes = dict(rows.dtypes)
    word_index, mask = get_index_and_mask(
        F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in keys))
    )
    bloom_df = wanted.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    word_index, mask = get_index_and_mask(F.xxhash64(*keys))
    return rows.join(
        F.broadcast(bloom_df),
        (word_index == F.col(word_col)) & (F.col(bits_col).bitwiseAND(mask) == mask),
        how,
    )


def semi_join(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is in ``wanted``. Most unmatched rows are dropped before the shuffle."""
    matched_df = bloom_prefilter(rows, wanted, keys).join(
        wanted.select(*keys), list(keys), "left_semi"
    )
    return matched_df.select(*map(quoted, rows.columns))


def anti_join(
    rows: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``excluded_df``. Scans ``rows`` twice so that most skip the shuffle."""
    false_positives_df = bloom_prefilter(rows, excluded_df, keys).join(
        excluded_df.select(*keys), list(keys), "left_anti"
    )
    return bloom_prefilter(rows, excluded_df, keys, "left_anti").union(
        false_positives_df.select(*map(quoted, rows.columns))
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: SkewSource = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per key. Null keys never match.

    Each hot key, including null, is salted across multiple tasks, and its lookup row is replicated for
    each salt. Hot keys are detected eagerly by a small job that samples the key columns. If ``rows`` is
    expensive to compute, pass a cheaper DataFrame with a similar key distribution as ``like``. Without hot
    keys this is a plain join, and a table just grouped by the keys is not reshuffled. Salting is also
    skipped if Spark will broadcast the table, since ``rows`` is then not shuffled.
    """
    num_salts_expr = (
        None
        if _is_broadcastable(table)
        else _pieces(rows if like is None else like, keys)
    )
    return _salted_join(rows, table, keys, how, num_salts_expr)


def pair_up(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with skew on either or both sides. Each side is salted separately, forming a grid of tasks."""
    salt_cols = []
    left_num_salts = _pieces(left, keys)
    right_num_salts = _pieces(right, keys)
    if left_num_salts:
        salt_cols.append("left_salt")
        left = _add_salt(left, left_num_salts, "left_salt")
        right = _replicate_per_salt(right, left_num_salts, "left_salt")
    if right_num_salts:
        salt_cols.append("right_salt")
        left = _replicate_per_salt(left, right_num_salts, "right_salt")
        right = _add_salt(right, right_num_salts, "right_salt")
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def sum_by_key(keys: Sequence[str], *entries: DataFrame) -> DataFrame:
    """Sum all non-key columns of several ledgers per key in a single shuffle. A sum with no values is null."""
    union_df = union_by_name(entries)
    return aggregate_by(
        union_df,
        keys,
        **{name: f"sum({name})" for name in union_df.columns if name not in keys},
    )


def join_totals(
    rows: DataFrame,
    keys: Sequence[str],
    *entries: DataFrame,
    like: SkewSource = None,
    spread_by: Collection[str] | None = None,
) -> DataFrame:
    """Join the per-key totals of ``entries`` to ``rows``. Aggregating first prevents join fan-out.

    Amounts are summed and shuffled as integers (see :func:`split_cent_parts`); only the totals are cast to decimal.
    """
    union_df = union_by_name(entries)
    sum_exprs = {}
    total_exprs = {}
    for name, dtype in union_df.drop(*keys).dtypes:
        if dtype == "decimal(18,2)":
            high, low = split_cent_parts(name)
            sum_exprs |= {f"{name}_high": f"sum({high})", f"{name}_low": f"sum({low})"}
            total_exprs[name] = combine_cent_parts(f"{name}_high", f"{name}_low")
        else:
            sum_exprs[name], total_exprs[name] = f"sum({name})", name
    agg_df = select_columns(
        aggregate_with_key_hash(union_df, keys, **sum_exprs),
        "key_hash",
        *keys,
        **total_exprs,
    )
    return join_aggregates(rows, agg_df, keys, like, spread_by)


def aggregate_with_key_hash(
    rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str
) -> DataFrame:
    """Compute named SQL aggregates by ``key_hash`` and ``keys``, so :func:`join_aggregates` need not reshuffle them."""
    return aggregate_by(_with_key_hash(rows, keys), ["key_hash", *keys], **agg_exprs)


def join_aggregates(
    rows: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    like: SkewSource = None,
    spread_by: Collection[str] | None = None,
) -> DataFrame:
    """Like :func:`lookup_join`, for :func:`aggregate_with_key_hash` output with the same keys in the same order.

    ``agg_df`` grows with the ledgers, so it is never broadcast, however small their compressed files are.
    The key hash is the first join key, so sorting compares one integer instead of ids with a long common prefix.

    ``agg_df`` is not reshuffled even if there are hot keys. Their rows are salted across multiple tasks and
    get their totals from a broadcast of only those keys. The salt is hashed from all columns, or from those in
    ``spread_by``. Set it if ``rows`` has expensive columns, or Spark will compute them even when they are unused.
    """
    num_salts_expr = _pieces(rows if like is None else like, keys, HOT_TASK_SHARE)
    if not num_salts_expr:
        return (
            _with_key_hash(rows, keys)
            .join(agg_df.hint("merge"), ["key_hash", *keys], "left")
            .drop("key_hash")
        )

    hash_cols = [
        quoted(column)
        for column in rows.columns
        if spread_by is None or column in spread_by
    ]
    salted_df = with_columns(
        _add_salt(_with_key_hash(rows, keys), num_salts_expr, "salt", hash_cols),
        salted_hash="key_hash ^ salt",
    )
    hot_aliases = {
        name: f"{name}_if_hot" for name in agg_df.drop("key_hash", *keys).columns
    }
    joined_df = (
        salted_df.drop("key_hash", "salt")
        .join(
            agg_df.withColumnRenamed("key_hash", "salted_hash").hint("merge"),
            ["salted_hash", *keys],
            "left",
        )
        .transform(_with_key_hash, keys)
        .join(
            F.broadcast(
                agg_df.filter(f"{num_salts_expr} > 1").withColumnsRenamed(hot_aliases)
            ),
            ["key_hash", *keys],
            "left",
        )
    )
    total_exprs = {
        name: f"coalesce({name}, {alias})" for name, alias in hot_aliases.items()
    }
    return with_columns(joined_df, **total_exprs).drop(
        "key_hash", "salted_hash", *hot_aliases.values()
    )


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_columns(rows, key_hash=f"xxhash64({', '.join(keys)})")


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    num_salts_expr: str | None,
) -> DataFrame:
    if not num_salts_expr:
        return rows.join(table, list(keys), how)
    return (
        _add_salt(rows, num_salts_expr, "salt")
        .join(_replicate_per_salt(table, num_salts_expr, "salt"), [*keys, "salt"], how)
        .drop("salt")
    )


def _is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table is within Spark's auto-broadcast threshold and has no top-level join hint."""
    query_execution = table._jdf.queryExecution()
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    if query_execution.analyzed().nodeName() == "ResolvedHint":
        return False
    return (
        query_execution.optimizedPlan().stats().sizeInBytes()
        <= sql_conf.autoBroadcastJoinThreshold()
    )


def _pieces(
    like: DataFrame | KeySample, keys: Sequence[str], task_share: float = 0
) -> str | None:
    """Return a SQL expression for the number of salts for a row's key, or None if there are no hot keys.

    A key with less than ``task_share`` of an average task's rows is not hot, regardless of its row count.
    """
    rows = like.rows if isinstance(like, KeySample) else like
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = task_share / num_partitions
    hot_keys = (
        _select_hot_keys(like.sizes[tuple(keys)], share)
        if isinstance(like, KeySample)
        else _find_hot_keys(rows, keys, share)
    )
    entries = ", ".join(
        f"{key_hash}L, {min(size // ROWS_PER_PIECE, num_partitions)}"
        for key_hash, size in hot_keys.items()
    )
    return (
        f"coalesce(try_element_at(map({entries}), {_key_hash_expr(rows, keys)}), 1)"
        if hot_keys
        else None
    )


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], share: float
) -> dict[int, int]:
    hashed_df = select_columns(rows, key_hash=_key_hash_expr(rows, keys))
    cache_key = (
        rows.sparkSession.sparkContext.applicationId,
        hashed_df.semanticHash(),
        share,
    )
    if (hot_keys := _samples.get(cache_key)) is None:
        # The rollup also gives the total row count, under a null hash, so the input is computed only once.
        counts = sample_for_skew(hashed_df).rollup("key_hash").count()
        if len(_samples) >= MAX_CACHED_SAMPLES:
            _samples.clear()
        hot_keys = _samples[cache_key] = _select_hot_keys(
            dict(
                _estimate_large_key_sizes(counts)
                .orderBy(F.desc("size"))
                .take(MAX_SALTED_KEYS + 1)
            ),
            share,
        )
    return hot_keys


def _select_hot_keys(sizes: KeySizes, share: float) -> dict[int, int]:
    min_size = sizes.get(None, 0) * share
    return {
        key_hash: size
        for key_hash, size in sizes.items()
        if key_hash is not None and size >= min_size
    }


def _estimate_large_key_sizes(counts: DataFrame) -> DataFrame:
    return (
        with_columns(counts, size=f"count * {SAMPLE_ONE_IN}")
        .drop("count")
        .filter(f"size >= {HOT_KEY_ROWS}")
    )


def _key_hash_expr(rows: DataFrame, keys: Sequence[str]) -> str:
    dtypes = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"


def _add_salt(
    rows: DataFrame,
    num_salts_expr: str,
    salt_col: str,
    hash_cols: Sequence[str] = ("*",),
) -> DataFrame:
    """Add a salt column that does not depend on row order, so a retried task assigns the same salts."""
    return rows.selectExpr(
        "*",
        f"pmod(hash({', '.join(['spark_partition_id()', *hash_cols])}), {num_salts_expr}) AS {salt_col}",
    )


def _replicate_per_salt(
    rows: DataFrame, num_salts_expr: str, salt_col: str
) -> DataFrame:
    return rows.selectExpr(
        "*", f"explode(sequence(0, {num_salts_expr} - 1)) AS {salt_col}"
    )
