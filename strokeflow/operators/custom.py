"""Running user-written Python code as Spark operators.

Built-in column expressions cover the named jobs; these adapters are for logic
a user writes in Python:

- :func:`user_predicate` and :func:`user_row_function`: vectorized pandas
  UDFs over Arrow batches, used with ``filter`` and ``select``.
- :func:`flat_map_batches`: a one-to-many function applied to whole pandas
  batches with ``mapInPandas``.
- :func:`merge_by_key`: an associative, commutative merge of per-row states,
  in two phases: each batch of rows is merged into one state per key, then the
  states are brought together by key and merged in sorted order, many keys at once.
- :func:`ordered_fold`: an order-sensitive step function over each group,
  run by a Python table function that Spark feeds one group at a time in the
  requested order; it keeps only the current state, never the whole group.

The functions are shipped to the Python workers by value, so workers need
not have this package installed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

import strokeflow

cloudpickle.register_pickle_by_value(strokeflow)


def user_predicate(fn: Callable[..., pd.Series], *cols: Column | str) -> Column:
    """A boolean column computed by ``fn`` on pandas Series of the inputs."""
    return F.pandas_udf(fn, "boolean")(*cols)


def user_row_function(fn: Callable[..., pd.DataFrame], return_type: str, *cols: Column | str) -> Column:
    """A struct column computed by ``fn``, which returns a pandas DataFrame with
    the struct's fields as columns; select ``"<name>.*"`` to flatten it."""
    return F.pandas_udf(fn, return_type)(*cols)


def flat_map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Applies a one-to-many function to every batch of rows.

    ``fn`` maps a pandas DataFrame of input rows to a pandas DataFrame of output
    rows matching ``schema``; it may emit any number of rows per input row.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def _reduce_by_key(
    states: pd.DataFrame, keys: list[str], fields: list[str], merge: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]
) -> pd.DataFrame:
    """Merges the states of each key into one, pairing neighbours in rounds.

    Every round merges disjoint pairs of rows of the same key with one
    vectorized call, halving the rows of every key.
    """
    current = states.sort_values(keys, kind="stable").reset_index(drop=True)
    while len(current):
        grouped = current.groupby(keys, sort=False, dropna=False)
        pos = grouped.cumcount().to_numpy()
        size = grouped[keys[0]].transform("size").to_numpy()
        if (size <= 1).all():
            break
        has_partner = (pos % 2 == 0) & (pos + 1 < size)
        left = current[has_partner]
        right = current.iloc[left.index.to_numpy() + 1]
        merged = merge(left[fields].reset_index(drop=True), right[fields].reset_index(drop=True))
        merged = pd.concat([left[keys].reset_index(drop=True), merged[fields].reset_index(drop=True)], axis=1)
        alone = current[(pos % 2 == 0) & ~has_partner]
        current = pd.concat([merged, alone], ignore_index=True).sort_values(keys, kind="stable").reset_index(drop=True)
    return current


def merge_by_key(
    df: DataFrame,
    keys: Sequence[str],
    prepare: Mapping[str, Column],
    merge: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    state_schema: str,
) -> DataFrame:
    """One merged state per key from a user-written associative merge.

    ``prepare`` turns each row into state fields; ``merge(left, right)`` combines
    two aligned pandas DataFrames of states field-wise. The merge may be applied
    in any grouping and order, so it must be associative and commutative.
    ``state_schema`` is the DDL of keys and state fields.
    """
    keys = list(keys)
    fields = list(prepare)
    states = df.select(*keys, *[c.alias(n) for n, c in prepare.items()])

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _reduce_by_key(batch, keys, fields, merge)

    def in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the state of the key that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            last = batch[keys].iloc[-1]
            merged = _reduce_by_key(batch if held is None else pd.concat([held, batch], ignore_index=True), keys, fields, merge)
            goes_on = np.logical_and.reduce([merged[k].isna() if pd.isna(last[k]) else merged[k] == last[k] for k in keys])
            held = merged[goes_on]
            yield merged[~goes_on]
        if held is not None:
            yield held

    partial = states.mapInPandas(per_batch, state_schema)
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(in_order, state_schema)


def ordered_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: Callable[[object, dict], object],
    init: object,
    output_schema: str,
    emit: Callable[[dict, object], tuple] | None = None,
    finish: Callable[[dict, object], tuple] | None = None,
) -> DataFrame:
    """Folds each group's rows in order with a user-written step.

    ``step(state, row)`` returns the next state; ``row`` is a dict of the
    input columns. With ``emit`` a row ``emit(row, state)`` is produced after
    every input row (a scan); with ``finish`` one row ``finish(last_row,
    state)`` is produced per group (a fold). Spark hash-partitions by the keys
    and sorts by keys and order, then streams each group through the function,
    so a group never has to fit in memory.
    """

    @udtf(returnType=output_schema)
    class Fold:
        def __init__(self):
            self.state = init
            self.last = None

        def eval(self, row):
            values = row.asDict()
            self.state = step(self.state, values)
            self.last = values
            if emit is not None:
                yield emit(values, self.state)

        def terminate(self):
            if finish is not None and self.last is not None:
                yield finish(self.last, self.state)

    return Fold(df.asTable().partitionBy(*keys).orderBy(*order))
