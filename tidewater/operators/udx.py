"""Extension points for a caller's own logic.

Built-in column expressions are always preferred (they stay in the JVM and
in generated code).  When logic cannot be written with them, these wrappers
run it with Arrow batches (pandas), never row by row:

* :func:`map_values` / :func:`keep_where` - one-to-one functions and predicates;
* :func:`flat_map` - one-to-many functions over whole batches;
* :func:`register_table_function` - a table function callable from SQL with a
  declared row type (``LATERAL``);
* :func:`fold_window` - a pairwise fold of each window's values in arrival order;
* :func:`accumulate` - an aggregate with its own accumulator type, combined
  per partition first and merged per key, like a combiner;
* :func:`process_windows` - a function of a window's key, bounds and rows;
* :func:`keyed_process_stream` - a per-key stateful function over a stream.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.streaming.state import GroupStateTimeout


def map_values(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """A vectorised one-to-one function usable as a column expression."""
    return pandas_udf(fn, return_type)


def keep_where(df: DataFrame, column: str, predicate: Callable[[pd.Series], pd.Series]) -> DataFrame:
    """Rows whose ``column`` satisfies a vectorised predicate."""
    test = pandas_udf(predicate, "boolean")
    return df.where(test(F.col(column)))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row; ``fn`` maps one Arrow batch at a time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out):  # an empty frame carries no types for Arrow to convert
                yield _plain_strings(out)
    return df.mapInPandas(run, schema)


def _plain_strings(frame: pd.DataFrame) -> pd.DataFrame:
    """Arrow-backed string columns as plain object columns, which Spark's Arrow writer accepts."""
    text = [c for c in frame.columns if pd.api.types.is_string_dtype(frame[c]) and frame[c].dtype != object]
    return frame.astype({c: object for c in text}) if text else frame


def register_table_function(spark, name: str, fn: Callable[[str], Iterator[tuple]], return_type: str):
    """Register ``fn`` (one text argument, yields tuples) as a SQL table function ``name``.

    Usable as ``SELECT ... FROM t LEFT JOIN LATERAL name(t.col) ON TRUE``.
    """
    class _Function:
        def eval(self, text: str):
            if text is None:
                return
            yield from fn(text)

    registered = udtf(_Function, returnType=return_type)
    spark.udtf.register(name, registered)
    return registered


def split_on_space(text: str) -> Iterator[tuple[str, int]]:
    """(word, length) for each space-separated word, with Java's split rules."""
    parts = text.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and text != "":
        return
    for word in parts:
        yield word, len(word)


def fold_window(values: Column, order: Column, zero: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Aggregate expression: fold a group's ``values`` pairwise in ``order`` (JVM higher-order function).

    The group's values are gathered first, so use it for windows of bounded
    size (count windows, short time windows).
    """
    ordered = F.sort_array(F.collect_list(F.struct(order.alias("o"), values.alias("v"))))
    return F.aggregate(F.transform(ordered, lambda x: x["v"]), zero, merge)


def accumulate(df: DataFrame, keys: list[str], create: Callable[[], object], add: Callable[[object, pd.DataFrame], object],
               merge: Callable[[object, object], object], result: Callable[[object], object],
               result_schema: str) -> DataFrame:
    """A user aggregate with its own accumulator: partial per partition, merged per key.

    ``add`` folds a pandas batch of one key's rows into an accumulator,
    ``merge`` combines two accumulators, ``result`` turns the final one into
    the output value(s).  Only accumulators cross the shuffle, one per key
    and partition, so a hot key does not bring its rows to one task.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, object] = {}
        for batch in batches:
            for key, rows in batch.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                accs[key] = add(accs.get(key, create()), rows)
        if accs:
            frame = pd.DataFrame([list(k) for k in accs], columns=keys)
            frame["_acc"] = [pickle.dumps(a) for a in accs.values()]
            yield frame

    key_fields = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    partials = df.mapInPandas(partial, f"{key_fields}, _acc binary")

    def final(rows: pd.DataFrame) -> pd.DataFrame:
        acc = create()
        for blob in rows["_acc"]:
            acc = merge(acc, pickle.loads(blob))
        out = result(acc)
        out = out if isinstance(out, dict) else {"result": out}
        return _plain_strings(pd.DataFrame([{**{k: rows[k].iloc[0] for k in keys}, **out}]))

    return partials.groupBy(*keys).applyInPandas(final, f"{key_fields}, {result_schema}")


def process_windows(df: DataFrame, keys: list[str], time_col: str, size: str,
                    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Call ``fn(key, rows)`` once per key and tumbling window; ``rows`` carries ``window_start``/``window_end``.

    One call holds one window of one key, so windows must be of bounded size.
    """
    framed = df.withColumn("_w", F.window(time_col, size)).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")).drop("_w")
    return framed.groupBy(*keys, "window_start", "window_end").applyInPandas(
        lambda key, rows: _plain_strings(fn(key, rows)), schema)


def keyed_process_stream(df: DataFrame, keys: list[str], order_col: str,
                         fn: Callable[[tuple, pd.DataFrame, object], tuple[pd.DataFrame, object]],
                         output_schema: str) -> DataFrame:
    """Per-key stateful processing of a stream: ``fn(key, rows, state) -> (output, new_state)``.

    Rows of a key in one micro-batch arrive sorted by ``order_col``; the state
    (any picklable value, ``None`` at first) is kept in Spark's state store
    and checkpointed with the query.
    """
    def run(key, batches, group_state):
        state = pickle.loads(group_state.get[0]) if group_state.exists else None
        rows = pd.concat(list(batches)).sort_values(order_col)
        out, state = fn(key, rows, state)
        group_state.update((pickle.dumps(state),))
        yield _plain_strings(out)

    return df.groupBy(*keys).applyInPandasWithState(run, output_schema, "state binary", "append",
                                                    GroupStateTimeout.NoTimeout)
