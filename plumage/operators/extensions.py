"""Extension points: apply user-supplied Python logic to DataFrames.

The built-in operators are Column expressions and never call Python per row.
These helpers are for logic a user writes in Python; each runs it on Arrow
batches inside the executors (``mapInPandas``, ``pandas_udf``,
``applyInPandas``), never on the driver and never one row per call over the
JVM boundary.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema_of(df: DataFrame, keep: Sequence[str], extra_ddl: str) -> T.StructType:
    fields = [df.schema[c] for c in keep]
    extra = T._parse_datatype_string(extra_ddl)
    return T.StructType(fields + list(extra.fields))


def apply_function(
    df: DataFrame,
    fn: Callable[[Any], Iterable[tuple]],
    input_col: str,
    output_ddl: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Append zero or more output rows per input row.

    ``fn(value)`` returns an iterable of tuples matching ``output_ddl``; each
    tuple becomes one row carrying the ``keep`` columns of its input row.
    Returning nothing drops the row.  Null input values are not passed.
    """
    schema = _schema_of(df, keep, output_ddl)
    out_names = [f.name for f in T._parse_datatype_string(output_ddl).fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            records = []
            for row in pdf.itertuples(index=False):
                value = getattr(row, input_col)
                if value is None or (isinstance(value, float) and pd.isna(value)):
                    continue
                carried = tuple(getattr(row, c) for c in keep)
                for produced in fn(value):
                    records.append(carried + tuple(produced))
            yield pd.DataFrame.from_records(records, columns=list(keep) + out_names)

    return df.select(*keep, input_col).mapInPandas(run, schema)


def table_function(fn: Callable[[Any], Iterable[tuple]], output_ddl: str):
    """``fn``, as :func:`apply_function` takes it, as a table function.

    Use it with ``df.lateralJoin(f(df.column.outer()))``, or in SQL after
    ``spark.udtf.register(name, f)``: ``SELECT ... FROM t, LATERAL name(t.column)``.
    """

    class Rows:
        def eval(self, value):
            if value is not None:
                yield from fn(value)

    return F.udtf(Rows, returnType=output_ddl)


def keep_where(df: DataFrame, predicate: Callable[..., pd.Series], columns: Sequence[str]) -> DataFrame:
    """Rows for which a vectorized user predicate holds; false or null drops the row.

    ``predicate`` takes one pandas Series per column and returns a boolean Series.
    """
    udf = F.pandas_udf(lambda *cols: predicate(*cols).fillna(False).astype(bool), T.BooleanType())
    return df.where(udf(*[F.col(c) for c in columns]))


@dataclass(frozen=True)
class Aggregator:
    """A user fold with a merge step.

    ``zero()`` gives an empty state, ``add(state, rows)`` folds a pandas
    DataFrame of a group's rows into it, ``merge(a, b)`` combines two states
    and ``result(state)`` gives the output value.
    """

    zero: Callable[[], Any]
    add: Callable[[Any, pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]


def aggregate(df: DataFrame, keys: Sequence[str], agg: Aggregator, result_ddl: str) -> DataFrame:
    """Fold each group's rows with ``agg``, in two phases.

    Every input partition first folds its own rows per group into partial
    states (``mapInPandas``); only those partial states are shuffled, and each
    group merges at most one state per input partition (``applyInPandas``).
    A group that holds a third of all rows therefore never reaches one task
    as rows.  A null key is a group of its own.
    """
    keys = list(keys)
    partial_schema = T.StructType([df.schema[k] for k in keys] + [T.StructField("_state", T.BinaryType())])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, Any] = {}
        for pdf in batches:
            for key, rows in pdf.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                key = tuple(None if (isinstance(k, float) and pd.isna(k)) else k for k in key)
                states[key] = agg.add(states.get(key, agg.zero()), rows)
        out = [k + (pickle.dumps(s),) for k, s in states.items()]
        yield pd.DataFrame.from_records(out, columns=keys + ["_state"])

    result_field = T._parse_datatype_string(result_ddl).fields
    final_schema = T.StructType([df.schema[k] for k in keys] + list(result_field))
    result_names = [f.name for f in result_field]

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        state = agg.zero()
        for blob in pdf["_state"]:
            state = agg.merge(state, pickle.loads(blob))
        value = agg.result(state)
        value = value if isinstance(value, tuple) else (value,)
        row = [pdf[k].iloc[0] for k in keys] + list(value)
        return pd.DataFrame([row], columns=keys + result_names)

    partials = df.mapInPandas(partial, partial_schema)
    return partials.groupBy(*keys).applyInPandas(final, final_schema)


def bulk_lookup(
    requests: DataFrame,
    state: DataFrame,
    on: Sequence[tuple[str, str]],
    query: Callable[[pd.DataFrame], pd.DataFrame],
    output_ddl: str,
) -> DataFrame:
    """Answer a batch of requests with a user bulk lookup against ``state``.

    Spark retrieves, for every request, the state rows of its key (pairs in
    ``on`` are (request column, state column)); the state is first cut down to
    the requested keys.  ``query`` then gets whole Arrow batches of requests
    with their state columns (null when the key is unknown) and returns the
    result rows, one or more per request.
    """
    wanted = requests.select(*[F.col(r).alias(s) for r, s in on]).distinct()
    found = state.join(wanted, [s for _, s in on], "left_semi")
    renamed = found.select(*[F.col(c).alias(f"state_{c}") for c in found.columns])
    cond = [requests[r] == renamed[f"state_{s}"] for r, s in on]
    joined = requests.join(renamed, cond, "left")
    schema = T._parse_datatype_string(output_ddl)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield query(pdf)

    return joined.mapInPandas(run, schema)
