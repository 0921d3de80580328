"""Fitted preprocessing of the customer table: one-hot modes, median imputation, z-scoring.

``CustomerPreprocessor.fit`` learns, from one customer table,

* the vocabulary of every encoded field (sorted distinct non-null modes),
* the exact median of every feature (linear interpolation), and
* the mean and population deviation of every feature after imputation.

The fitted ``PreprocessModel`` holds only these model-sized values and applies
them to any customer table as one projection (no join, no shuffle), so the
stages fitted on one period can score another. Unseen category values give
all-zero indicators.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.columns import decimal_number
from paysight.functions.stats import exact_quantiles, long_values
from paysight.schema import CUSTOMER, ENCODED_FIELDS, PRICING


def indicator_name(field: str, value: str) -> str:
    return f"{field}_{value}"


def quoted(name: str) -> Column:
    """A column by its exact name, even when it holds dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def distinct_column_names(names: list[str]) -> list[str]:
    """Column names for the wide table, unique even when compared without case.

    Category values may differ only by case (``Airtime`` and ``airtime``), which
    Spark column resolution and file writers treat as the same name; later
    repeats get a ``__2``, ``__3`` ... suffix. The feature names themselves are
    kept unchanged in the long output.
    """
    used: set[str] = set()
    out = []
    for n in names:
        name, i = n, 1
        while name.lower() in used:
            i += 1
            name = f"{n}__{i}"
        used.add(name.lower())
        out.append(name)
    return out


def value_counts(customers: DataFrame, fields: list[str]) -> dict[str, dict[str, int]]:
    """Customers per non-null value of each field, by value; each value becomes a column of the result."""
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields)))
    rows = customers.select(pairs.alias("p")).where("p.value IS NOT NULL").groupBy("p.field", "p.value").count().collect()
    counts: dict[str, dict[str, int]] = {f: {} for f in fields}
    for r in sorted(rows, key=lambda r: r["value"].encode()):
        counts[r["field"]][r["value"]] = r["count"]
    return counts


@dataclass
class PreprocessModel:
    numeric: list[str]
    vocab: dict[str, list[str]]
    medians: dict[str, float | None]
    means: dict[str, float | None]
    scales: dict[str, float | None]

    @property
    def features(self) -> list[str]:
        """Feature names: numeric features, the pricing class, then indicators."""
        names = list(self.numeric) + [PRICING]
        for f, values in self.vocab.items():
            names += [indicator_name(f, v) for v in values]
        return names

    @property
    def columns(self) -> list[str]:
        """Wide-table column of each feature, in the order of ``features``."""
        return distinct_column_names(self.features)

    def encoded(self, customers: DataFrame) -> list[Column]:
        """Raw feature columns: numeric features, pricing class as a number, indicators."""
        exprs = [F.col(c).cast("double") for c in self.numeric]
        exprs.append(decimal_number(PRICING))
        for f, values in self.vocab.items():
            for v in values:
                exprs.append(F.col(f).cast("string").eqNullSafe(F.lit(v)).cast("double"))
        return [e.alias(n) for e, n in zip(exprs, self.columns)]

    def scaled(self, name: str) -> Column:
        x = quoted(name)
        m = self.medians.get(name)
        if m is not None:
            x = F.coalesce(x, F.lit(float(m)))
        scale = self.scales.get(name)
        if scale is None:
            return x
        if scale == 0.0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(float(self.means[name]))) / F.lit(float(scale))

    def transform(self, customers: DataFrame, keep: list[str] = ()) -> DataFrame:
        """Wide model-ready rows: key, ``keep`` columns and every scaled feature."""
        raw = customers.select(CUSTOMER, *keep, *self.encoded(customers))
        return raw.select(CUSTOMER, *keep, *[self.scaled(c).alias(c) for c in self.columns])

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "vocab": self.vocab, "medians": self.medians,
                           "means": self.means, "scales": self.scales})

    @classmethod
    def from_json(cls, text: str) -> "PreprocessModel":
        d = json.loads(text)
        return cls(d["numeric"], d["vocab"], d["medians"], d["means"], d["scales"])

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreprocessModel":
        return cls.from_json(spark.read.json(path).first()["model"])


class CustomerPreprocessor:
    """Fits encoder, medians and scalers on a customer feature table."""

    def __init__(self, numeric: list[str], encoded_fields: list[str] = ENCODED_FIELDS):
        self.numeric, self.encoded_fields = list(numeric), list(encoded_fields)

    def fit(self, customers: DataFrame) -> PreprocessModel:
        counts = value_counts(customers, self.encoded_fields)
        model = PreprocessModel(self.numeric, {f: list(values) for f, values in counts.items()}, {}, {}, {})
        names = model.columns
        numbers = names[:len(self.numeric) + 1]
        raw = customers.select(*model.encoded(customers)[:len(numbers)])
        # Exact medians: one distributed percentile per feature over the long form.
        med = exact_quantiles(long_values(raw, numbers, "feature"), "v", {"median": 0.5}, by=["feature"]).collect()
        model.medians = {n: None for n in names}
        model.medians.update({r["feature"]: float(r["median"]) for r in med})
        filled = raw.select(*[
            (F.coalesce(quoted(n), F.lit(model.medians[n])) if model.medians[n] is not None else quoted(n)).alias(n)
            for n in numbers
        ])
        stats = filled.agg(F.count("*").alias("rows"),
                           *[F.avg(quoted(n)).alias(f"m{i}") for i, n in enumerate(numbers)],
                           *[F.stddev_pop(quoted(n)).alias(f"s{i}") for i, n in enumerate(numbers)],
                           *[(F.max(quoted(n)) == F.min(quoted(n))).alias(f"c{i}")
                             for i, n in enumerate(numbers)]).first()
        for i, n in enumerate(numbers):
            mean, sd, const = stats[f"m{i}"], stats[f"s{i}"], stats[f"c{i}"]
            model.means[n] = None if mean is None else float(mean)
            if sd is None:
                model.scales[n] = None
            else:
                model.scales[n] = 0.0 if const or sd == 0.0 else float(sd)
        # An indicator is never null; its moments follow from the share of customers that have the value.
        shares = [n / stats["rows"] for values in counts.values() for n in values.values()]
        for name, share in zip(names[len(numbers):], shares):
            model.medians[name] = float(share > 0.5) if share != 0.5 else 0.5
            model.means[name] = share
            model.scales[name] = math.sqrt(share * (1 - share))
        return model


def to_long(wide: DataFrame, model: PreprocessModel, keep: list[str] = ()) -> DataFrame:
    """One row per (customer, feature) with its value, carrying ``keep`` columns."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), quoted(c).cast("double").alias("value"))
                      for f, c in zip(model.features, model.columns)])
    return wide.select(CUSTOMER, *keep, F.explode(pairs).alias("_kv")).select(
        CUSTOMER, "_kv.feature", "_kv.value", *keep
    )
