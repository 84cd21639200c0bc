"""Pipeline stage that encodes member features as a feature vector.

A single aggregation replaces the separate passes needed to fit a scaler, an indexer and a one-hot encoder. The
fitted values are applied as plain column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VECTOR_COLUMN = "input_vector"

# Far below any z-score, so a tree can split missing values into their own branch.
MISSING_SENTINEL = -1e9


class Encoding(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted encoder that outputs numeric z-scores, followed by a one-hot slot for each category seen in training."""

    scales = Param(
        Params._dummy(), "scales", "name, mean and deviation of each numeric input"
    )
    categories = Param(
        Params._dummy(),
        "categories",
        "name and sorted values of each categorical input",
    )

    @property
    def numeric_inputs(self) -> list[str]:
        return [name for name, _, _ in self.getOrDefault(self.scales)]

    @property
    def categorical_inputs(self) -> dict[str, list[str]]:
        return dict(self.getOrDefault(self.categories))

    def z_scores(self) -> dict[str, Column]:
        """Return the z-score expression for each numeric feature; null if the feature had no training values."""
        return {
            name: (F.col(name).cast("double") - F.lit(mean).cast("double")) / stddev
            for name, mean, stddev in self.getOrDefault(self.scales)
        }

    def slots(self) -> dict[str, Column]:
        """Return boolean one-hot indicators keyed by ``<feature>_<category>``. Unseen values match no indicator."""
        return {
            f"{name}_{value}": F.col(name).eqNullSafe(value)
            for name, values in self.categorical_inputs.items()
            for value in values
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_cols = (
            F.coalesce(z_score, F.lit(MISSING_SENTINEL))
            for z_score in self.z_scores().values()
        )
        one_hot_cols = (indicator.cast("double") for indicator in self.slots().values())
        return dataset.withColumn(
            VECTOR_COLUMN, array_to_vector(F.array(*numeric_cols, *one_hot_cols))
        )


class Encoder(Estimator):
    """Fits an ``Encoding`` using population standard deviations (0 is treated as 1) and categories in code point order.

    Categorical features must be low-cardinality, such as plan classes or months, and never free text.
    """

    def __init__(self, numeric: Sequence[str] = (), categorical: Sequence[str] = ()):
        super().__init__()
        self.numeric = tuple(numeric)
        self.categorical = tuple(categorical)

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def _fit(self, dataset: DataFrame) -> Encoding:
        numeric_cols = {name: F.col(name).cast("double") for name in self.numeric}
        stats = dataset.agg(
            *(
                F.array(F.avg(value), F.stddev_pop(value)).alias(name)
                for name, value in numeric_cols.items()
            ),
            *(
                F.sort_array(F.collect_set(name)).alias(name)
                for name in self.categorical
            ),
        ).first()
        encoding = Encoding()
        encoding.set(
            encoding.scales,
            [[name, stats[name][0], stats[name][1] or 1.0] for name in self.numeric],
        )
        encoding.set(
            encoding.categories, [[name, stats[name]] for name in self.categorical]
        )
        return encoding
