"""Operators for model run artifacts: JSON metadata, feature vector layouts and per-slot importances."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import finite_or_null
from holdfast.operators.evaluation import METRICS
from holdfast.runtime import distinct_dates, create_small_df

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Captures everything up to the next unquoted NaN or Infinity, as emitted by Python's JSON encoder.
_NON_FINITE_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"NI-]++|-(?!Infinity))*+)(?:NaN|-?Infinity)'
)
_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def _is_single_json_object(text: Column) -> Column:
    # Spark's parser ignores anything after the first value. Only a single value with no trailing content parses as
    # a one-element array when wrapped in brackets and as a two-element array when another element is appended.
    def get_array_size(suffix: str) -> Column:
        return F.array_size(
            F.from_json(
                F.concat(F.lit("["), text, F.lit(suffix)), "array<string>", _STRICT_JSON
            )
        )

    return F.coalesce(
        text.rlike(r"\A\s*\{")
        & (get_array_size("]") == 1)
        & (get_array_size(",0]") == 2),
        F.lit(False),
    )


def _string_or_null(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def parse_metric_history(files: DataFrame) -> DataFrame:
    """Parse each ``model_metadata_*.json`` file into a row of metrics.

    The file whose name sorts last is marked as the latest, even if it is malformed.
    Missing or wrongly typed values are null, as are all values from a file that is not valid JSON.
    An unquoted ``NaN``, ``Infinity`` or ``-Infinity`` is parsed as null and does not invalidate the file.
    """
    file_name = F.col("file_name")
    metadata_files = files.filter(
        file_name.startswith("model_metadata_") & file_name.endswith(".json")
    )
    string_fields = ("model_type", "trained_on")
    metadata_schema = ", ".join(
        [
            *(f"{key} variant" for key in string_fields),
            *(f"{key} string" for key in METRICS),
        ]
    )

    def parse_body(schema: str) -> Column:
        return F.when(F.col("parsed"), F.from_json("body", schema, _STRICT_JSON))

    values = F.col("values")
    return (
        metadata_files.withColumn(
            "body", F.regexp_replace("body", _NON_FINITE_PATTERN, "$1null")
        )
        .withColumn("parsed", _is_single_json_object(F.col("body")))
        .withColumn("values", parse_body(metadata_schema))
        .select(
            file_name,
            (file_name == metadata_files.agg(F.max(file_name)).scalar()).alias(
                "is_latest"
            ),
            "parsed",
            *(_string_or_null(values[key]).alias(key) for key in string_fields),
            *(
                F.when(
                    values[key].rlike(_DECIMAL_PATTERN), values[key].try_cast("double")
                ).alias(key)
                for key in METRICS
            ),
            F.array_size(parse_body("features array<string>")["features"])
            .cast("long")
            .alias("feature_count"),
        )
    )


def map_slots_to_features(archive: DataFrame) -> DataFrame:
    """Map each run's feature vector slots to their source ``feature``, in order with numeric slots first.

    The feature comes from the layout rather than the slot name, since one feature name may be a prefix of another.
    """

    def null_to_empty(value: Column) -> Column:
        return F.coalesce(value, F.lit(""))

    def build_slot(feature: Column, *suffix: Column) -> Column:
        return F.struct(
            F.concat(null_to_empty(feature), *suffix).alias("slot_name"),
            null_to_empty(feature).alias("feature"),
        )

    numeric_slots = F.transform("numeric_features", lambda feature: build_slot(feature))
    categorical_slots = F.transform(
        F.coalesce("categorical_features", F.array()),
        lambda entry: F.transform(
            entry["categories"],
            lambda value: build_slot(
                entry["feature"], F.lit("_"), null_to_empty(value)
            ),
        ),
    )
    slots = F.flatten(
        F.array_compact(F.concat(F.array(numeric_slots), categorical_slots))
    )
    return archive.select("*", F.posexplode(slots).alias("place", "slot")).select(
        "trained_on",
        F.col("place").cast("long").alias("slot_index"),
        "slot.*",
        (F.col("place") < F.array_size("slot_importances")).alias("has_weight"),
        F.get("slot_importances", "place").alias("weight"),
    )


def aggregate_feature_importances(archive: DataFrame) -> DataFrame:
    """Sum slot weights per run and feature, ranked as ``position``. Slots past the end of the weights are ignored."""
    rank_window = Window.partitionBy("trained_on").orderBy(
        F.desc("importance"), "feature"
    )
    return (
        map_slots_to_features(archive)
        .filter("has_weight")
        .groupBy("trained_on", "feature")
        .agg(
            F.coalesce(F.sum(finite_or_null(F.col("weight"))), F.lit(0.0)).alias(
                "importance"
            )
        )
        .withColumns(
            {
                "importance_std": F.lit(0.0),
                "position": F.row_number().over(rank_window).cast("long"),
            }
        )
    )


def get_top_features(
    importances: DataFrame, requested_dates: Sequence[date], n: int
) -> DataFrame:
    """Return the top ``n`` features of each requested date's run, falling back to the latest run."""
    run_dates = distinct_dates(importances, "trained_on")
    date_mapping = [
        (day, day if day in run_dates else run_dates[-1])
        for day in requested_dates
        if run_dates
    ]
    return (
        create_small_df(
            importances.sparkSession,
            date_mapping,
            "requested_date date, trained_on date",
        )
        .join(importances.filter(F.col("position") <= n), "trained_on")
        .select("requested_date", "position", "trained_on", "feature", "importance")
    )
