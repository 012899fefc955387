"""The label menu as a dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_dimension(label_options: DataFrame) -> DataFrame:
    """One row per kind and value with base mode and display text.

    Adds a value ``other`` (display 'Other', ordinal one past the kind's
    largest) to every kind that lacks it.  ``base_mode`` falls back from
    ``base_mode`` to the older ``baseMode`` spelling to 'UNKNOWN'.
    ``replaced_base_mode`` gives REPLACED_MODE values the base mode of the MODE
    row with the same value.
    """
    opts = (label_options
            .select("kind", "value", "ordinal", "display",
                    F.coalesce("base_mode", "baseMode", F.lit("UNKNOWN")).alias("base_mode"))
            .dropDuplicates(["kind", "value"]))
    per_kind = opts.groupBy("kind").agg(
        F.max("ordinal").alias("max_ordinal"),
        F.max(F.when(F.col("value") == "other", 1).otherwise(0)).alias("has_other"))
    added = (per_kind.filter(F.col("has_other") == 0)
             .select("kind", F.lit("other").alias("value"),
                     (F.col("max_ordinal") + 1).alias("ordinal"),
                     F.lit("Other").alias("display"),
                     F.lit("UNKNOWN").alias("base_mode")))
    dim = opts.unionByName(added)
    mode_base = (dim.filter(F.col("kind") == "MODE")
                 .select(F.col("value").alias("_v"), F.col("base_mode").alias("_mode_base")))
    return (dim.join(mode_base, (F.col("kind") == "REPLACED_MODE") & (F.col("value") == F.col("_v")), "left")
            .select("kind", "value", "ordinal", "base_mode",
                    F.when(F.col("kind") == "REPLACED_MODE",
                           F.coalesce("_mode_base", F.lit("UNKNOWN")))
                    .otherwise(F.col("base_mode")).alias("replaced_base_mode"),
                    "display"))






def attach_label_info(df: DataFrame, dimension: DataFrame, column: str, kind: str) -> DataFrame:
    """Add ``<column>_base_mode`` and ``<column>_display`` from the label
    dimension (see ``label_dimension``) for values of ``kind``.  Replaced
    modes take their base mode from the MODE rows.  The dimension is a label
    menu, small enough for the planner to broadcast."""
    base = "replaced_base_mode" if kind == "REPLACED_MODE" else "base_mode"
    dim = dimension.filter(F.col("kind") == kind).select(
        F.col("value").alias("_lv"), F.col(base).alias(f"{column}_base_mode"),
        F.col("display").alias(f"{column}_display"))
    return df.join(dim, F.col(column) == F.col("_lv"), "left").drop("_lv")


def consolidate_modes(df: DataFrame, column: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Regroup values of ``column`` into classes (e.g. several transit modes
    into 'transit') by a caller-supplied mapping; unmapped values are kept.
    The default is no regrouping."""
    if not mapping:
        return df
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(column, F.coalesce(F.try_element_at(lookup, F.col(column)), F.col(column)))
