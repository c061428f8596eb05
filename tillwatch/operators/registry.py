"""The manually maintained registry that maps clients to groups and groups to scoring models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import remove_whitespace
from tillwatch.operators.joins import join_dimension


def clean_registry(registry: DataFrame) -> DataFrame:
    """Drop rows with a null ``series_id`` and remove all whitespace from model names."""
    valid_entries = registry.where(F.col("series_id").isNotNull())
    return valid_entries.withColumn("model_name", remove_whitespace("model_name"))


def get_distinct_groups(registry: DataFrame) -> DataFrame:
    return clean_registry(registry).select("series_id").distinct()


def members(registry: DataFrame) -> DataFrame:
    """Return the distinct, non-null pairs of client and group."""
    return clean_registry(registry).select("client", "series_id").dropna().distinct()


def filter_watchlist_groups(registry: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return all registry rows of the groups that have at least one client on the watchlist."""
    return registry.join(
        registry.join(watchlist, "client", "left_semi"), "series_id", "left_semi"
    )


def resolve_model_routes(registry: DataFrame, models: DataFrame) -> DataFrame:
    """Return each group's lexicographically first ``model_name`` found in ``models``, or null."""
    candidates = join_dimension(
        clean_registry(registry),
        _get_stored_model_names(models),
        "model_name",
        how="left",
    )
    min_stored_name = F.min(F.when(F.col("model_stored"), F.col("model_name")))
    return candidates.groupBy("series_id").agg(min_stored_name.alias("model_name"))


def resolved(registry: DataFrame, models: DataFrame) -> DataFrame:
    """Return the client count per group and model name, and whether the model exists."""
    grouped = clean_registry(registry).groupBy("series_id", "model_name")
    return (
        grouped.agg(F.count_distinct("client").alias("n_clients"))
        .join(_get_stored_model_names(models), "model_name", "left")
        .select("series_id", "model_name", "n_clients", "model_stored")
        .fillna({"model_stored": False})
    )


def find_registry_problems(
    registry: DataFrame,
    merchants: DataFrame,
    watchlist: DataFrame,
    models: DataFrame,
    scalers: DataFrame,
) -> DataFrame:
    """List each ``problem`` and ``subject`` that leaves a group unscored or a client double-counted."""
    group_models = (
        clean_registry(registry)
        .where(F.col("model_name") != "")
        .select("series_id", "model_name")
    )
    registered_clients = members(registry).select("client")
    subjects_by_problem = {
        "no_model": resolve_model_routes(registry, models)
        .where(F.isnull("model_name"))
        .select("series_id"),
        "several_models": _find_duplicate_values(group_models.distinct(), "series_id"),
        "no_scaler": get_distinct_groups(registry).join(
            scalers, "series_id", "left_anti"
        ),
        "several_groups": _find_duplicate_values(registered_clients, "client"),
        "no_merchants": registered_clients.subtract(
            merchants.select("client").distinct()
        ),
        "not_registered": watchlist.distinct().subtract(registered_clients),
    }
    problem_dfs = [
        subjects.toDF("subject").select(F.lit(problem).alias("problem"), "subject")
        for problem, subjects in subjects_by_problem.items()
    ]
    return reduce(DataFrame.unionByName, problem_dfs)


def _get_stored_model_names(models: DataFrame) -> DataFrame:
    return models.select("model_name", F.lit(True).alias("model_stored"))


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).count().where(F.col("count") > 1).select(column)
