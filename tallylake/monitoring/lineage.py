"""Upstream lineage: the direct and transitive dependencies of each reporting model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    flatten,
    lit,
    regexp_extract_all,
    transform,
    when,
)

from tallylake.gold.catalog import ALL_MARTS
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import create_local_df
from tallylake.operators.graphs import distances_from, shortest_distances
from tallylake.operators.joins import lookup
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.inputs import input_schema

MANIFEST = "model_manifest"

# Pattern for silver table references in model SQL, and those tables' ID prefix in the manifest.
_SOURCE_CALL_PATTERN = r"""silver_source\((['"])([^'"\r\n]+)\1\)"""
_SOURCE_PREFIX = "source.silver."


def build_library_manifest(lake: Lakehouse) -> DataFrame:
    """Build a manifest of this library's marts and their upstream tables, back to bronze."""
    nodes = {}
    for mart in ALL_MARTS:
        parents = []
        for table in mart.sources:
            name = f"quarantine_{table.source}" if mart.from_quarantine else table.name
            bronze = lake.bronze_table(table.topic)
            nodes |= {name: ("source", [bronze]), bronze: ("source", [])}
            parents.append(name)
        nodes[mart.name] = ("model", parents)
    rows = [
        (name, name, node_type, parents, None)
        for name, (node_type, parents) in nodes.items()
    ]
    return create_local_df(lake.spark, rows, input_schema(MANIFEST))


def extract_dependencies(manifest: DataFrame) -> DataFrame:
    """Return an edge from each node to every parent it declares or references in its model SQL."""
    model_sql = when(col("resource_type") == "model", col("model_sql"))
    source_names = regexp_extract_all(model_sql, lit(_SOURCE_CALL_PATTERN), 2)
    source_ids = transform(source_names, lambda name: concat(lit(_SOURCE_PREFIX), name))
    parents = flatten(array_compact(array("depends_on", source_ids)))
    return manifest.select(
        col("node_id").alias("source"), explode(parents).alias("target")
    )


def lineage_upstream(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    model_id: str | None = None,
) -> DataFrame:
    """List each model's upstream models and sources, with the shortest distance to each.

    Models come from the ``model_manifest`` table, falling back to this library's own marts if
    it doesn't exist. Pass ``model_id`` to trace a single model.
    """
    lake = Lakehouse(spark, input_dir, settings)
    manifest = (
        lake.input(MANIFEST)
        if lake.has_input(MANIFEST)
        else build_library_manifest(lake)
    )
    # Test nodes are traversed only if another node depends on them.
    referenced = extract_dependencies(manifest).selectExpr(
        "target AS node_id", "true AS is_needed"
    )
    nodes = lookup(manifest, referenced.distinct(), "node_id")
    edges = extract_dependencies(nodes.filter("resource_type = 'model' OR is_needed"))
    distances = (
        shortest_distances(edges)
        if model_id is None
        else distances_from(edges, model_id)
    )
    models = manifest.filter("resource_type = 'model'").selectExpr("node_id AS source")
    node_types = manifest.selectExpr("node_id AS target", "resource_type")
    return lookup(
        lookup(distances, models, "source", "left_semi"), node_types, "target"
    ).selectExpr(
        "source AS model_id",
        "target AS upstream_id",
        "coalesce(resource_type, 'missing') AS upstream_type",
        "distance",
    )
