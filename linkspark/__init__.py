"""Spark-native analytics for typed biomedical knowledge graphs and tabular classification.

The package answers questions over a node table ``(id, name, kind)`` and an edge bag
``(source, metaedge, target)``: degree rankings, disease profiles, drug-repurposing
candidates found by multi-hop joins, validation reports, graph algorithms, batch and
streaming loads into a Parquet graph store, and tree-ensemble classifiers on a clinical
feature table. Every operator takes and returns lazy DataFrames so Catalyst plans the
whole query; only loaders, writers and model fits start jobs themselves.
"""

from linkspark.graph import Graph

__all__ = ["Graph"]
