"""Named jobs over one data folder.

Each job takes ``(spark, folder)``, reads the Parquet tables it needs from ``folder``
(``bio_nodes``, ``bio_edges``, ``edge_feed``, ``profile_requests``,
``diagnosis_records``), runs one operator pipeline over the whole tables and returns
the result DataFrame without collecting it. Jobs that write (stores, stream sinks,
models) put their output under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkspark.graph import load_graph, read_table
from linkspark.operators import (algorithms, classify, degrees, enrichment, feed, inventory, outdated, profile, repair,
                                 repurpose, shortlist, side_effects, similarity, sketches, traverse, treatments)
from linkspark.session import work_path
from linkspark.sources import lookup, store

# Parameters of the standard reports.
TOP_K = 5
TOP_NODES_K = 10
DRUG_COUNT_THRESHOLD = 6


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return load_graph(spark, folder).edges


# Degree analytics.
def top_compounds(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.top_compounds(_edges(spark, folder), TOP_K)


def compound_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.compound_degrees(_edges(spark, folder))


def drug_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.drug_count_distribution(_edges(spark, folder), DRUG_COUNT_THRESHOLD, TOP_K)


def drug_count_distribution_inclusive(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.drug_count_distribution(_edges(spark, folder), DRUG_COUNT_THRESHOLD, TOP_K,
                                           inclusive=True)


def top_compound_names(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.top_compound_names(load_graph(spark, folder), TOP_K)


def drugs_per_disease(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.drugs_per_disease(_edges(spark, folder))


def top_diseases_by_drugs(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.top_diseases_by_drugs(_edges(spark, folder), TOP_K)


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.node_degrees(_edges(spark, folder))


def top_nodes_by_degree(spark: SparkSession, folder: str) -> DataFrame:
    return degrees.top_nodes_by_degree(_edges(spark, folder), TOP_NODES_K)


# Inventory and validation.
def nodes_per_kind(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.nodes_per_kind(load_graph(spark, folder).nodes)


def node_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.node_conflicts(load_graph(spark, folder).nodes)


def dangling_edges(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.dangling_edges(load_graph(spark, folder))


def graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.graph_counts(load_graph(spark, folder))


def dedupe_edges(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.dedupe_edges(_edges(spark, folder))


def metagraph_summary(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.metagraph_summary(_edges(spark, folder))


def edge_type_violations(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.edge_type_violations(load_graph(spark, folder))


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.adjacency_lists(_edges(spark, folder))


def dag_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.dag_neighbors(_edges(spark, folder))


# Profiles and requests.
def disease_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.disease_profile(load_graph(spark, folder))


def disease_profile_typed(spark: SparkSession, folder: str) -> DataFrame:
    return profile.disease_profile_typed(load_graph(spark, folder))


def profile_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_report_lines(load_graph(spark, folder))


def answer_profile_requests(spark: SparkSession, folder: str) -> DataFrame:
    return profile.answer_profile_requests(load_graph(spark, folder),
                                           read_table(spark, folder, "profile_requests"))


def answer_profile_requests_typed(spark: SparkSession, folder: str) -> DataFrame:
    return profile.answer_profile_requests_typed(load_graph(spark, folder),
                                                 read_table(spark, folder, "profile_requests"))


def classify_profile_requests(spark: SparkSession, folder: str) -> DataFrame:
    return profile.classify_profile_requests(load_graph(spark, folder).nodes,
                                             read_table(spark, folder, "profile_requests"))


def daily_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.daily_request_counts(read_table(spark, folder, "profile_requests"))


# Repurposing.
def repurposing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return repurpose.repurposing_pairs(_edges(spark, folder))


def repurposing_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return repurpose.repurposing_candidates(load_graph(spark, folder))


def repurposing_candidates_typed(spark: SparkSession, folder: str) -> DataFrame:
    return repurpose.repurposing_candidates_typed(load_graph(spark, folder))


def repurposing_pairs_typed(spark: SparkSession, folder: str) -> DataFrame:
    return repurpose.repurposing_pairs_typed(load_graph(spark, folder))


def pivot_genes(spark: SparkSession, folder: str) -> DataFrame:
    return repurpose.pivot_genes(_edges(spark, folder))


def shortlist_treatments(spark: SparkSession, folder: str) -> DataFrame:
    return shortlist.shortlist_treatments(load_graph(spark, folder))


def backtest_repurposing_rule(spark: SparkSession, folder: str) -> DataFrame:
    return shortlist.backtest_repurposing_rule(load_graph(spark, folder).edges)


def disease_target_distance(spark: SparkSession, folder: str) -> DataFrame:
    return shortlist.disease_target_distance(load_graph(spark, folder).edges)


def typed_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    return traverse.typed_path_counts(load_graph(spark, folder))


def numbered_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return repurpose.numbered_candidates(load_graph(spark, folder))


def opposing_regulation(spark: SparkSession, folder: str) -> DataFrame:
    return repurpose.opposing_regulation(_edges(spark, folder))


def repurposing_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return repurpose.repurposing_evidence(_edges(spark, folder))


def approx_repurposing_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    return repurpose.approx_repurposing_pair_count(_edges(spark, folder))


def _typed_feed_edges(spark: SparkSession, folder: str) -> DataFrame:
    return (read_table(spark, folder, "edge_feed").where(F.col("metaedge").isNotNull())
            .select("source", "metaedge", "target"))


def new_repurposing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return repurpose.new_repurposing_pairs(_edges(spark, folder), _typed_feed_edges(spark, folder))


def predict_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of held-out compound-disease pairs by a model of the known treatments."""
    return treatments.predict_treatments(read_table(spark, folder, "curated_edges"), work_path(spark, "treatment_model"))


def pathway_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.pathway_enrichment(_edges(spark, folder))


def side_effect_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return side_effects.side_effect_overlap(_edges(spark, folder))


def outdated_profile_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Profile requests whose answer lacks treatments delivered since."""
    return outdated.outdated_profile_answers(read_table(spark, folder, "profile_requests"),
                                             read_table(spark, folder, "edge_feed"), _edges(spark, folder))


def repair_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The edge table with its common faults mended; what stays broken is stored beside it."""
    return repair.repair_edges(load_graph(spark, folder), work_path(spark, "repaired_edges"))[0]


# Similarity, sketches and graph algorithms.
def similar_compounds(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similar_compounds(_edges(spark, folder))


def similar_diseases(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similar_diseases(_edges(spark, folder))


def similar_compounds_approx(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similar_compounds_approx(_edges(spark, folder))


def approx_distinct_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_neighbors(_edges(spark, folder))


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_degree_quantiles(_edges(spark, folder))


def node_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return algorithms.pagerank(load_graph(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return algorithms.connected_components(load_graph(spark, folder))


# Delivered edges.
def feed_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_batch_audit(read_table(spark, folder, "edge_feed"))


def late_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feed.late_feed_rows(read_table(spark, folder, "edge_feed"))


# Classification.
def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "diagnosis_records")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    assembled = classify.assemble_features(_records(spark, folder))
    assembled.quarantine.write.parquet(work_path(spark, "feature_quarantine"))
    return assembled.rows


def keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    return classify.keyed_split(_records(spark, folder))


def diagnosis_values(spark: SparkSession, folder: str) -> DataFrame:
    return classify.diagnosis_values(_records(spark, folder))


def feature_summary_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return classify.feature_summary_by_class(_records(spark, folder))


def classifier_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return classify.classifier_metrics(_records(spark, folder))


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    _, predictions = classify.fit_and_predict(classify.random_forest(), _records(spark, folder),
                                              work_path(spark, "random_forest"))
    return predictions


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    _, predictions = classify.fit_and_predict(classify.boosted_trees(), _records(spark, folder),
                                              work_path(spark, "boosted_trees"))
    return predictions


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    return classify.compare_classifiers(_records(spark, folder), work_path(spark, "models"))


def tune_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return classify.tune_random_forest(_records(spark, folder), work_path(spark, "tuned_forest"))


def screen_records(spark: SparkSession, folder: str) -> DataFrame:
    return classify.screen_records(_records(spark, folder), work_path(spark, "screening_forest"))


# Graph store.
def load_nodes_store(spark: SparkSession, folder: str) -> DataFrame:
    stored, _quarantine, _report = store.load_nodes(load_graph(spark, folder).nodes,
                                                    work_path(spark, "node_store"))
    return stored.select("id", "name", "kind")


def load_edges_store(spark: SparkSession, folder: str) -> DataFrame:
    stored, _report = store.load_edges(_edges(spark, folder), work_path(spark, "edge_store"))
    return stored.select("source", "metaedge", "target")


def import_graph(spark: SparkSession, folder: str) -> DataFrame:
    path = work_path(spark, "graph_store")
    report = store.import_graph(load_graph(spark, folder), path)
    return store.read_store_edges(spark, path, report.version)


def resume_edge_import(spark: SparkSession, folder: str) -> DataFrame:
    return store.resume_edge_import(load_graph(spark, folder), work_path(spark, "batched_import"))


def layout_edges_for_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return store.layout_edges_for_lookup(_edges(spark, folder), work_path(spark, "edge_layout"))


def page_stored_edges(spark: SparkSession, folder: str) -> DataFrame:
    """All edges in a fixed order with their positions and pages, from a store that serves single pages."""
    return lookup.store_pages(_edges(spark, folder), work_path(spark, "edge_pages"))


def lookup_node(spark: SparkSession, folder: str, node_id: str = "Disease::DZ:0000001") -> DataFrame:
    """Everything that one node is linked to, from a store that is laid out by id."""
    path = work_path(spark, "node_links")
    lookup.store_links(load_graph(spark, folder), path)
    return lookup.node_links(spark, path, node_id)


def upsert_edges_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    path = work_path(spark, "distinct_edges")
    store.init_distinct_edges(_edges(spark, folder), path)
    store.upsert_edges(read_table(spark, folder, "edge_feed"), path)
    return store.read_distinct_edges(spark, path)
