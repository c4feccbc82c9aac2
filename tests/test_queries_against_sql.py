"""Every job with a stated SQL answer is compared with DuckDB over the same tables.

The comparison runs on the sf0.01 tables and on the small odd tables (nulls, repeated
rows and repeated keys).
"""

from __future__ import annotations

import pytest

from linkspark.operators import (algorithms, classify, degrees, enrichment, feed, inventory, outdated, profile,
                                 repair, repurpose, shortlist, side_effects, similarity, traverse)
from linkspark.plans import jobs, streams
from linkspark.sources import lookup, store_sql

from helpers import bag, duck

CASES = {
    "top_compounds": (jobs.top_compounds, degrees.TOP_COMPOUNDS_SQL),
    "compound_degrees": (jobs.compound_degrees, degrees.COMPOUND_DEGREES_SQL),
    "drug_count_distribution": (jobs.drug_count_distribution,
                                degrees.drug_count_distribution_sql(6, False)),
    "drug_count_distribution_inclusive": (jobs.drug_count_distribution_inclusive,
                                          degrees.drug_count_distribution_sql(6, True)),
    "top_compound_names": (jobs.top_compound_names, degrees.TOP_COMPOUND_NAMES_SQL),
    "drugs_per_disease": (jobs.drugs_per_disease, degrees.DRUGS_PER_DISEASE_SQL),
    "top_diseases_by_drugs": (jobs.top_diseases_by_drugs, degrees.TOP_DISEASES_BY_DRUGS_SQL),
    "node_degrees": (jobs.node_degrees, degrees.NODE_DEGREES_SQL),
    "top_nodes_by_degree": (jobs.top_nodes_by_degree, degrees.TOP_NODES_BY_DEGREE_SQL),
    "nodes_per_kind": (jobs.nodes_per_kind, inventory.NODES_PER_KIND_SQL),
    "node_conflicts": (jobs.node_conflicts, inventory.NODE_CONFLICTS_SQL),
    "dangling_edges": (jobs.dangling_edges, inventory.DANGLING_EDGES_SQL),
    "graph_counts": (jobs.graph_counts, inventory.GRAPH_COUNTS_SQL),
    "dedupe_edges": (jobs.dedupe_edges, inventory.DEDUPE_EDGES_SQL),
    "metagraph_summary": (jobs.metagraph_summary, inventory.METAGRAPH_SUMMARY_SQL),
    "edge_type_violations": (jobs.edge_type_violations, inventory.EDGE_TYPE_VIOLATIONS_SQL),
    "adjacency_lists": (jobs.adjacency_lists, inventory.ADJACENCY_LISTS_SQL),
    "dag_neighbors": (jobs.dag_neighbors, inventory.DAG_NEIGHBORS_SQL),
    "disease_profile": (jobs.disease_profile, profile.DISEASE_PROFILE_SQL),
    "disease_profile_typed": (jobs.disease_profile_typed, profile.DISEASE_PROFILE_TYPED_SQL),
    "profile_report_lines": (jobs.profile_report_lines, profile.PROFILE_REPORT_LINES_SQL),
    "answer_profile_requests": (jobs.answer_profile_requests, profile.ANSWER_PROFILE_REQUESTS_SQL),
    "answer_profile_requests_typed": (jobs.answer_profile_requests_typed,
                                      profile.ANSWER_PROFILE_REQUESTS_TYPED_SQL),
    "answer_profile_requests_stream": (streams.answer_profile_requests_stream,
                                       profile.ANSWER_PROFILE_REQUESTS_SQL),
    "classify_profile_requests": (jobs.classify_profile_requests,
                                  profile.CLASSIFY_PROFILE_REQUESTS_SQL),
    "daily_request_counts": (jobs.daily_request_counts, profile.DAILY_REQUEST_COUNTS_SQL),
    "repurposing_pairs": (jobs.repurposing_pairs, repurpose.REPURPOSING_PAIRS_SQL),
    "repurposing_candidates": (jobs.repurposing_candidates, repurpose.REPURPOSING_CANDIDATES_SQL),
    "repurposing_candidates_typed": (jobs.repurposing_candidates_typed,
                                     repurpose.REPURPOSING_CANDIDATES_TYPED_SQL),
    "repurposing_pairs_typed": (jobs.repurposing_pairs_typed, repurpose.REPURPOSING_PAIRS_TYPED_SQL),
    "shortlist_treatments": (jobs.shortlist_treatments, shortlist.SHORTLIST_TREATMENTS_SQL),
    "backtest_repurposing_rule": (jobs.backtest_repurposing_rule, shortlist.BACKTEST_REPURPOSING_RULE_SQL),
    "typed_path_counts": (jobs.typed_path_counts, traverse.TYPED_PATH_COUNTS_SQL),
    "pivot_genes": (jobs.pivot_genes, repurpose.PIVOT_GENES_SQL),
    "numbered_candidates": (jobs.numbered_candidates, repurpose.NUMBERED_CANDIDATES_SQL),
    "opposing_regulation": (jobs.opposing_regulation, repurpose.OPPOSING_REGULATION_SQL),
    "repurposing_evidence": (jobs.repurposing_evidence, repurpose.REPURPOSING_EVIDENCE_SQL),
    "new_repurposing_pairs": (jobs.new_repurposing_pairs, repurpose.NEW_REPURPOSING_PAIRS_SQL),
    "pathway_enrichment": (jobs.pathway_enrichment, enrichment.PATHWAY_ENRICHMENT_SQL),
    "side_effect_overlap": (jobs.side_effect_overlap, side_effects.SIDE_EFFECT_OVERLAP_SQL),
    "outdated_profile_answers": (jobs.outdated_profile_answers, outdated.OUTDATED_PROFILE_ANSWERS_SQL),
    "repair_edges": (jobs.repair_edges, repair.REPAIR_EDGES_SQL),
    "similar_compounds": (jobs.similar_compounds, similarity.SIMILAR_COMPOUNDS_SQL),
    "similar_diseases": (jobs.similar_diseases, similarity.SIMILAR_DISEASES_SQL),
    "connected_components": (jobs.connected_components, algorithms.CONNECTED_COMPONENTS_SQL),
    "feed_batch_audit": (jobs.feed_batch_audit, feed.FEED_BATCH_AUDIT_SQL),
    "late_feed_rows": (jobs.late_feed_rows, feed.LATE_FEED_ROWS_SQL),
    "assemble_features": (jobs.assemble_features, classify.ASSEMBLE_FEATURES_SQL),
    "keyed_split": (jobs.keyed_split, classify.KEYED_SPLIT_SQL),
    "diagnosis_values": (jobs.diagnosis_values, classify.DIAGNOSIS_VALUES_SQL),
    "feature_summary_by_class": (jobs.feature_summary_by_class,
                                 classify.FEATURE_SUMMARY_BY_CLASS_SQL),
    "classifier_metrics": (jobs.classifier_metrics, classify.CLASSIFIER_METRICS_SQL),
    "load_nodes_store": (jobs.load_nodes_store, store_sql.LOAD_NODES_STORE_SQL),
    "load_edges_store": (jobs.load_edges_store, store_sql.LOAD_EDGES_STORE_SQL),
    "import_graph": (jobs.import_graph, store_sql.IMPORT_GRAPH_SQL),
    "resume_edge_import": (jobs.resume_edge_import, store_sql.IMPORT_GRAPH_SQL),
    "layout_edges_for_lookup": (jobs.layout_edges_for_lookup, store_sql.LOAD_EDGES_STORE_SQL),
    "page_stored_edges": (jobs.page_stored_edges, lookup.PAGE_STORED_EDGES_SQL),
    "lookup_node": (jobs.lookup_node, lookup.lookup_node_sql("Disease::DZ:0000001")),
    "upsert_edges_from_feed": (jobs.upsert_edges_from_feed, store_sql.UPSERT_EDGES_FROM_FEED_SQL),
    "ingest_edge_feed_stream": (streams.ingest_edge_feed_stream, streams.INGEST_EDGE_FEED_SQL),
    "feed_window_counts": (streams.feed_window_counts, streams.FEED_WINDOW_COUNTS_SQL),
    "top_compounds_live": (streams.top_compounds_live, streams.TOP_COMPOUNDS_LIVE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    expected = duck(folder).execute(sql).fetchall()
    assert bag(got) == bag(expected)
