"""Map each query with an exact result to its reference SQL."""

from tastegraph.plans import (
    link_files,
    link_files_sql,
    link_structure,
    link_structure_sql,
    ranks,
    ranks_sql,
    rating_files,
    rating_files_sql,
    recommendations,
    recommendations_sql,
    similarities,
    similarities_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)

EXACT_QUERY_CASES = {
    rating_files.export_rating_files: rating_files_sql.EXPORTED_RATINGS,
    rating_files.read_ratings: rating_files_sql.VALIDATED_RATING_LINES,
    rating_files.read_histories: rating_files_sql.HISTORY_ENTRIES,
    rating_files.user_histories_job: rating_files_sql.USER_HISTORIES,
    rating_files.cooccurrence_job: rating_files_sql.ARCHIVE_COUNTS,
    rating_files.normalize_rows_job: rating_files_sql.ARCHIVE_WEIGHTS,
    rating_files.partial_scores_job: rating_files_sql.PARTIAL_SCORES,
    rating_files.sum_scores_job: rating_files_sql.SUMMED_SCORES,
    rating_files.recommender_job: rating_files_sql.FILE_SCORES,
    rating_files.top_k_job: rating_files_sql.FILE_TOP_THREE,
    rating_files.cosine_mean_fill_job: rating_files_sql.MEAN_FILLED_COSINE_SCORES,
    link_files.export_adjacency_files: link_files_sql.EXPORTED_ADJACENCY,
    link_files.read_adjacency: link_files_sql.ADJACENCY,
    link_files.read_ranks: link_files_sql.VALIDATED_RANK_LINES,
    link_files.uniform_ranks: link_files_sql.UNIFORM_RANKS,
    link_files.rank_input_audit: link_files_sql.INPUT_VALIDATION_ERRORS,
    link_files.rank_contributions_job: link_files_sql.CONTRIBUTIONS,
    link_files.pagerank_teleport_job: link_files_sql.STEADY_STATE_TELEPORT_RANKS,
    recommendations.dedupe_ratings: recommendations_sql.LATEST_RATINGS,
    recommendations.rating_matrix_profile: recommendations_sql.MATRIX_PROFILE,
    recommendations.cooccurrence_model: recommendations_sql.COOCCURRENCE_MODEL,
    recommendations.item_cf_scores: recommendations_sql.ALL_SCORES,
    recommendations.recommend_top_k: recommendations_sql.TOP_THREE,
    recommendations.fill_ratings: recommendations_sql.FILLED_RATINGS,
    recommendations.mean_filled_scores: recommendations_sql.MEAN_FILLED_SCORES,
    recommendations.mean_filled_recommendations: recommendations_sql.MEAN_FILLED_TOP_THREE,
    recommendations.cosine_recommendations: recommendations_sql.COSINE_TOP_THREE,
    recommendations.pruned_model_recommendations: recommendations_sql.PRUNED_TOP_THREE,
    recommendations.random_walk_recommendations: recommendations_sql.RANDOM_WALK_TOP_THREE,
    recommendations.explain_recommendations: recommendations_sql.EXPLAINED_TOP_THREE,
    recommendations.answer_requests: recommendations_sql.RECOMMENDATION_RESPONSES,
    recommendations.recommendation_coverage: recommendations_sql.COVERAGE,
    recommendations.compare_similarities: recommendations_sql.SIMILARITY_COMPARISON,
    recommendations.compare_fills: recommendations_sql.IMPUTATION_COMPARISON,
    recommendations.recommender_backtest: recommendations_sql.MONTHLY_HITS,
    similarities.item_cosine: similarities_sql.COSINES,
    similarities.item_covariance: similarities_sql.COVARIANCES,
    similarities.one_movie_correlations: similarities_sql.ANCHOR_CORRELATIONS,
    similarities.similar_movies: similarities_sql.MOST_SIMILAR_MOVIES,
    similarities.directional_cooccurrence: similarities_sql.DIRECTIONAL_COUNTS,
    similarities.model_drift: similarities_sql.MONTHLY_DRIFT,
    similarities.approx_frequent_pairs: similarities_sql.FREQUENT_PAIRS,
    ranks.transition_matrix: ranks_sql.TRANSITIONS,
    ranks.pagerank_plain: ranks_sql.PLAIN_RANKS,
    ranks.pagerank_damped: ranks_sql.DAMPED_RANKS,
    ranks.pagerank_teleport: ranks_sql.TELEPORT_RANKS,
    ranks.pagerank_converged: ranks_sql.CONVERGED_RANKS,
    ranks.pagerank_without_dead_ends: ranks_sql.RANKS_WITHOUT_DEAD_ENDS,
    ranks.topic_pagerank: ranks_sql.TOPIC_RANKS,
    ranks.site_pagerank: ranks_sql.SITE_RANKS,
    ranks.top_pages_per_site: ranks_sql.TOP_PAGES_BY_SITE,
    ranks.rank_mass_trace: ranks_sql.RANK_MASS_TRACE,
    ranks.beta_sweep: ranks_sql.TOP_PAGES_BY_BETA,
    ranks.rank_graph_view: ranks_sql.GRAPH_VIEW,
    ranks.trapped_rank: ranks_sql.TRAPPED_RANK,
    ranks.movie_pagerank: ranks_sql.MOVIE_RANKS,
    link_structure.graph_hazards: link_structure_sql.HAZARDS,
    link_structure.spider_traps: link_structure_sql.SPIDER_TRAPS,
    link_structure.dead_end_peeling: link_structure_sql.PEELED_PAGES,
    link_structure.link_components: link_structure_sql.CONNECTED_COMPONENTS,
    link_structure.link_depth: link_structure_sql.DEPTHS,
    link_structure.link_bowtie: link_structure_sql.BOWTIE,
    link_structure.related_pages: link_structure_sql.RELATED_PAGES,
    link_structure.hubs_and_authorities: link_structure_sql.HUBS_AND_AUTHORITIES,
    updates.upsert_ratings: updates_sql.UPSERTED_RATINGS,
    updates.merge_rating_sources: updates_sql.MERGED_RATINGS,
    updates.update_cooccurrence: updates_sql.UPDATED_MODEL,
    updates.refresh_recommendations: updates_sql.RECOMMENDATION_CHANGES,
    updates.merge_recrawls: updates_sql.MERGED_ADJACENCY,
    updates.pagerank_warm_start: updates_sql.OLD_AND_NEW_RANKS,
    streams.stream_rating_files: streams_sql.VALID_RATING_LINES,
    streams.stream_user_histories: streams_sql.CURRENT_HISTORIES,
    streams.stream_cooccurrence: streams_sql.COOCCURRENCE_COUNTS,
    streams.stream_movie_activity: streams_sql.DAILY_ACTIVITY,
    streams.stream_answer_requests: streams_sql.RESPONSE_LISTS,
    streams.stream_graph_hazards: streams_sql.PAGE_STATES,
    streams.stream_recrawl_adjacency: streams_sql.FETCHED_TRANSITION_PROBABILITIES,
}
