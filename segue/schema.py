"""Column names and schemas shared across modules."""

# Required in every play event. The interactions table has exactly these columns.
REQUIRED_COLUMNS = ("user_id", "song_id", "play_count", "last_played")
# Primary key of the interactions table.
USER_SONG_KEY = ["user_id", "song_id"]

NEIGHBOR_COLUMNS = ["song_id", "neighbor_rank", "neighbor_id", "similarity"]
RECOMMENDATION_COLUMNS = ["user_id", "rank", "song_id", "score", "origin"]

SETTING_COLUMNS = ["n_neighbors", "k", "norm", "score_policy"]
SETTINGS_SCHEMA = "n_neighbors long, k long, norm string, score_policy string"

RATE_COLUMNS = ["hit_rate_at_k", "precision_at_k", "mrr_at_k", "catalog_coverage"]
METRIC_COLUMNS = ["users_evaluated", "hits", *RATE_COLUMNS]
