"""DuckDB queries for the training and evaluation data of the models in ``learning``."""

from tastegraph.plans.inputs_sql import CURRENT_RATINGS_CTE, HOLDOUT_SPLIT_CTE
from tastegraph.plans.recommendations_sql import HOLDOUT_FEATURES_CTE

SPLIT_RATINGS = f"WITH {CURRENT_RATINGS_CTE}, {HOLDOUT_SPLIT_CTE} SELECT user_id, movie_id, rating, is_held FROM split"

CALIBRATION_EXAMPLES = f"""
WITH {HOLDOUT_FEATURES_CTE}, means AS (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY movie_id)
SELECT user_mean, movie_mean, neighbour_offset, rating FROM features JOIN means USING (movie_id)
"""
