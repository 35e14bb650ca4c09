"""Serve rating prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_seconds

from halfstar.models.additive import AdditiveModel


def answer_requests(
    model: AdditiveModel, requests: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return a ``prediction`` for each request, using the movie's age as of ``requested_at``.

    Anonymous users, new users and new movies also get predictions; ``n_unseen`` counts the missing effects.
    """
    inputs = requests.select(
        "request_id", "user_id", "movie_id", unix_seconds("requested_at").alias("ts")
    )
    return model.predict_all(inputs, movies).drop("ts")
