"""Batch inference with a saved model."""

from pyspark.sql import DataFrame

from halfstar.models.additive import AdditiveModel
from halfstar.models.recommend import recommend
from halfstar.models.requests import answer_requests
from halfstar.sources.output import OutputFolder
from halfstar.sources.scratch import materialize


def score_requests(
    model: AdditiveModel, requests: DataFrame, movies: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write ``predictions``, one per request. Retries produce identical rows, which are deduplicated before scoring."""
    return output.table(
        "predictions",
        lambda: answer_requests(model, materialize(requests.distinct()), movies),
    )


def write_recommendations(
    model: AdditiveModel,
    ratings: DataFrame,
    movies: DataFrame,
    output: OutputFolder,
    k: int = 10,
) -> DataFrame:
    """Write ``recommendations``: for every user in the model, the top ``k`` movies they have not rated."""
    return output.table("recommendations", lambda: recommend(model, ratings, movies, k))
