"""Predict the root-cause service with a weighted-vote classifier trained on past requests.

Each token in a request's messages votes for the services blamed in training requests where it had a
high weight. The model is a table of these votes, so neither the vocabulary nor the set of services
has to fit in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.text import message_signature, tokens
from faultlens.operators.hot_keys import salted_join
from faultlens.sources.scratch import materialize

# A message usually starts with the name of the emitting service, so later tokens are downweighted.
_LATER_WORD_WEIGHT = 0.2

# Every request gets a low-weight empty token, which learns the class prior of each service.
_PRIOR_WEIGHT = 1e-6


def _compute_word_weights(requests_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute ``prominence`` per request and ``word``: the squared weighted fraction of messages containing it."""
    group_cols = ["request_id", *passthrough_cols]
    words = F.array_distinct(tokens(message_signature("message")))
    is_first = F.col("place") == 0
    frequencies_df = (
        requests_df.select(
            *group_cols,
            F.size("messages").alias("size"),
            F.explode("messages").alias("message")
        )
        .groupBy(*group_cols, "message")
        .agg(F.sum(1 / F.col("size")).alias("share"))
        .select(*group_cols, "share", F.posexplode(words).alias("place", "word"))
        .groupBy(*group_cols, "word", is_first.alias("is_first"))
        .agg(F.sum("share").alias("share"))
    )
    position_weight = F.when(F.col("is_first"), 1.0).otherwise(_LATER_WORD_WEIGHT)
    prior_df = requests_df.select(
        *group_cols, F.lit(""), F.lit(False), F.lit(_PRIOR_WEIGHT)
    )
    word_weight = ((position_weight * F.col("share")) ** 2).alias("prominence")
    return frequencies_df.select(*group_cols, "word", "is_first", word_weight).union(
        prior_df
    )


def train_blame_model(requests_df: DataFrame, model_path: str) -> None:
    """Compute and save each token's vote per service. Tokens shared by many services get lower weights."""
    labelled_df = requests_df.filter(F.col("blamed_service").isNotNull())
    support_df = materialize(
        _compute_word_weights(labelled_df, "blamed_service")
        .groupBy("word", "is_first", F.col("blamed_service").alias("service"))
        .agg(F.sum("prominence").alias("support"))
    )
    totals_df = support_df.groupBy("word", "is_first").agg(
        F.sum("support").alias("total")
    )
    # Smoothing downweights rare tokens.
    smoothing = F.when(F.col("word") == "", 0.0).otherwise(0.1)
    vote = (F.col("support") / (F.col("total") + smoothing)) ** 2
    model_df = support_df.join(totals_df, ["word", "is_first"])
    model_df.select("word", "is_first", "service", vote.alias("vote")).write.parquet(
        model_path
    )


def predict_blame(requests_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_service`` and its vote share as ``confidence``; both are null if the model is empty."""
    model_df = requests_df.sparkSession.read.parquet(model_path)
    top_service = F.min_by("service", F.struct(-F.round("votes", 15), "service"))
    join_key = F.struct("word", "is_first").alias("entry")
    words_df = _compute_word_weights(requests_df).select(
        "request_id", join_key, "prominence"
    )
    predictions_df = (
        salted_join(
            materialize(words_df),
            model_df.select(join_key, "service", "vote"),
            "entry",
            spread_by="request_id",
        )
        .groupBy("request_id", "service")
        .agg(F.sum(F.col("prominence") * F.col("vote")).alias("votes"))
        .groupBy("request_id")
        .agg(
            top_service.alias("predicted_service"),
            (F.max("votes") / F.sum("votes")).alias("confidence"),
        )
    )
    return requests_df.join(predictions_df, "request_id", "left")
