"""Predict genres from the words in store descriptions.

Each word of a game votes for the genres that are more frequent among games with that word than among
all games. The model consists only of counts, so a game's own labels can be subtracted from it. This
gives a leave-one-out prediction for every game in a single pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.lists import distinct_integers
from playshelf.functions.markup import visible_text
from playshelf.operators.joins import join_lookup
from playshelf.plans.entities import current_documents
from playshelf.plans.models.scoring import report_metrics
from playshelf.sources.dataset import Dataset, repartition_for_parsing
from playshelf.sources.lakehouse import Lakehouse, Table
from playshelf.sources.scratch import materialize

SUGGESTIONS = Table(
    "gold", "genre_suggestions", "The genre that each game's description points to"
)
QUALITY = Table(
    "gold",
    "genre_suggestions_quality",
    "How often a left-out game was given one of its own genres",
)

# Sentinel token added to every game and never extracted from text. It lets games without informative words fall
# back to the most frequent genre.
ALL_GAMES_TOKEN = ""
FALLBACK_WEIGHT = 0.001
# Pseudo-count, in games, that smooths P(genre | word) towards the genre's prior.
PRIOR_GAMES = 5


def tokenize_games(details: DataFrame) -> DataFrame:
    """Return each game's genre ``labels`` and the distinct ``words`` in its name and full descriptions."""
    text = F.lower(
        F.concat_ws(" ", "name", "short_description", visible_text("about_the_game"))
    )
    words = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    return repartition_for_parsing(current_documents(details)).select(
        "appid",
        F.coalesce(distinct_integers("genres.id"), F.array()).alias("labels"),
        F.array_append(words, ALL_GAMES_TOKEN).alias("words"),
    )


def count_words_by_genre(games: DataFrame) -> DataFrame:
    """For each (word, genre) pair, count the labelled games with the word, with the genre, and with both."""
    game_words = games.filter(F.size("labels") > 0).select(
        "labels", F.explode("words").alias("word")
    )
    word_counts = game_words.groupBy("word").agg(F.count("*").alias("with_word"))
    by_genre = games.select(F.explode("labels").alias("genre_id")).groupBy("genre_id")
    by_word_and_genre = game_words.withColumn("genre_id", F.explode("labels")).groupBy(
        "word", "genre_id"
    )
    counts = join_lookup(
        by_word_and_genre.agg(F.count("*").alias("with_both")), word_counts, "word"
    )
    return join_lookup(
        counts, by_genre.agg(F.count("*").alias("with_genre")), "genre_id"
    )


def compute_word_votes(games: DataFrame) -> DataFrame:
    """Compute leave-one-out votes for each (word, genre) pair, excluding the counts of the game being scored.

    The adjustment depends only on whether that game is ``unlabelled``, ``outside`` the genre or ``inside`` it.
    Pairs with no vote in any of the three cases are dropped. Votes are scaled by 1e9 to integers, so their sum
    does not depend on summation order.
    """
    labelled_games = games.agg(F.count_if(F.size("labels") > 0)).scalar()

    def compute_vote(held_out_games: int, held_out_labels: int) -> Column:
        prior = F.try_divide(
            F.col("with_genre") - held_out_labels,
            F.col("labelled_games") - held_out_games,
        )
        joint_count = F.col("with_both") - held_out_labels
        word_count = F.col("with_word") - held_out_games
        posterior = (joint_count + PRIOR_GAMES * prior) / (word_count + PRIOR_GAMES)
        excess = F.greatest(posterior - prior, F.lit(0.0))
        vote = F.when(
            F.col("word") == ALL_GAMES_TOKEN, FALLBACK_WEIGHT * prior
        ).otherwise(excess * excess)
        return F.when(joint_count > 0, F.ceil(vote * 1e9)).otherwise(0)

    counts = count_words_by_genre(games).withColumn("labelled_games", labelled_games)
    vote_columns = {
        "unlabelled": compute_vote(0, 0),
        "outside": compute_vote(1, 0),
        "inside": compute_vote(1, 1),
    }
    return (
        counts.withColumns(vote_columns)
        .filter(F.greatest(*vote_columns) > 0)
        .select("word", "genre_id", *vote_columns)
    )


def genre_suggestions(games: DataFrame) -> DataFrame:
    """Return each game's top-voted genre and that genre's share of the votes."""
    game_words = games.select(
        "appid",
        "labels",
        (F.size("labels") > 0).alias("labelled"),
        F.explode("words").alias("word"),
    )
    vote = (
        F.when(F.array_contains("labels", F.col("genre_id")), F.col("inside"))
        .when(F.col("labelled"), F.col("outside"))
        .otherwise(F.col("unlabelled"))
    )
    word_votes = join_lookup(game_words, materialize(compute_word_votes(games)), "word")
    genre_votes = word_votes.groupBy("appid", "labelled", "genre_id").agg(
        F.sum(vote).alias("votes")
    )
    sort_key = F.when(F.col("votes") > 0, F.struct("votes", -F.col("genre_id")))
    return genre_votes.groupBy("appid", "labelled").agg(
        F.max_by("genre_id", sort_key).alias("suggested_genre_id"),
        F.coalesce(F.try_divide(F.max("votes"), F.sum("votes")), F.lit(0.0)).alias(
            "confidence"
        ),
    )


def evaluate_suggestions(games: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Return one row with the accuracy on labelled games and the majority-class baseline.

    A suggestion is correct if it matches any of the game's labels.
    """
    labels = games.select(F.explode("labels").alias("genre_id"))
    majority_class_count = (
        labels.groupBy("genre_id").count().agg(F.max("count")).scalar()
    )
    is_correct = F.array_contains("labels", F.col("suggested_genre_id"))
    labelled_suggestions = suggestions.filter("labelled").join(games, "appid")
    return labelled_suggestions.agg(
        F.count("*").alias("labelled_games"), F.count_if(is_correct).alias("right")
    ).select(
        "labelled_games",
        F.try_divide("right", "labelled_games").alias("accuracy"),
        F.try_divide(majority_class_count, "labelled_games").alias(
            "commonest_label_share"
        ),
    )


def suggest_genres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest a genre for every game from the text of its store page.

    Predictions are leave-one-out, so they can both fill in missing genres and check existing ones. The accuracy is
    stored and logged. Returns a row per game, with the genre and a ``confidence`` from 0 to 1.
    """
    games = materialize(tokenize_games(Dataset(spark, data_dir).details))
    lake = Lakehouse.at(spark, out_dir)
    suggestions = lake.replace(SUGGESTIONS, genre_suggestions(games))
    report_metrics(lake, QUALITY, evaluate_suggestions(games, suggestions))
    return suggestions
