"""Genre classification from film overviews."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_position,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    size,
    transform,
    when,
)

from filmloom.functions.text import distinct_names, words
from filmloom.models.training import Trained, train_test_split_by_id
from filmloom.operators.parallelism import repartition_small_table
from filmloom.workspace import materialize

# Number of word hash buckets. Feature hashing bounds the model size without dropping any words.
NUM_WORD_FEATURES = 2**17
# The model must fit on the driver. Exceeding this limit raises an error, as it suggests a corrupt genres column.
MAX_GENRES = 1000


def train_genre_suggester(catalog: DataFrame) -> Trained:
    """Train a naive Bayes classifier on overviews and predict a genre for every film that has an overview.

    Each film's sample weight is split equally across its genres. Every fifth id is held out for testing,
    and a prediction is correct if it matches any of the film's genres.
    """
    with_overview = repartition_small_table(catalog).filter(isnotnull("overview"))
    films = with_overview.select(
        "id", _words(), distinct_names("genres").alias("genres")
    )
    data_role = when(size("genres") > 0, train_test_split_by_id()).otherwise(
        "unlabelled"
    )
    examples = materialize(films.withColumn("data_role", data_role))
    model = _fit(examples.filter("data_role = 'train'"))

    scored = _predict_genres(model, examples)
    predictions = materialize(
        scored.select("id", "data_role", "suggested_genre", "confidence", "genres")
    )
    metrics = predictions.filter("data_role = 'test'").selectExpr(
        "count(*) AS test_films",
        "avg(int(array_contains(genres, suggested_genre))) AS share_right",
    )
    return Trained(model, predictions.drop("genres"), metrics.first().asDict())


def suggest_genres(model: PipelineModel, films: DataFrame) -> DataFrame:
    """Apply a trained or loaded genre model to the overviews of new films."""
    return _predict_genres(model, films.select("id", _words())).select(
        "id", "suggested_genre", "confidence"
    )


def _words() -> Column:
    """Hash the overview's tokens, appending an empty token so that every row has at least one feature."""
    tokens = array_append(words("overview"), "")
    return transform(
        tokens, lambda word: pmod(F.hash(word), lit(NUM_WORD_FEATURES)).cast("string")
    ).alias("words")


def _fit(train: DataFrame) -> PipelineModel:
    weighted = train.select(
        "words", explode("genres").alias("genre"), (1 / size("genres")).alias("weight")
    )
    genres = sorted(
        genre for (genre,) in weighted.select("genre").distinct().take(MAX_GENRES + 1)
    )
    if len(genres) > MAX_GENRES:
        raise ValueError(f"The catalogue has more than {MAX_GENRES} different genres")
    if not genres:
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, string(null) AS suggested_genre FROM __THIS__"
                )
            ]
        )
    # The vocabulary can hold every hash bucket. Unseen buckets are excluded so smoothing gives them no probability.
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=NUM_WORD_FEATURES
    ).fit(train)
    labelled = weighted.withColumn(
        "label", array_position(lit(genres), col("genre")) - 1.0
    )
    classifier = NaiveBayes(smoothing=0.2, weightCol="weight").fit(
        vectorizer.transform(labelled)
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="suggested_genre", labels=genres
    )
    return PipelineModel([vectorizer, classifier, label_decoder])


def _predict_genres(model: PipelineModel, examples: DataFrame) -> DataFrame:
    scored = model.transform(examples)
    has_probability = "probability" in scored.columns
    confidence = (
        array_max(vector_to_array(col("probability"))) if has_probability else lit(0.0)
    )
    return scored.withColumn("confidence", confidence)
