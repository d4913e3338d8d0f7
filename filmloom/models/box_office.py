"""Box office models: pre-release revenue and break-even prediction, and imputation of missing budgets."""

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, isnotnull, isnull, ln, when, year

from filmloom.models import features, linear
from filmloom.models.training import Trained, train_test_split_by_id
from filmloom.sources.tables import filtered
from filmloom.workspace import materialize

# Budgets under ten thousand dollars are placeholder values.
MIN_REAL_BUDGET_MUSD = 0.01
FIRST_TEST_YEAR = 2020


def train_revenue_forecast(
    catalog: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> Trained:
    """Train a model of the log revenue-to-budget ratio on older films and evaluate it on newer ones."""
    films = filtered(
        catalog,
        isnotnull("release_date") & (col("budget_musd") >= MIN_REAL_BUDGET_MUSD),
    )
    label = ln("revenue_musd") - ln("budget_musd")
    examples = _split_by_year(_add_prerelease_features(films), label, first_test_year)
    model = linear.fit(examples, linear.for_numbers)
    predictions = _predict_revenue(model, examples).select(
        "id", "data_role", "revenue_musd", "predicted_revenue_musd"
    )
    return Trained(
        model,
        predictions,
        _compute_log_error(predictions, "predicted_revenue_musd", "revenue_musd"),
    )


def forecast_revenue(model: PipelineModel, films: DataFrame) -> DataFrame:
    """Apply a trained or loaded revenue model to new films that have a budget."""
    return _predict_revenue(model, _add_prerelease_features(films)).select(
        "id", "predicted_revenue_musd"
    )


def train_break_even(
    catalog: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> Trained:
    """Train a model of the break-even probability on older films and evaluate it on newer ones."""
    films = filtered(catalog, "release_date IS NOT NULL AND budget_musd > 0")
    broke_even = expr("revenue_musd >= budget_musd")
    examples = _split_by_year(
        _add_prerelease_features(films), broke_even.cast("double"), first_test_year
    )
    model = linear.fit(examples, linear.for_yes_or_no)
    predictions = _predict_probability(model, examples).select(
        "id", "data_role", broke_even.alias("broke_even"), "probability"
    )

    test_df = predictions.filter("data_role = 'test'").selectExpr(
        "double(broke_even) AS label", "probability"
    )
    metrics = (
        test_df.selectExpr(
            "count(*) AS test_films", "avg(pow(probability - label, 2)) AS brier"
        )
        .first()
        .asDict()
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    metrics["roc_area"] = evaluator.evaluate(test_df) if metrics["test_films"] else None
    return Trained(model, predictions, metrics)


def predict_break_even(model: PipelineModel, films: DataFrame) -> DataFrame:
    """Apply a trained or loaded break-even model to new films."""
    return _predict_probability(model, _add_prerelease_features(films)).select(
        "id", "probability"
    )


def train_budget_estimate(catalog: DataFrame) -> Trained:
    """Train a budget model on the other columns and impute missing budgets. Every fifth id is held out."""
    budget = col("budget_musd")
    data_role = when(
        budget >= MIN_REAL_BUDGET_MUSD, train_test_split_by_id()
    ).otherwise("missing")
    # Revenue is the strongest predictor. Other features matter more when it is missing, so add interaction terms.
    log_revenue, revenue_missing = features.log_feature_with_missing_flag(
        "revenue_musd"
    )
    base_features = [
        *features.pre_release_features(),
        *features.post_release_features(),
    ]
    numeric_features = array(
        log_revenue,
        revenue_missing,
        *base_features,
        *(feature * revenue_missing for feature in base_features),
    )
    inputs = {
        "data_role": data_role,
        "label": ln(budget),
        "tags": features.tags(),
        "figures": numeric_features,
    }
    examples = materialize(
        catalog.withColumns(inputs).select("id", "budget_musd", *inputs)
    )

    model = linear.fit(examples, linear.for_numbers)
    predictions = linear.with_effect(model, examples).selectExpr(
        "id",
        "data_role",
        "budget_musd",
        "exp(effect) AS estimated_budget_musd",
        "if(data_role = 'missing', exp(effect), budget_musd) AS filled_budget_musd",
    )
    return Trained(
        model,
        predictions,
        _compute_log_error(predictions, "estimated_budget_musd", "budget_musd"),
    )


def _add_prerelease_features(films: DataFrame) -> DataFrame:
    numeric_features = array(
        features.log_feature_with_missing_flag("budget_musd")[0],
        *features.pre_release_features(),
    )
    return films.withColumns({"tags": features.tags(), "figures": numeric_features})


def _split_by_year(films: DataFrame, label: Column, first_test_year: int) -> DataFrame:
    is_train_year = year("release_date") < first_test_year
    data_role = (
        when(isnull(label), "unlabelled").when(is_train_year, "train").otherwise("test")
    )
    columns = ["id", "budget_musd", "revenue_musd", "tags", "figures"]
    return materialize(
        films.select(*columns, label.alias("label"), data_role.alias("data_role"))
    )


def _predict_revenue(model: PipelineModel, examples: DataFrame) -> DataFrame:
    return linear.with_effect(model, examples).withColumn(
        "predicted_revenue_musd", expr("budget_musd * exp(effect)")
    )


def _predict_probability(model: PipelineModel, examples: DataFrame) -> DataFrame:
    return linear.with_effect(model, examples).withColumn(
        "probability", expr("1 / (1 + exp(-effect))")
    )


def _compute_log_error(
    predictions: DataFrame, prediction_column: str, actual_column: str
) -> dict[str, float | None]:
    test_df = predictions.filter("data_role = 'test'")
    rmse_expr = (
        f"sqrt(avg(pow(ln({prediction_column}) - ln({actual_column}), 2))) AS log_rmse"
    )
    return test_df.selectExpr("count(*) AS test_films", rmse_expr).first().asDict()
