"""Linear models stored as a table of effects (coefficients).

Spark ML fits the coefficients. Storing them as a table makes them easy to inspect and allows scoring with joins,
which is cheaper than building a feature vector for every trip. Each row has a ``term``, which names a column, and an
``effect``. If ``value`` is set, the effect is added where the column equals it; otherwise it multiplies the column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.sizing import broadcast_if_small
from tripmart.sources.schemas import DOUBLE, TEXT, struct
from tripmart.sources.scratch import create_local_table, materialize

EFFECTS_SCHEMA = struct(term=TEXT, value=TEXT, effect=DOUBLE)

INTERCEPT = "intercept"


def fit_effects(
    training_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    estimator: LinearRegression | LogisticRegression,
    prior_weight: float,
) -> DataFrame:
    """Fit a linear model on aggregated rows with a ``label`` and ``weight``. Empty input returns an empty table.

    Regularization shrinks effects towards zero as if by a neutral observation of weight ``prior_weight``. This limits
    overfitting on rare values and has less influence as the data grows.
    """
    training_df = materialize(training_df)
    (total_weight,) = training_df.select(F.sum("weight")).first()
    if not total_weight:
        return create_local_table(training_df.sparkSession, [], EFFECTS_SCHEMA)
    index_cols = [f"{name}_index" for name in categorical_cols]
    one_hot_cols = [f"{name}_flags" for name in categorical_cols]
    stages = [
        StringIndexer(
            inputCols=categorical_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"),
        estimator.setParams(
            weightCol="weight",
            standardization=False,
            regParam=prior_weight / total_weight,
        ),
    ]
    indexer, *_, model = Pipeline(stages=stages).fit(training_df).stages
    terms = [(name, None) for name in (INTERCEPT, *numeric_cols)]
    terms += [
        (name, value)
        for name, values in zip(categorical_cols, indexer.labelsArray)
        for value in values
    ]
    effects = zip(terms, [model.intercept, *model.coefficients.toArray()], strict=True)
    return create_local_table(
        training_df.sparkSession,
        [(*term, effect) for term, effect in effects],
        EFFECTS_SCHEMA,
    )


def with_summed_effects(
    df: DataFrame, effects_df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Add the linear predictor as ``summed_effects``. It is null if there are no effects; unseen categories add zero."""
    coefficients = dict(
        effects_df.where("value IS NULL").select("term", "effect").collect()
    )
    linear_predictor = F.lit(coefficients.pop(INTERCEPT, None)).cast(DOUBLE)
    for name, coefficient in sorted(coefficients.items()):
        linear_predictor += F.col(name) * coefficient
    effects_df = broadcast_if_small(effects_df)
    column_types = dict(df.dtypes)
    for name in categorical_cols:
        term_effects_df = effects_df.where(F.col("term") == name).selectExpr(
            f"try_cast(value AS {column_types[name]})", "effect"
        )
        df = df.join(term_effects_df.toDF(name, f"{name}_effect"), name, "left")
        linear_predictor += F.expr(f"coalesce({name}_effect, 0)")
    return df.withColumn("summed_effects", linear_predictor)
