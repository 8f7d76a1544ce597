"""Sign-up propensity model for new anonymous devices, using only first-contact features."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    struct,
    when,
)

from footfall.functions.events import is_non_empty, has_event_time, is_sign_up
from footfall.operators.bounded import create_local_dataframe
from footfall.sources.tables import read_table
from footfall.storage import checkpoint_dataframe, new_folder

TEST_START_DATE = date(2024, 3, 22)
SIGN_UP_WINDOW = timedelta(days=7)
MODEL_FOLDER = "signup_propensity_model"

# First-contact features, weighted by expected effect size. The ridge penalty shrinks features with
# larger weights less; with enough training data the weights have little influence.
FEATURE_WEIGHTS = {
    "download_channel": 6,
    "terminal": 1,
    "biz_sys": 1,
    "user_source": 1,
    "event_theme": 1,
    "event_id": 1,
}
RIDGE_PENALTY = 60.0
NUM_HASHED_FEATURES = 1 << 14


def extract_first_contacts(events: DataFrame) -> DataFrame:
    """Return each initially anonymous device's ``first_time``, ``traits`` and whether it ``signed_up`` within a week.

    Ties on the earliest timestamp are broken in favour of rows with a user, then by the smallest channel value.
    """
    contact = struct(
        "event_time",
        (~is_non_empty("event_subject").eqNullSafe(True)).alias("is_anonymous"),
        isnull("download_channel"),
        *FEATURE_WEIGHTS,
    )
    feature_tokens = (
        array_repeat(concat_ws("=", lit(name), col("contact")[name]), weight)
        for name, weight in FEATURE_WEIGHTS.items()
    )
    signed_up_in_window = col("signup_time") <= col("contact.event_time") + lit(
        SIGN_UP_WINDOW
    )
    return (
        events.filter(has_event_time() & is_non_empty("device_id"))
        .groupBy("device_id")
        .agg(
            F.min(contact).alias("contact"),
            F.min(when(is_sign_up(), col("event_time"))).alias("signup_time"),
        )
        .filter("contact.is_anonymous")
        .select(
            "device_id",
            col("contact.event_time").alias("first_time"),
            concat(*feature_tokens).alias("traits"),
            signed_up_in_window.eqNullSafe(True).alias("signed_up"),
        )
    )


def fit_propensity(contacts: DataFrame) -> PipelineModel:
    """Fit a ridge logistic regression on the hashed features.

    Identical contacts are aggregated into one weighted sample, so iteration cost does not scale with device count.
    One featureless sample per class is added (Laplace smoothing), so that the model is defined
    even if a class is missing from the training data.
    """
    schema = "traits array<string>, label double, count bigint"
    smoothing = create_local_dataframe(
        contacts.sparkSession, [([], 0.0, 1), ([], 1.0, 1)], schema
    )
    observed = contacts.groupBy(
        "traits", col("signed_up").cast("double").alias("label")
    ).count()
    samples = checkpoint_dataframe(observed.union(smoothing.coalesce(1)))
    penalty = RIDGE_PENALTY / samples.agg(F.sum("count")).first()[0]
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=penalty, standardization=False, tol=1e-4
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(samples)


def score_contacts(model: PipelineModel, contacts: DataFrame) -> DataFrame:
    """Add a ``score`` column to ``contacts`` with the predicted sign-up probability."""
    return model.transform(contacts).select(
        *contacts.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def signup_propensity_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Train the propensity model on devices first seen before ``test_from``, save it, and score both splits."""
    split = when(col("first_time").cast("date") < test_from, "train").otherwise("test")
    contacts = checkpoint_dataframe(
        extract_first_contacts(read_table(spark, data_dir, "event_history"))
    ).withColumn("split", split)
    model = fit_propensity(contacts.filter(col("split") == "train"))
    model.write().overwrite().save(
        f"{output_dir or new_folder(spark, 'models')}/{MODEL_FOLDER}"
    )
    return score_contacts(model, contacts).select(
        "device_id", "split", "signed_up", "score"
    )
