"""Models that train on data before a cutoff date and score data on or after it.

Labels from the scoring period never leak into training. Each model is fitted on aggregates computed in a single pass.
"""

from datetime import UTC, date, datetime, time

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    expm1,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    median,
    when,
)

from formtally.functions.batches import file_extension
from formtally.functions.values import (
    is_yes,
    null_to_empty,
    null_to_false,
    null_to_zero,
)
from formtally.layouts import VENDOR_COLUMNS
from formtally.ledger import Ledger
from formtally.operators.joins import lookup_join
from formtally.operators.projects import rename_batch_keys
from formtally.runtime import materialize

# A segment with fewer returned batches than this falls back to the yield (records per page) of a coarser segment.
MIN_EXAMPLES = 3


def forecast_final_counts(ledger: Ledger, cutoff: date) -> DataFrame:
    """Predict a scanned batch's record count as its page count times the median records per page of its segment.

    Batches are segmented by form and file type. A multi-page image is recorded as one page, so the file type matters
    as much as the form. Sparse segments fall back to the file type median, and then to the overall median.
    """
    forms_df = ledger.types.selectExpr("idtypes AS type_id", "lower(type_name) AS form")
    parts_df = ledger.parts.selectExpr(
        "idpieces AS part_id", "types_idtypes AS type_id"
    ).join(forms_df, "type_id")
    batches_df = (
        rename_batch_keys(ledger.batches)
        .where("initial_item_count > 0")
        .join(parts_df, "part_id", "left")
        .select(
            "batch_id",
            "submission_date",
            null_to_empty(
                file_extension(coalesce("vendor_filename", "client_filename"))
            ).alias("file_type"),
            null_to_empty("form").alias("form"),
            col("initial_item_count").alias("pages"),
            col("final_item_count").alias("actual"),
        )
    )
    # Rounding on a log scale limits the cardinality of the yields, which bounds the memory used by an exact median.
    log_yield = F.round(log1p(col("actual") / col("pages")), 3)
    yields_df = materialize(
        batches_df.where((col("submission_date") < cutoff) & (col("actual") >= 0))
        .rollup("file_type", "form")
        .agg(expm1(median(log_yield)).alias("per_page"), count("*").alias("examples"))
        .where(col("examples") >= MIN_EXAMPLES)
    )
    form_yields_df = yields_df.where("form IS NOT NULL").selectExpr(
        "file_type", "form", "per_page AS form_yield"
    )
    file_type_yields_df = yields_df.where("form IS NULL").selectExpr(
        "file_type", "per_page AS file_type_yield"
    )
    overall_yield = yields_df.where("file_type IS NULL").select("per_page").scalar()
    scoring_df = lookup_join(
        batches_df.where(col("submission_date") >= cutoff),
        form_yields_df,
        ["file_type", "form"],
    )
    records_per_page = coalesce(
        "form_yield", "file_type_yield", overall_yield, lit(1.0)
    )
    return lookup_join(scoring_df, file_type_yields_df, ["file_type"]).select(
        "batch_id", "actual", (col("pages") * records_per_page).alias("predicted")
    )


def forecast_turnaround(ledger: Ledger, cutoff: date) -> DataFrame:
    """Predict batch turnaround in days, using linear regression on the rush flag, paper vs. scan, and page count."""
    orders_df = ledger.orders.selectExpr("idorders AS order_id", "digital")
    parts_df = ledger.parts.selectExpr(
        "idpieces AS part_id", "orders_idorders AS order_id", "rush"
    )
    features = {
        "is_rush": null_to_false(col("rush") == 1),
        "is_standard": null_to_false(col("rush") == 0),
        "has_no_pages": isnull("initial_item_count"),
        "is_paper_order": null_to_false(col("digital") == 0),
        # The log transform limits the influence of outliers such as mistyped page counts.
        "log_pages": log1p(greatest(null_to_zero("initial_item_count"), lit(0))),
    }
    turnaround_days = datediff("return_date", "submission_date").cast("bigint")
    batches_df = (
        rename_batch_keys(ledger.batches)
        .join(parts_df.join(orders_df, "order_id", "left"), "part_id", "left")
        .select(
            "batch_id",
            "submission_date",
            when(turnaround_days >= 0, turnaround_days).alias("actual_days"),
            array(*(feature.cast("double") for feature in features.values())).alias(
                "profile"
            ),
        )
    )
    # Weighted least squares on the mean label per feature vector gives the same fit as on the individual batches.
    training_df = materialize(
        batches_df.where((col("submission_date") < cutoff) & isnotnull("actual_days"))
        .groupBy("profile")
        .agg(avg("actual_days").alias("label"), count("*").alias("weight"))
    )
    prediction = lit(0.0)
    if not training_df.isEmpty():
        regression = LinearRegression(
            solver="normal", regParam=1e-3, weightCol="weight"
        )
        model = regression.fit(
            training_df.withColumn("features", array_to_vector("profile"))
        )
        terms = (
            col("profile")[index] * float(coefficient)
            for index, coefficient in enumerate(model.coefficients)
        )
        prediction = greatest(F.round(sum(terms, lit(model.intercept)), 6), prediction)
    return batches_df.where(col("submission_date") >= cutoff).select(
        "batch_id", "actual_days", prediction.alias("predicted_days")
    )


def score_bad_images(records_df: DataFrame, cutoff: date) -> DataFrame:
    """Score the probability that a form's scan was unreadable, using Bernoulli naive Bayes on blank-field flags."""
    fields = [column for column in VENDOR_COLUMNS if column != "badimage"]
    # Pack the blank-field flags into a bitmask for the shuffle, and unpack them only for the model.
    blank_mask_sql = " + ".join(
        f"if(trim({field}) != '', 0L, {1 << bit}L)" for bit, field in enumerate(fields)
    )
    unpack_bits_sql = ", ".join(
        f"double(getbit(gaps, {bit}))" for bit in range(len(fields))
    )
    forms_df = records_df.select(
        "record_id",
        (col("sent_at") < datetime.combine(cutoff, time(), UTC)).alias("is_past"),
        is_yes("badimage").alias("is_bad"),
        expr(blank_mask_sql).alias("gaps"),
    ).distinct()
    features = array_to_vector(expr(f"array({unpack_bits_sql})")).alias("features")
    training_df = materialize(
        forms_df.where("is_past")
        .groupBy("is_bad", "gaps")
        .agg(count("*").alias("weight"))
    )
    scoring_df = forms_df.where("NOT is_past")
    labels = [row.is_bad for row in training_df.select("is_bad").distinct().collect()]
    if len(labels) < 2:
        return scoring_df.select(
            "record_id", "is_bad", lit(float(any(labels))).alias("score")
        )
    model = NaiveBayes(modelType="bernoulli", weightCol="weight").fit(
        training_df.select(
            features, col("is_bad").cast("double").alias("label"), "weight"
        )
    )
    return model.transform(scoring_df.select("record_id", "is_bad", features)).select(
        "record_id", "is_bad", vector_to_array("probability")[1].alias("score")
    )
