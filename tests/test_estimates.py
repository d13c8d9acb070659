"""Test error bounds, holdout accuracy and determinism of sketches, samples, forecasts and record linkage."""

import os
from collections import Counter, defaultdict
from math import ceil, comb, isfinite
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from formtally.functions.values import to_utc_date
from formtally.ledger import Ledger, read_ledger
from formtally.operators.forecasts import (
    forecast_final_counts,
    forecast_turnaround,
    score_bad_images,
)
from formtally.operators.quality import sample_records_by_batch
from formtally.plans import forecasts, forecasts_sql, projects, quality, registrants
from formtally.plans.forecasts import BATCH_CUTOFF, RECORD_CUTOFF
from formtally.plans.projects_sql import ALL_TURNAROUNDS
from formtally.plans.quality_sql import RECORD_IDS_BY_BATCH
from formtally.plans.registrants_sql import EXACT_PEOPLE_BY_STATE
from formtally.sources.tables import read_table
from tests.support.scenes import stored
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    read_input_rows,
    make_record,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


def test_approx_registrant_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(data_dir, EXACT_PEOPLE_BY_STATE)
    estimates = {
        row.state: row
        for row in registrants.approx_registrants_by_state(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for state, form_count, registrant_count in to_multiset(exact):
        assert estimates[state].forms == form_count
        assert abs(estimates[state].people - registrant_count) <= max(
            2, 0.05 * registrant_count
        )


def test_turnaround_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact = run_sql(data_dir, ALL_TURNAROUNDS)
    estimates = {
        row[:2]: row
        for row in projects.approx_turnaround_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for month, rush, days in to_multiset(exact):
        assert estimates[month, rush].batches == len(days)
        for quantile, estimate in zip(
            (0.5, 0.9, 0.99), estimates[month, rush][3:], strict=True
        ):
            ranks = [
                rank
                for rank, value in enumerate(sorted(days), start=1)
                if value == estimate
            ]
            assert any(
                abs(rank - quantile * len(days)) <= 0.005 * len(days) + 1
                for rank in ranks
            )


def test_samples_five_percent_of_each_batch(spark, data_dir):
    ids_by_batch = dict(to_multiset(run_sql(data_dir, RECORD_IDS_BY_BATCH)).keys())
    sample = quality.spot_check_sample(spark, data_dir).collect()
    assert_same_rows(
        [(row.batch_number, row.sample_no, row.batch_records) for row in sample],
        [
            (batch, index + 1, len(ids))
            for batch, ids in ids_by_batch.items()
            for index in range(ceil(len(ids) / 20))
        ],
    )
    assert len(
        {
            row.record_id
            for row in sample
            if row.record_id in ids_by_batch[row.batch_number]
        }
    ) == len(sample)


def test_sampling_is_uniform_and_deterministic(spark, as_if_large):
    records = spark.range(40_000).selectExpr(
        "id AS record_id", "string(id div 10) AS batch_id"
    )
    sample = to_multiset(sample_records_by_batch(records))
    assert (
        to_multiset(
            sample_records_by_batch(
                records.union(records.where("record_id % 10 = 3")).repartition(5)
            )
        )
        == sample
    )
    counts_by_position = Counter(record_id % 10 for _, _, record_id, _ in sample)
    assert all(330 < counts_by_position[position] < 470 for position in range(10))


@pytest.mark.parametrize(
    "job, covered",
    [
        (forecasts.predict_final_count, forecasts_sql.ACTUAL_COUNTS),
        (forecasts.predict_turnaround, forecasts_sql.ACTUAL_TURNAROUNDS),
        (forecasts.predict_bad_image, forecasts_sql.ACTUAL_BAD_IMAGES),
    ],
    ids=["final_count", "turnaround", "bad_image"],
)
def test_all_rows_on_or_after_cutoff_have_valid_predictions(
    spark, data_dir, job, covered
):
    predictions = job(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in predictions], run_sql(data_dir, covered))
    assert all(isfinite(row[2]) and row[2] >= 0 for row in predictions)


def test_predicted_counts_beat_page_count_baseline(spark, sample_dir):
    page_counts = {
        batch["idbatches"]: batch["initial_item_count"]
        for batch in read_input_rows(sample_dir, "legacy_batches")
    }
    predictions = forecasts.predict_final_count(spark, sample_dir).dropna().collect()
    total_abs_error = sum(abs(row.actual - row.predicted) for row in predictions)
    assert total_abs_error <= 0.6 * sum(
        abs(row.actual - page_counts[row.batch_id]) for row in predictions
    )


def test_predicted_turnaround_beats_mean_baseline(spark, sample_dir):
    [(mean,)] = to_multiset(run_sql(sample_dir, forecasts_sql.EARLIER_MEAN_TURNAROUND))
    predictions = forecasts.predict_turnaround(spark, sample_dir).dropna().collect()
    total_abs_error = sum(
        abs(row.actual_days - row.predicted_days) for row in predictions
    )
    assert total_abs_error <= 0.8 * sum(
        abs(row.actual_days - mean) for row in predictions
    )


def test_bad_image_scores_meet_auc_threshold(spark, sample_dir):
    scored = forecasts.predict_bad_image(spark, sample_dir).toPandas()
    positives = scored.is_bad.sum()
    negatives = (~scored.is_bad).sum()
    roc_auc = (
        scored.score.rank()[scored.is_bad].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert roc_auc >= 0.85 and scored.score.max() <= 1


def test_holdout_labels_do_not_leak_into_models(spark, sample_dir):
    ledger = read_ledger(spark, sample_dir)
    is_before_cutoff = col("submission_date") < BATCH_CUTOFF
    label_cols = ("final_item_count", "return_date")
    masked_batches = ledger.batches.withColumns(
        {name: when(is_before_cutoff, col(name)) for name in label_cols}
    )
    masked_ledger = Ledger(
        lambda name: masked_batches if name == "batches" else getattr(ledger, name)
    )
    for forecast, label in (
        (forecast_final_counts, "actual"),
        (forecast_turnaround, "actual_days"),
    ):
        assert_same_rows(
            forecast(masked_ledger, BATCH_CUTOFF).drop(label),
            forecast(ledger, BATCH_CUTOFF).drop(label),
        )

    records = read_table(spark, sample_dir, "keyed_records")
    masked_records = records.withColumn(
        "badimage", when(to_utc_date("sent_at") < RECORD_CUTOFF, col("badimage"))
    )
    assert_same_rows(
        *(
            score_bad_images(df, RECORD_CUTOFF).drop("is_bad")
            for df in (records, masked_records)
        )
    )


def test_matching_preserves_all_records_and_selects_one_best_per_registrant(
    spark, data_dir, tmp_path
):
    matches = registrants.match_registrants(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows(
        [row[:1] for row in matches],
        run_sql(data_dir, "SELECT DISTINCT record_id FROM keyed_records"),
    )
    ids_by_registrant = defaultdict(set)
    for row in matches:
        ids_by_registrant[row.registrant_id].add(row.record_id)
    for row in matches:
        record_ids = ids_by_registrant[row.registrant_id]
        assert (row.registrant_id, row.forms) == (
            min(record_ids),
            len(record_ids),
        ) and row.best_record_id in record_ids
    best_records = stored(spark, data_dir, tmp_path, registrants.BEST_RECORDS).select(
        "record_id", "registrant_id"
    )
    assert_same_rows(
        best_records, list({(row.best_record_id, row.registrant_id) for row in matches})
    )


def test_matching_precision_and_recall_on_held_out_licences(spark, large_dir, tmp_path):
    records = read_table(spark, large_dir, "keyed_records")
    is_held_out = (col("license") != "") & (F.hash("license") % 2 == 0)
    masked_records = records.withColumn("license", when(~is_held_out, col("license")))
    masked_records.write.parquet(f"{tmp_path}/keyed_records.parquet")
    ground_truth = records.where(is_held_out).select("record_id", "license").distinct()
    matches = (
        registrants.match_registrants(spark, str(tmp_path))
        .join(ground_truth, "record_id")
        .collect()
    )

    def count_pairs(*key_cols: str) -> int:
        return sum(
            comb(size, 2)
            for size in Counter(
                tuple(row[name] for name in key_cols) for row in matches
            ).values()
        )

    true_positives = count_pairs("registrant_id", "license")
    assert true_positives / count_pairs("registrant_id") >= 0.95
    assert true_positives / count_pairs("license") >= 0.95


def test_best_record_is_most_complete_legible_record(spark, tmp_path):
    # Synthetic licence number.
    records = [
        make_record(1, license="X1", firstname="Ana", lastname="Li"),
        make_record(2, license="x1 ", firstname="Ana"),
        make_record(
            3, license="X1", firstname="Ana", lastname="Li", party="None", badimage="Y"
        ),
    ]
    matches = registrants.match_registrants(
        spark, write_tables(tmp_path, keyed_records=records)
    )
    assert_same_rows(
        matches, [(1, 1, 3, 1, True), (2, 1, 3, 1, False), (3, 1, 3, 1, False)]
    )


def test_does_not_match_on_partial_phone_number_or_placeholder_licence(spark, tmp_path):
    # Synthetic people. The first 60 records train the matcher to treat a phone number as an identifier.
    records = [
        make_record(
            n, license=f"L{n // 2}", homeareacode="312", homephone=f"555{n // 2:04d}"
        )
        for n in range(60)
    ]
    ana = {
        "firstname": "Ana",
        "lastname": "Li",
        "dobmm": "1",
        "dobdd": "2",
        "dobyy": "1990",
    }
    bo = {
        "firstname": "Bo",
        "lastname": "Ek",
        "dobmm": "3",
        "dobdd": "4",
        "dobyy": "1950",
    }
    records += [
        make_record(101, homeareacode="212", homephone="5550199", **ana),
        make_record(102, homeareacode="415", homephone="5550199", **bo),
        make_record(103, license="none", **ana),
        make_record(104, license="none", **bo),
        make_record(105, license="000000", **ana),
        make_record(106, license="000000", **bo),
        make_record(107, mobilephoneareacode="(212)", mobilephone="555-0199"),
    ]
    matches = registrants.match_registrants(
        spark, write_tables(tmp_path, keyed_records=records)
    ).where("record_id > 100")
    assert_same_rows(
        matches.select("record_id", "registrant_id"),
        [(n, n) for n in range(101, 107)] + [(107, 101)],
    )
