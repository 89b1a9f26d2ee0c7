"""End-to-end tests for job outputs, reruns and the command line."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from tabwright.plans import clinical, credit, housing
from tabwright.plans.experiment import run_experiment
from tabwright.plans.preparation import run_preparation
from tabwright.queries import clinical_sql, credit_sql, deliveries_sql
from tabwright.queries.credit import (
    choose_default_threshold,
    credit_files_to_model,
    score_loan_files,
)
from tabwright.sources.schemas import HOMES, LISTINGS, LOANS, PATIENTS
from tests.support import (
    assert_same_table,
    average_precision,
    fit_balanced_logistic,
    assign_expected_folds,
    standardise,
    values,
)


def read_json(path):
    return json.loads(path.read_text())


def test_holdout_data_does_not_leak_into_fitted_preparation(spark, tiny_dir):
    homes_df = HOMES.load(spark, tiny_dir)
    prepared = housing.RECIPE.prepare(homes_df)
    perturbed_df = prepared.split.selectExpr(
        "* EXCEPT (split, lot_frontage, electrical, sale_price_log)",
        "if(split = 'test', 1e6D, lot_frontage) AS lot_frontage",
        "if(split = 'test', '!', electrical) AS electrical",
    )
    before_df = housing.fill_values(prepared)
    after_df = housing.fill_values(housing.RECIPE.prepare(perturbed_df))
    assert sorted(before_df.collect()) == sorted(after_df.collect())


def test_rerun_after_interruption_overwrites_partial_output(
    spark, tiny_dir, data_dir, duck, tmp_path
):
    def interrupt(_):
        raise InterruptedError

    output = str(tmp_path)
    with pytest.raises(InterruptedError):
        run_preparation(
            spark,
            replace(clinical.RECIPE, reports={"stop": interrupt}),
            PATIENTS.path_in(tiny_dir),
            output,
        )
    with pytest.raises(ValueError, match="half written"):
        run_experiment(spark, clinical.EXPERIMENT, output, f"{output}/trained")

    actual = run_preparation(
        spark, clinical.RECIPE, PATIENTS.path_in(data_dir), output
    ).toArrow()
    assert_same_table(actual, duck.sql(clinical_sql.PREPARE_CLINICAL).to_arrow_table())
    assert (
        len(pd.read_parquet(tmp_path / "quarantine/rows"))
        == len(duck.sql("FROM patients")) - len(actual)
        > 0
    )


def test_csv_read_maps_columns_by_name_and_quarantines_invalid_lines(
    spark, duck, tmp_path
):
    (input_dir := tmp_path / "in").mkdir()
    duck.sql("FROM loans LIMIT 200").write_csv(str(input_dir / "a.csv"))
    header, first_row, *_ = (input_dir / "a.csv").read_text().splitlines()
    # Synthetic rows: a null ID, a null label, and one with the income and debt ratio columns swapped.
    no_id, no_label, swapped = (
        f"{prefix},0.5123,41,0,9000,0.3,4,0,1,0,2"
        for prefix in ("NA,0", "77777,", "88888,0")
    )
    swapped_header = header.replace(
        "debt_ratio,monthly_income", "monthly_income,debt_ratio"
    )
    (input_dir / "b.csv").write_text("\n".join([header, no_id, no_label, first_row]))
    (input_dir / "c.csv").write_text(f"note,{swapped_header}\nlate,{swapped}")
    (input_dir / "d.csv").write_text(f"{swapped}\n{swapped}")
    (input_dir / "e.csv").write_text(f"{header},age\n{swapped},41")

    raw_df = credit.RECIPE.read(spark, str(input_dir), "csv", f"{tmp_path}/out")
    assert values(raw_df.where("loan_id = 88888"), "monthly_income", "debt_ratio") == [
        (9000, 0.3)
    ]
    assert (
        raw_df.count()
        == raw_df.select("loan_id").distinct().count()
        == 201
        >= credit.RECIPE.split(raw_df, []).count()
    )
    assert sorted(pd.read_parquet(tmp_path / "out/quarantine/lines").problem) == [
        *(
            "bad_header",
            "loan_id is missing",
            "loan_id is repeated",
            "no_header",
            "no_header",
            "serious_dlq is missing",
        )
    ]


def test_every_accepted_loan_line_is_scored(spark, harsh_dir, harsh_duck):
    scores = (
        score_loan_files(spark, harsh_dir)
        .toPandas()
        .merge(harsh_duck.sql("FROM csv_lines").df(), on="line_id")
    )
    assert (
        scores.line_id.nunique()
        == len(scores)
        == len(harsh_duck.sql(deliveries_sql.INGEST_CREDIT_CSV))
    )
    assert (
        scores.probability.between(0, 1).all()
        and (scores.predicted == (scores.probability > 0.5)).all()
    )
    assert scores.groupby("line_text").probability.nunique().max() == 1


@pytest.fixture(scope="module")
def loans(duck):
    """Return the loans prepared by the reference SQL, plus the logistic model's features, labels and training mask."""
    pdf = duck.sql(credit_sql.PREPARE_CREDIT).df()
    scaler, assembler = credit.FEATURE_STAGES
    features = pdf[assembler.names].astype(float)
    scaled_cols = list(scaler.columns)
    features[scaled_cols] = standardise(
        features[scaled_cols], features[scaled_cols][pdf.split == "train"]
    )
    return (
        pdf,
        features.fillna(0).to_numpy(),
        pdf.serious_dlq.to_numpy(),
        (pdf.split == "train").to_numpy(),
    )


def test_thresholds_minimise_cost_on_out_of_fold_scores(spark, data_dir, loans):
    pdf, x, y, is_train = loans
    folds = np.full(len(pdf), -1)
    folds[is_train] = assign_expected_folds(pdf[is_train], "loan_id", "serious_dlq")
    scores = np.zeros(len(pdf))
    for fold in range(-1, 5):
        fit_mask = is_train & (folds != fold)
        scores[folds == fold] = fit_balanced_logistic(x[fit_mask], y[fit_mask])(
            x[folds == fold]
        )

    def compute_cost(mask, threshold, cost_ratio):
        return np.where(scores > threshold, 1 - y, cost_ratio * y)[mask].sum()

    for row in choose_default_threshold(spark, data_dir).collect():
        min_cost, step = min(
            (compute_cost(is_train, step / 100, row.cost_ratio), -step)
            for step in range(101)
        )
        assert (row.train_cost, row.threshold, row.test_rows) == (
            min_cost,
            -step / 100,
            (~is_train).sum(),
        )
        assert (
            row.test_cost
            == compute_cost(~is_train, row.threshold, row.cost_ratio)
            == row.fp + row.cost_ratio * row.fn
        )
        assert row.test_cost_at_half == compute_cost(~is_train, 0.5, row.cost_ratio)
