import math
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline

from cohortkit.operators.encoding import CategoryIndexer
from cohortkit.operators.imputation import MedianImputer, ModeImputer
from cohortkit.operators.missing import SparseColumnDropper
from cohortkit.operators.preparation import Preparation, Preprocessor
from cohortkit.operators.scaling import ZScoreScaler
from cohortkit.plans import laboratory, preparing, reports
from cohortkit.registry import CLINICAL_COLUMNS, MEASURES
from cohortkit.sources.store import StoredTable
from cohortkit.sources.tables import read_admissions, read_panels, read_patients
from tests.awkward_tables import write_table
from tests.support import assert_same_rows, column, table


def fitted(estimator, df):
    return estimator.fit(df).transform(df)


def test_keeps_column_that_is_exactly_half_null(spark):
    df = table(
        spark,
        "a int, b int, c double",
        [(1, 1, math.nan), (2, None, math.nan), *[(None, None, math.nan)] * 2],
    )
    assert fitted(SparseColumnDropper(), df).columns == ["a", "c"]
    assert fitted(SparseColumnDropper(), df.limit(0)).columns == ["a", "b", "c"]


def test_sentinels_count_towards_sparsity(spark):
    df = table(spark, "x int, y int", [(0, 0), (0, 0), (None, None), (5, 5)])
    assert Preprocessor(zero_is_missing=["x"]).fit(df).dropped == ["x"]


@pytest.mark.parametrize(
    ("data_type", "values", "fill"),
    [
        ("bigint", [1, 2, 3, 4], 2),
        ("bigint", [2**62 + 1], 2**62 + 1),
        ("float", [0.1, 0.7], 0.10000000149011612),
        ("decimal(4,1)", [Decimal("5.3"), Decimal("6.1")], Decimal("5.3")),
        (
            "decimal(30,20)",
            [Decimal("1.00000000000000000001")],
            Decimal("1.00000000000000000001"),
        ),
        ("string", ["b", "a"], "a"),
        ("string", ["\U0001f600", "Ａ"], "Ａ"),
        ("string", [""], ""),
        ("boolean", [True, False], False),
        ("int", [], None),
        ("string", [], None),
    ],
)
def test_imputers_use_observed_values_and_preserve_column_type(
    spark, data_type, values, fill
):
    df = table(spark, f"x {data_type}", [*values, None, None, None])
    imputed = fitted(
        ModeImputer() if data_type in ("string", "boolean") else MedianImputer(), df
    )
    assert imputed.dtypes == df.dtypes
    assert column(imputed, "x") == [*column(df, "x")[:-3], fill, fill, fill]


def test_nan_and_infinity_are_treated_as_missing(spark):
    df = table(spark, "x double", [1.0, math.nan, math.inf, -math.inf, None])
    assert column(fitted(MedianImputer(), df), "x") == [1.0] * 5


def test_indexer_orders_by_frequency_and_assigns_next_index_to_unseen_values(spark):
    known = table(spark, "x string", ["b", "a", "c", "c"])
    new = table(spark, "x string", ["a", "b", "c", "C", None])
    assert column(CategoryIndexer().fit(known).transform(new), "x") == [
        1.0,
        2.0,
        0.0,
        3.0,
        None,
    ]
    with pytest.raises(PySparkException, match="Unseen value in x: C"):
        CategoryIndexer(strict=True).fit(known).transform(new).collect()


@pytest.mark.parametrize("levels", [8, 9, 64, 65, 300])
def test_category_encoding_round_trips_at_any_cardinality(spark, as_if_large, levels):
    values = [None, *(f"level {i}" for i in range(levels)), *["level 3"] * 100]
    df = table(spark, "x string, original string", [(value, value) for value in values])
    indexer = CategoryIndexer(["x"]).fit(df)
    assert sorted(column(indexer.dictionary(spark), "code")) == list(range(levels))
    assert_same_rows(indexer.decode(indexer.transform(df)).collect(), df.collect())
    assert (
        column(indexer.transform(table(spark, "x string", ["unseen"] * 50)), "x")
        == [levels] * 50
    )


def test_constant_column_has_zero_z_score(spark):
    scores = fitted(
        ZScoreScaler(),
        table(
            spark, "x int, y double", [(1, 0.1), (2, 0.1), (3, 0.1), (None, math.nan)]
        ),
    )
    assert list(map(tuple, scores.collect())) == [(-1, 0), (0, 0), (1, 0), (None, None)]


def test_preprocessor_supports_special_characters_in_column_names(spark):
    df = table(
        spark,
        "`blood.pressure` double, `it``s sex` string",
        [(1.0, "a"), (3.0, None), (2.0, "b"), (None, "b")],
    )
    prepared = fitted(
        Preprocessor(
            standardize=["blood.pressure"], zero_is_missing=["blood.pressure"]
        ),
        df,
    )
    assert prepared.columns == df.columns and tuple(prepared.collect()[-1]) == (
        0.0,
        0.0,
    )


def test_single_pass_preprocessor_matches_multi_stage_pipeline(spark, awkward_dir):
    patients = read_patients(spark, awkward_dir).select(*CLINICAL_COLUMNS)
    stages = [
        SparseColumnDropper(),
        MedianImputer(rank_error=0),
        ModeImputer(),
        CategoryIndexer(),
        ZScoreScaler(["age", "oldpeak"]),
    ]
    actual = fitted(Preprocessor(standardize=["age", "oldpeak"]), patients)
    assert_same_rows(
        actual.collect(),
        fitted(Pipeline(stages=stages), patients).select(*actual.columns).collect(),
    )


def test_loaded_preprocessor_matches_original_on_new_data(spark, awkward_dir, tmp_path):
    preprocessor = preparing.fit_preprocessor(read_patients(spark, awkward_dir))
    preprocessor.save(spark, str(tmp_path))
    records = read_admissions(spark, awkward_dir)
    loaded = Preparation.load(spark, str(tmp_path))
    assert loaded.kept == preprocessor.kept
    assert_same_rows(
        loaded.transform(records).collect(), preprocessor.transform(records).collect()
    )


def test_view_schemas_exclude_columns_that_are_sparse_in_input(
    spark, small_dir, awkward_dir
):
    for data_dir, dropped_cols in [
        (small_dir, {"ca", "thal"}),
        (awkward_dir, {"chol", "slope"}),
    ]:
        preparing.clean_patients(spark, data_dir)
        preparing.prepare_table(spark, data_dir)
        retained_cols = {"id", *CLINICAL_COLUMNS} - dropped_cols
        assert set(spark.table("cleaned_patients").columns) == retained_cols
        assert set(spark.table("prepared_patients").columns) == retained_cols | {
            "target",
            "age_group",
        }


def test_pruned_panels_and_category_codes_are_registered_as_views(spark, small_dir):
    cols = column(laboratory.drop_sparse_columns(spark, small_dir), "column_name")
    assert_same_rows(
        spark.table("pruned_lab_panels").collect(),
        read_panels(spark, small_dir).select(*cols).collect(),
    )
    laboratory.index_categories(spark, small_dir)
    smoker_codes = spark.table("lab_category_codes").filter("column_name = 'smoker'")
    assert set(column(smoker_codes, "category")) == set(
        column(read_panels(spark, small_dir), "smoker")
    ) - {None}


def test_republishing_overwrites_prepared_table(
    spark, small_dir, awkward_dir, tmp_path
):
    preparing.publish_prepared_table(spark, awkward_dir, str(tmp_path))
    summary = preparing.publish_prepared_table(spark, small_dir, str(tmp_path))
    assert sum(column(summary, "patients")) == read_patients(spark, small_dir).count()
    stored = StoredTable(spark, str(tmp_path)).read()
    assert set(MEASURES) <= set(stored.columns)
    assert len({path.split("/")[-2] for path in stored.inputFiles()}) == 5


def test_empty_required_column_raises_error_with_column_name(spark, tmp_path):
    write_table(tmp_path, "patients", [{"id": 1, "sex": "Male", "chol": 0, "num": 1}])
    with pytest.raises(ValueError, match="chol is needed, but has no values"):
        reports.top_cholesterol(spark, str(tmp_path))
    with pytest.raises(ValueError, match="without age"):
        preparing.publish_prepared_table(spark, str(tmp_path))


def test_fitted_labels_are_correct_when_category_order_differs_from_default(spark):
    patients = table(
        spark, "sex string, num int", [("Female", 1), ("Female", 0), ("Male", 0)]
    )
    prepared = preparing.prepare_needed_columns(patients, ["sex", "num"])
    report = reports.sex_report(prepared, reports.Labels.fitted(prepared.preparation))
    assert dict(report.select("gender", "total").collect()) == {"Female": 2, "Male": 1}
