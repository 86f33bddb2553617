import pytest

from featurekit.plans import knn as K
from featurekit.plans import specimens as S
from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (S.column_stats, S.COLUMN_STATS_SQL, ["column_name"]),
        (S.zscore_columns, S.ZSCORE_COLUMNS_SQL, ["specimen_id"]),
        (S.class_dictionary, S.LABEL_DICTIONARY_SQL, ["class"]),
        (S.class_indexed, S.INDEX_LABELS_SQL, ["specimen_id"]),
        (S.specimen_validation, S.SPECIMEN_VALIDATION_SQL, ["status"]),
        (S.specimen_folds, S.ASSIGN_FOLDS_SQL, ["specimen_id"]),
        (S.fold_training_sets, S.TRAINING_UNION_SQL, ["fold", "specimen_id"]),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_specimens_match_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), key)


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (K.specimen_pairwise_distance, K.PAIRWISE_DISTANCE_SQL, ["query_id", "neighbour_id"]),
        (K.specimen_neighbours, K.KNN_NEIGHBOURS_SQL, ["query_id", "rank"]),
        (K.classify_specimens, K.KNN_CLASSIFY_SQL, ["specimen_id"]),
        (K.specimen_self_neighbours, K.KNN_SELF_NEIGHBOURS_SQL, ["specimen_id", "rank"]),
        (K.knn_fold_accuracy, K.KNN_FOLD_ACCURACY_SQL, ["fold"]),
        (K.knn_k_sweep, K.KNN_K_SWEEP_RAW_SQL, ["k"]),
        (K.knn_indexed_cv, K.KNN_INDEXED_CV_SQL, ["k"]),
        (K.knn_indexed_cv_clean, K.KNN_INDEXED_CV_CLEAN_SQL, ["k"]),
        (K.knn_confusion_matrix, K.KNN_CONFUSION_MATRIX_SQL, ["actual", "predicted"]),
    ],
)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_knn_match_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), key)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shape(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(S.shape(spark, folder), duck(folder, S.SHAPE_SQL), ["table_name"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feature_medians_rank_bound(spark, request, which):
    import numpy as np

    folder = request.getfixturevalue(which)
    got = {r.column_name: (r.n, r.median_est) for r in S.approx_feature_medians(spark, folder).collect()}
    vals = duck(folder, "SELECT DISTINCT ON (specimen_id) * FROM specimens")
    for c in S.MEASURES:
        x = vals[c].to_numpy(dtype=float)
        x = x[np.isfinite(x)]
        n, est = got[c]
        assert n == len(x)
        assert (x < est).sum() <= (0.5 + 0.001) * n
        assert (x <= est).sum() >= (0.5 - 0.001) * n
        assert est in set(x)
