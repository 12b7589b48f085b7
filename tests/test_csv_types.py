"""Types found in undeclared CSV files, and the jobs that take such files. All rows are made up."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_dir
from txnscore.__main__ import main
from txnscore.operators.validate import MissingColumnsError
from txnscore.plans import points, scoring
from txnscore.plans.common import QUICK_MODEL, settings_for, store_of, transfers
from txnscore.plans.training import fit_on_training_side, prepare
from txnscore.ml.store import publish_model
from txnscore.sources.csv import infer_csv_types, read_csv_typed


def _file(scratch, name: str, text: str) -> str:
    path = os.path.join(scratch, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    return path


def test_every_row_counts_for_a_type(spark, scratch):
    columns = {
        "whole": ["1", "-7", "NA", "", "9223372036854775807", "+0"],
        "large": ["1", "2", "3", "4", "5", "9223372036854775808"],
        "decimal": ["1", "2", "3", "4", "5", "6."],
        "special": ["NaN", "-Infinity", "1e-3", ".5", "null", "inf"],
        "late text": ["1", "2", "3", "NA", "", "x"],
        "quoted": ["1", "2", "3", "4", "5", '""'],
        "nothing": ["NA", "", "null", "", "NA", "NA"],
        "Time.of": ["2026-05-01", "2026-05-02", "", "", "", ""],
        "spaced": ["1", " 2", "3", "4", "5", "6"],
    }
    lines = [",".join(columns), *(",".join(row) for row in zip(*columns.values()))]
    uri = _file(scratch, "types.csv", "\n".join(lines) + "\n")
    found = [tuple(r) for r in infer_csv_types(spark, uri).collect()]
    expected = [
        ("whole", "bigint", 2), ("large", "double", 0), ("decimal", "double", 0), ("special", "double", 1),
        ("late text", "string", 1), ("quoted", "string", 0), ("nothing", "double", 6),
        ("Time.of", "string", 4), ("spaced", "string", 0),
    ]
    assert found == [(at, *rest) for at, rest in enumerate(expected, 1)]
    typed = read_csv_typed(spark, uri)
    assert [kind for _, kind in typed.dtypes] == [kind for _, kind, _ in expected]
    assert [r["whole"] for r in typed.collect()] == [1, -7, None, None, 2**63 - 1, 0]
    empty = _file(scratch, "empty.csv", "a,b\n")
    assert [tuple(r) for r in infer_csv_types(spark, empty).collect()] == [(1, "a", "double", 0), (2, "b", "double", 0)]


def test_one_command_scores_a_file_in_any_column_order(spark, scratch):
    source = data_dir("sf0.001")
    store = os.path.join(scratch, "models")
    model = fit_on_training_side(settings_for(spark, source, QUICK_MODEL), prepare(transfers(spark, source)))
    publish_model(model, store, QUICK_MODEL)
    names = ["note", "newbalanceDest", "amount", "step", "oldbalanceOrg", "oldbalanceDest", "newbalanceOrig"]
    rows = [["a, b", "0.0", "181.5", "1", "181.5", "0.0", "0.0"], ["NA", "NA", "9.0", "2", "1.0", "0.0", "0.0"]]
    results = []
    for order in (range(7), reversed(range(7))):
        order = list(order)
        text = "\n".join(",".join(f'"{row[i]}"' if "," in row[i] else row[i] for i in order) for row in [names, *rows])
        uri = _file(scratch, f"scored{order[0]}.csv", text + "\n")
        out = os.path.join(scratch, f"out{order[0]}")
        options = ["--set", f"store={store}", "--set", f"name={QUICK_MODEL}", "--output", out]
        assert main(["score_csv_file", uri, *options]) == 0
        results.append(sorted(spark.read.parquet(out).select(*names, "prediction", "verdict").collect(), key=str))
    assert results[0] == results[1]
    by_note = {r["note"]: r for r in results[0]}
    assert by_note["a, b"]["prediction"] in (0, 1) and by_note["a, b"]["verdict"] in ("Fraud", "Fair")
    assert by_note["NA"]["prediction"] is None and by_note["NA"]["verdict"] is None
    lacking = _file(scratch, "lacking.csv", "step,amount\n1,2.0\n")
    with pytest.raises(MissingColumnsError, match="oldbalanceOrg"):
        scoring.score_csv_file(spark, lacking, name=QUICK_MODEL, store=store)


def test_stored_models_are_measured_in_one_pass(spark, scratch):
    source = data_dir("sf0.01")
    points.train_point_models(spark, source)
    store = store_of(spark, source)
    uri = _file(scratch, "points.csv", "target,feature_2,feature_1\n1,0.5,0.25\nNA,1.0,1.0\n0,NA,1.0\n1,2.0,NaN\n0,-1.5,3.0\n")
    rows = {r["model_name"]: r for r in points.evaluate_csv_file(spark, uri, store=store).collect()}
    assert set(rows) == set(points.POINT_MODELS)
    labelled = spark.createDataFrame([(0.25, 0.5, 1), (3.0, -1.5, 0)], "feature_1 double, feature_2 double, target int")
    for name, row in rows.items():
        scored = points.score(labelled, points.load_model(spark, store, name)).collect()
        share = sum(r["prediction"] == r["target"] for r in scored) / 2
        assert (row["n_rows"], row["n_counted"], row["accuracy"]) == (5, 2, share)
