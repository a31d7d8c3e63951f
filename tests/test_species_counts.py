"""The approximate species count and scan pruning."""

from plumage.operators import profiling as R
from plumage.plans import profiling as plans
from plumage.sources.tables import FIELD_DICTIONARY, checklist_lines, read_table
from conftest import data_dir


def test_full_fraction_is_exact(spark, tables):
    exact = {r["position"]: tuple(r) for r in plans.species_prevalence(spark, tables).collect()}
    approx = {r["position"]: tuple(r) for r in plans.approx_species_prevalence(spark, tables).collect()}
    assert approx == exact


def test_half_sample_stays_close(spark):
    d = data_dir("sf0.1")
    lines = checklist_lines(spark, d, "line_id", "line")
    dictionary = read_table(spark, d, FIELD_DICTIONARY)
    exact = {r["position"]: r for r in R.species_prevalence(lines, dictionary).collect()}
    approx = {r["position"]: r for r in R.approx_species_prevalence(lines, dictionary, 0.5).collect()}
    assert set(approx) == set(exact) and len(exact) == 934
    for p, e in exact.items():
        for c in ("present", "absent", "question"):
            if e[c] >= 2000:
                assert abs(approx[p][c] - e[c]) <= 0.1 * e[c], (p, c)
    again = {r["position"]: tuple(r) for r in R.approx_species_prevalence(lines.repartition(5), dictionary, 0.5).collect()}
    assert again == {p: tuple(r) for p, r in approx.items()}


def test_reports_read_only_the_columns_they_need(spark, tables):
    plan = plans.label_balance(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_quick_survey_counts_every_line_of_many_files(spark, tables, tmp_path):
    lines = checklist_lines(spark, data_dir("sf0.1"), "line_id", "source_file", "line_no", "received_at", "line")
    folder = str(tmp_path / "many") + "/checklist_lines.parquet"
    lines.repartition(40, "line_id").write.parquet(folder)
    read_table(spark, tables, FIELD_DICTIONARY).write.parquet(str(tmp_path / "many" / "field_dictionary.parquet"))
    exact = R.species_prevalence(spark.read.parquet(folder), read_table(spark, tables, FIELD_DICTIONARY)).collect()
    assert sorted(plans.approx_species_prevalence(spark, str(tmp_path / "many")).collect()) == sorted(exact)


def test_positions_that_no_line_reaches_have_zeros(spark, tables):
    dictionary = read_table(spark, tables, FIELD_DICTIONARY)
    lines = spark.createDataFrame([(1, ",".join(["L1", *["0"] * 18, "2", "?"]))], "line_id long, line string")
    for found in (R.species_prevalence(lines, dictionary), R.approx_species_prevalence(lines, dictionary, 1.0)):
        rows = {r["position"]: r for r in found.collect()}
        assert sorted(rows) == list(range(19, 953)) and all(r["species"] for r in rows.values())
        assert (rows[19]["present"], rows[20]["question"]) == (1, 1)
        assert tuple(rows[21])[2:] == (0, 0, 0, 0, 0, None)
