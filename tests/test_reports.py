"""Report operators on hand-made rows."""

from feedlake.operators import reports


def test_links_of_a_figure_that_never_varies_are_null(spark):
    columns = [*reports.PANEL_OUTCOMES, *reports.PANEL_FACTORS]
    rows = [("Total", 2020 + i, *({"births": b, "age_m": 30.0, "age_f": a}.get(c) for c in columns)) for i, (b, a) in enumerate([(3.0, 1.0), (2.0, 2.0), (1.0, 3.0)])]
    panel = spark.createDataFrame(rows, f"country string, date int, {', '.join(f'{c} double' for c in columns)}")
    links = {(r.outcome, r.factor): (r.n_years, r.corr, r.n_changes, r.corr_changes) for r in reports.gender_trend_links(panel).collect()}
    assert links.keys() == {("births", "age_m"), ("births", "age_f")}
    assert links["births", "age_m"] == (3, None, 2, None)
    n_years, corr, *changes = links["births", "age_f"]
    assert (n_years, round(corr, 9), *changes) == (3, -1.0, 2, None)
