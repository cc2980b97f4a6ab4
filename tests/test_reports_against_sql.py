"""Every report with reference SQL equals it, on the sample and on the dirty tables."""

import os

import pytest

from tests.oracle import compare
from transit_dwh.plans import jobs, reference_sql, reports

REPORTS = {**vars(jobs), **vars(reports)}

PAIRS = sorted(
    (name[: -len("_SQL")].lower(), name)
    for name in dir(reference_sql)
    if name.endswith("_SQL") and name[: -len("_SQL")].lower() in REPORTS
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql_name", PAIRS)
def test_report_matches_sql(spark, data_dir, folder, report, sql_name):
    root = f"{data_dir}/{folder}"
    if folder == "odd":
        root = os.path.join(os.path.dirname(data_dir), "odd") if not os.path.isdir(f"{data_dir}/odd") else root
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    df = REPORTS[report](spark, root)
    problems = compare(df, root, getattr(reference_sql, sql_name))
    assert not problems, "\n".join(problems)
