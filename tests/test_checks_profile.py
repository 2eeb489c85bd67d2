"""Data checks and raw-table profiles compared with reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tillroll.plans import checks, profile
from tillroll.plans.models import models_at

CASES = [
    (checks.check_not_null_job, checks.CHECK_NOT_NULL_SQL),
    (checks.check_unique_job, checks.CHECK_UNIQUE_SQL),
    (checks.check_relationships_job, checks.CHECK_RELATIONSHIPS_SQL),
    (profile.repeated_line_rows_job, profile.REPEATED_LINE_ROWS_SQL),
    (profile.orphan_lines_job, profile.ORPHAN_LINES_SQL),
    (profile.email_domains_job, profile.EMAIL_DOMAINS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_suite_agrees_with_single_checks(spark, request, which):
    root = request.getfixturevalue(which)
    m = models_at(spark, root)
    suite = {(r.check, r.model, r.column): (r.failures, r.status) for r in checks.check_suite(m).collect()}
    assert len(suite) == 15
    for r in checks.check_not_null(m).collect():
        assert suite[("not_null", r.model, r.column)][0] == r.failures
    unique = {}
    for r in checks.check_unique(m).collect():
        unique[(r.model, r.column)] = unique.get((r.model, r.column), 0) + 1
    for model, column in checks.UNIQUE:
        assert suite[("unique", model, column)][0] == unique.get((model, column), 0)
    rel = {}
    for r in checks.check_relationships(m).collect():
        rel[(r.model, r.column)] = rel.get((r.model, r.column), 0) + 1
    for child, column, _, _ in checks.RELATIONSHIPS:
        assert suite[("relationships", child, column)][0] == rel.get((child, column), 0)
    for failures, status in suite.values():
        assert status == ("pass" if failures == 0 else "fail")
    if any(s == "fail" for _, s in suite.values()):
        with pytest.raises(checks.CheckFailed):
            checks.run_checks(m)
