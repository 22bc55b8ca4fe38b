import pytest

from ledgerflow.plans import desk
from tests.oracle import assert_same, duck

CASES = [
    (desk.assignments, desk.ASSIGNMENTS_SQL),
    (desk.category_volume, desk.CATEGORY_VOLUME_SQL),
    (desk.category_staff, desk.CATEGORY_STAFF_SQL),
    (desk.employee_load, desk.EMPLOYEE_LOAD_SQL),
    (desk.birthday_categories, desk.BIRTHDAY_CATEGORIES_SQL),
    (desk.username_match, desk.USERNAME_MATCH_SQL),
    (desk.closed_open, desk.CLOSED_OPEN_SQL),
    (desk.close_time, desk.CLOSE_TIME_SQL),
    (desk.category_share, desk.CATEGORY_SHARE_SQL),
    (desk.main_status, desk.MAIN_STATUS_SQL),
    (desk.report_count, desk.REPORT_COUNT_SQL),
    (desk.backlog, desk.BACKLOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_statement(spark, data_root, size, job, sql):
    root = f"{data_root}/{size}"
    assert_same(job(spark, root), duck(root, sql))
