import pytest

from ledgerflow.plans import audits
from tests.oracle import assert_same, duck

CASES = [
    (audits.primary_keys, audits.PRIMARY_KEYS_SQL, 1),
    (audits.unique_values, audits.UNIQUE_VALUES_SQL, 1),
    (audits.foreign_keys, audits.FOREIGN_KEYS_SQL, 1),
    (audits.not_null, audits.NOT_NULL_SQL, 1),
    (audits.checks, audits.CHECKS_SQL, 1),
    (audits.lengths, audits.LENGTHS_SQL, 0),
]


@pytest.mark.parametrize("job,sql,least", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_audit_matches_statement(spark, data_root, size, job, sql, least):
    root = f"{data_root}/{size}"
    assert_same(job(spark, root), duck(root, sql), min_rows=least)


def test_lengths_found_at_larger_size(spark, data_root):
    root = f"{data_root}/sf0.1"
    assert_same(audits.lengths(spark, root), duck(root, audits.LENGTHS_SQL))
