"""Lookups over stored buckets against the plain catalog lookup."""

import pytest

from tests.helpers import normalize
from tunestar import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_lookup_equals_plain_lookup(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert normalize(jobs.enrich_stored_plays(spark, path).collect()) == normalize(jobs.enrich_plays(spark, path).collect())
