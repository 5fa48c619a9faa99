"""Check that results stay correct when executor shuffle files and cached blocks are lost."""

import pytest

from tests.support import assert_matches_sql
from wireloom.catalog import discover_queries


@pytest.mark.parametrize(
    "name", ["attack_components", "scan_alert_upsert", "waf_alert_job"]
)
def test_executor_loss_between_steps_preserves_results(
    spark, awkward_dir, losses, name
):
    assert_matches_sql(discover_queries()[name](spark, awkward_dir), name, awkward_dir)
    assert losses
