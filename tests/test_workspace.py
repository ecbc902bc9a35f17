"""Test intermediate result storage and cleanup, session defaults and physical plans."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from claimsift.plans import modelling, reports, rule_checks
from claimsift.session import default_settings
from claimsift.workspace import intermediates, materialize, get_checkpoint_root
from tests.comparing import get_physical_plan


def get_table_directory(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_intermediates_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with intermediates():
        temp_dir = get_table_directory(materialize(spark.range(1)))
        assert (
            temp_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and temp_dir.exists()
        )
    assert not temp_dir.exists()
    assert get_table_directory(materialize(spark.range(1))).exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)


def test_default_settings_preserve_existing_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.streaming.noDataMicroBatches.enabled"
    with default_settings(spark, {configured_key: "Asia/Tokyo", unset_key: "false"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "UTC",
            "false",
        )
    assert spark.conf.get(unset_key, None) is None


def test_abnormal_amount_rule_prunes_columns_and_broadcasts_baselines(
    spark, sample_dir
):
    plan = get_physical_plan(rule_checks.flag_abnormal_amounts(spark, sample_dir))
    assert "ReadSchema: struct<inscclaimamtreimbursed:double>" in plan
    assert "physician" not in plan and "SortMergeJoin" not in plan


def test_alert_threshold_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(reports.investigator_worklist(spark, sample_dir))
    assert "GreaterThan(fraud_score,0.5)" in plan


def test_linear_scoring_avoids_python_udfs(spark, sample_dir):
    assert "Python" not in get_physical_plan(
        modelling.score_claims_linear(spark, sample_dir)
    )
