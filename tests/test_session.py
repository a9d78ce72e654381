"""The shared work folder, names and settings."""

import pytest

from quarry.session import run_folder, shared_root, unique_name


def test_run_folders_are_unique_and_under_the_shared_root(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(shared_root(spark)) and b.startswith(shared_root(spark))


def test_unique_names_are_catalog_safe():
    name = unique_name("stage")
    assert name.startswith("stage_") and name.replace("_", "").isalnum() and name != unique_name("stage")


def test_command_line_resolves_jobs():
    from quarry.__main__ import resolve
    from quarry.plans import orders

    assert resolve("plans.orders.run_order_revenue") is orders.run_order_revenue
    assert resolve("quarry.plans.orders.run_order_revenue") is orders.run_order_revenue
    with pytest.raises(SystemExit):
        resolve("session.build_session")


def test_utc_lasts_only_for_its_block(spark):
    from quarry.session import use_utc

    zone = "spark.sql.session.timeZone"
    before = spark.conf.get(zone)
    spark.conf.set(zone, "America/Denver")
    try:
        with use_utc(spark):
            assert spark.conf.get(zone) == "UTC"
        assert spark.conf.get(zone) == "America/Denver"
    finally:
        spark.conf.set(zone, before)
