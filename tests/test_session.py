"""Tests for the Spark config defaults applied when the user has not set a value."""

from types import SimpleNamespace

from rallyline import session

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def make_fake_session(master):
    context = SimpleNamespace(master=master, defaultParallelism=4)
    return SimpleNamespace(conf={SHUFFLE_PARTITIONS_KEY: "200"}, sparkContext=context)


def test_parallelism_uses_cores_locally_and_shuffle_partitions_on_cluster():
    assert session.get_parallelism(make_fake_session("local[4]")) == 4
    assert session.get_parallelism(make_fake_session("yarn")) == 200


def test_default_settings_preserve_user_config_and_are_unset_on_exit(spark):
    defaults = session.get_state_store_settings(make_fake_session("yarn")) | {
        SHUFFLE_PARTITIONS_KEY: "1"
    }
    with session.default_settings(spark, defaults):
        assert spark.conf.get(STATE_STORE_PROVIDER_KEY).endswith(
            "RocksDBStateStoreProvider"
        )
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "8"
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
