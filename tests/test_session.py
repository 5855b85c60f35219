import pytest

from lodgelake.session import configured, estimate_shuffle_partitions


@pytest.mark.parametrize(
    ("input_bytes", "partitions"), [(0, 200), (2**40, 8192), (100 * 2**40, 200_000)]
)
def test_shuffle_partitions_scale_with_input_size(input_bytes, partitions):
    assert estimate_shuffle_partitions(input_bytes, at_least=200) == partitions


def test_spark_conf_is_restored_after_exception(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "lodgelake.unset.before": "yes"}
    with pytest.raises(InterruptedError), configured(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]
