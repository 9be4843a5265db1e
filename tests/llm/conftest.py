from collections.abc import Iterator

import pytest

from casetally.session import default_conf


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles span multiple tasks, like large ones."""
    with default_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
