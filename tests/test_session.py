"""Session helpers: durations and the shared work folder."""

import pytest

from tidemark.functions.time import to_ms
from tidemark.session import checkpoint_root, work_path


@pytest.mark.parametrize("text,ms", [(5, 5), ("5 seconds", 5000), ("1 minute", 60_000), ("1 day", 86_400_000),
                                     ("250 ms", 250), ("2 hours", 7_200_000)])
def test_to_ms(text, ms):
    assert to_ms(text) == ms


def test_to_ms_rejects_unknown_units():
    with pytest.raises(ValueError):
        to_ms("3 fortnights")


def test_work_paths_live_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
