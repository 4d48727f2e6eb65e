"""Stage tables live as long as the caller wants them."""

from __future__ import annotations

import os

import pytest

from mirrorfolio.session import ensure_checkpoint_dir, materialize, short_stage, temporary_stages


def test_temporary_stages_are_deleted_and_others_stay(spark):
    folder = ensure_checkpoint_dir(spark).removeprefix("file:") + "/stages"
    kept = materialize(spark.range(3))
    before = set(os.listdir(folder))
    with pytest.raises(KeyError), temporary_stages(spark):
        assert materialize(spark.range(5)).count() == 5
        assert len(set(os.listdir(folder)) - before) == 1
        raise KeyError
    assert set(os.listdir(folder)) == before and kept.count() == 3


def test_short_stage_is_deleted_and_later_ones_stay(spark):
    folder = ensure_checkpoint_dir(spark).removeprefix("file:") + "/stages"
    before = set(os.listdir(folder))
    with short_stage(spark.range(5)) as stage:
        kept = materialize(stage.where("id > 2"))
    assert len(set(os.listdir(folder)) - before) == 1 and kept.count() == 2
