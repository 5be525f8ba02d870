"""Tests for scratch data cleanup in the shared checkpoint folder."""

import pytest

from clinisort.sources.files import exists
from clinisort.sources.scratch import passing_scratch, materialize_as_parquet


def test_scratch_scope_deletes_only_its_own_unretained_files(spark):
    def get_first_input_file(df) -> str:
        return df.inputFiles()[0]

    preexisting_file = get_first_input_file(
        materialize_as_parquet(spark.range(1), "earlier")
    )
    with pytest.raises(KeyError), passing_scratch(spark) as retain:
        with passing_scratch(spark) as retain_for_outer:
            inner_file = get_first_input_file(
                materialize_as_parquet(spark.range(1), "inner")
            )
            outer_file = get_first_input_file(
                retain_for_outer(spark.range(1), "handed-up")
            )
        assert exists(outer_file) and not exists(inner_file)
        retained_file = get_first_input_file(retain(spark.range(1), "kept"))
        raise KeyError
    assert exists(preexisting_file) and exists(retained_file) and not exists(outer_file)
