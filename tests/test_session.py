from types import SimpleNamespace

import pytest

from tripmart.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialized,
    get_scratch_root,
)
from tripmart.session import default_setting
from tripmart.storage import StoragePath


def mock_cluster_session(spark, **settings):
    """Return a mock SparkSession configured for a YARN cluster."""
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.master": "yarn", **settings},
        sparkContext=context,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )


def test_scratch_root_uses_cluster_checkpoint_dir(spark, tmp_path):
    assert (
        get_scratch_root(
            mock_cluster_session(spark, **{CHECKPOINT_DIR_KEY: str(tmp_path)})
        ).uri
        == f"file:{tmp_path}"
    )


def test_materialize_computes_once_and_writes_to_scratch_root(spark):
    ids_df = materialize(spark.range(3).selectExpr("uuid() AS id"))
    assert sorted(ids_df.collect()) == sorted(ids_df.select("id").collect())
    assert all(
        StoragePath(spark, file).uri.startswith(get_scratch_root(spark).uri)
        for file in ids_df.inputFiles()
    )


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        file = StoragePath(spark, df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()


def test_default_setting_does_not_override_session_conf(spark, configure):
    with default_setting(spark, "tripmart.test.setting", "ours"):
        assert spark.conf.get("tripmart.test.setting") == "ours"
    assert spark.conf.get("tripmart.test.setting", None) is None
    configure({"tripmart.test.setting": "theirs"})
    with default_setting(spark, "tripmart.test.setting", "ours"):
        assert spark.conf.get("tripmart.test.setting") == "theirs"


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = StoragePath(spark, tmp_path / "with space") / "note.txt"
    path.create_text("første")
    with pytest.raises(FileExistsError):
        path.create_text("second")
    assert path.read_text() == "første"
    assert path.parent.names() == ["note.txt"]
