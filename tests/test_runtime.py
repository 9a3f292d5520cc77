from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from trastienda.runtime import (
    IntermediateTables,
    run_in_parallel,
    materialize,
    shared_folder,
    using_settings,
)
from trastienda.sources.database import Database
from trastienda.sources.dataset import Dataset


def fake_cluster_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_explicit_settings_override_recommended_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_materialize_writes_to_shared_folder(spark):
    [file] = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert Path(urlparse(file).path).is_relative_to(urlparse(shared_folder(spark)).path)


def test_shared_folder_uses_cluster_checkpoint_dir():
    assert (
        shared_folder(
            fake_cluster_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
@pytest.mark.parametrize("needs_sharing", [shared_folder, Database.from_session])
def test_cluster_never_falls_back_to_local_storage(master, needs_sharing):
    with pytest.raises(RuntimeError, match="all executors"):
        needs_sharing(fake_cluster_session(master, {}))


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [spark.range(1).count, lambda: 1 / 0])


def test_intermediate_tables_cleanup_deletes_only_owned_files(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    with IntermediateTables() as intermediates:
        first = intermediates.save(spark.range(1))
        second = intermediates.save(first)
        result = materialize(second)
        files = list(map(get_file_path, (first, second, result)))
        intermediates.release(first, result)
        assert [file.exists() for file in files] == [False, True, True]
    assert [file.exists() for file in files] == [False, False, True]


def test_dataset_enables_skew_join_optimization_unless_explicitly_disabled(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with using_settings(session, {conf_key: "false"}):
        Dataset(session, "anywhere")
        assert session.conf.get(conf_key) == "false"
    Dataset(session, "anywhere")
    assert session.conf.get(conf_key) == "true"
