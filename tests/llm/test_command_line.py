import pytest

from cohortkit.llm.__main__ import main
from cohortkit.llm.token_files import read_token_files
from cohortkit.sources.store import StoredTable
from cohortkit.sources.tables import read_registry_table
from tests.support import column


@pytest.mark.parametrize(
    ("job", "source", "key"),
    [("fingerprints", "documents", "doc_id"), ("chats", "conversations", "conv_id")],
)
def test_job_writes_one_row_per_key(spark, small_dir, tmp_path, job, source, key):
    main([job, small_dir, str(tmp_path)])
    keys = set(column(read_registry_table(spark, small_dir, source), key))
    assert sorted(column(StoredTable(spark, str(tmp_path)).read(), key)) == sorted(keys)


def test_token_files_are_written_alongside_manifest(spark, small_dir, tmp_path):
    main(["token-files", small_dir, str(tmp_path)])
    manifest = StoredTable(spark, str(tmp_path)).read().drop("ids_crc32").collect()
    assert manifest and sorted(manifest) == sorted(
        read_token_files(spark, f"{tmp_path}/tokens").drop("ids").collect()
    )
